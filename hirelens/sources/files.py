"""File utilities built on the Hadoop FileSystem API, so they work on any storage that Spark can read."""

import hashlib
import re
from collections.abc import Iterator

from pyspark.sql import SparkSession


def join(base_dir: str, *parts: str) -> str:
    """Join path components onto ``base_dir``."""
    return "/".join([str(base_dir).rstrip("/"), *parts])


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that ``path`` is matched literally."""
    return re.sub(r"[*?\[\]{}\\]", r"\\\g<0>", path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified absolute path, including its file system scheme."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether ``path``, which may be a glob, matches a file or directory."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return bool(fs.globStatus(hadoop_path))


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern."""
    fs, hadoop_path = _get_fs_and_path(spark, pattern)
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()
    )


def size(spark: SparkSession, path: str) -> int:
    """Return the total size of ``path`` in bytes, including subdirectories."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return sum(
        fs.getContentSummary(status.getPath()).getLength()
        for status in fs.globStatus(hadoop_path) or ()
    )


def compute_fingerprint(spark: SparkSession, path: str) -> str:
    """Return a SHA-256 digest of the paths, sizes and modification times of the data files in ``path``."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    statuses = _iter_data_files(fs, fs.globStatus(hadoop_path) or ())
    entries = sorted(
        (status.getPath().toString(), status.getLen(), status.getModificationTime())
        for status in statuses
    )
    return hashlib.sha256(repr(entries).encode()).hexdigest()


def read_first_bytes(spark: SparkSession, path: str, num_bytes: int) -> bytes:
    """Read up to ``num_bytes`` decompressed bytes from the first non-empty data file in ``path``."""
    fs, file_path = _find_first_data_file(spark, path)
    codec = _get_hadoop_class(spark, "io.compress.CompressionCodecFactory")(
        fs.getConf()
    ).getCodec(file_path)
    return _read_and_close(
        codec.createInputStream(fs.open(file_path)) if codec else fs.open(file_path),
        num_bytes,
    )


def copy_single_data_file(spark: SparkSession, src_dir: str, dest_path: str) -> None:
    """Copy the single data file in ``src_dir`` to the file ``dest_path``."""
    src_fs, src_file = _find_first_data_file(spark, src_dir)
    dest_fs, dest_file = _get_fs_and_path(spark, dest_path)
    _get_hadoop_class(spark, "io.IOUtils").copyBytes(
        src_fs.open(src_file), dest_fs.create(dest_file, True), 1 << 16, True
    )


def read_metadata_file(spark: SparkSession, path: str) -> str:
    """Return the text of a small metadata file, or an empty string if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return (
        _read_and_close(fs.open(hadoop_path), 1 << 20).decode()
        if fs.exists(hadoop_path)
        else ""
    )


def write_metadata_file(spark: SparkSession, path: str, text: str = "") -> None:
    """Create or overwrite a small metadata file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def get_temp_root(spark: SparkSession) -> str:
    """Return the temporary directory from the session's Hadoop configuration."""
    return spark._jsc.hadoopConfiguration().get("hadoop.tmp.dir")


def create_temp_dir(spark: SparkSession, parent: str, name: str) -> str:
    """Create a directory that is deleted when the application exits. Fail if it already exists."""
    path = join(parent, name)
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if fs.exists(hadoop_path) or not fs.mkdirs(hadoop_path):
        raise FileExistsError(f"Cannot make a new folder at {path}")
    fs.deleteOnExit(hadoop_path)
    return path


def require_disjoint_paths(
    spark: SparkSession, output_path: str, *input_paths: str | None
) -> None:
    """Raise if the output equals, contains or is inside an input, since overwriting it would destroy data."""
    output_prefix = join(qualify_path(spark, output_path), "")
    for path in filter(None, input_paths):
        input_prefix = join(qualify_path(spark, path), "")
        if input_prefix.startswith(output_prefix) or output_prefix.startswith(
            input_prefix
        ):
            raise ValueError(f"The output {output_path} overlaps the input {path}")


def require_safe_overwrite(spark: SparkSession, path: str) -> None:
    """Raise if ``path`` holds anything other than previous job output, so a mistyped path cannot destroy data."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return
    num_visible, num_part_files = (
        len(fs.globStatus(hadoop_path.suffix(pattern)) or ())
        for pattern in ("/[^_.]*", "/part-*")
    )
    if fs.isFile(hadoop_path) or num_visible > num_part_files:
        raise ValueError(f"{path} holds files that no job wrote; choose another output")


def _get_hadoop_class(spark: SparkSession, name: str):
    return getattr(spark._jvm, f"org.apache.hadoop.{name}")


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = _get_hadoop_class(spark, "fs.Path")(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def _find_first_data_file(spark: SparkSession, path: str):
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if (
        status := next(_iter_data_files(fs, fs.globStatus(hadoop_path) or ()), None)
    ) is None:
        raise FileNotFoundError(f"No data found at {path}")
    return fs, status.getPath()


def _iter_data_files(fs, statuses) -> Iterator:
    for status in statuses:
        if status.isDirectory():
            children = fs.listStatus(status.getPath())
            visible_children = (
                child
                for child in children
                if not child.getPath().getName().startswith(("_", "."))
            )
            yield from _iter_data_files(fs, visible_children)
        elif status.getLen():
            yield status


def _read_and_close(stream, num_bytes: int) -> bytes:
    try:
        return bytes(stream.readNBytes(num_bytes))
    finally:
        stream.close()

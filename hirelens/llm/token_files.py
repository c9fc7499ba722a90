"""Token ids stored as Arrow stream files of fixed-length sequences, for zero-copy random access during training.

Each row of a file is one sequence: ``input_ids`` and ``attention_mask`` are fixed-size lists, and ``documents``
lists the ``doc_id`` and ``end`` of each document that ends in it. Documents are packed contiguously and can span
sequences. Only the last sequence of a file is padded, and the mask is false for the padding.

The ``manifest`` Parquet table lists the files in order, with the byte offset of every batch. Each task attempt
writes to a unique file name, and Spark commits the manifest row of only one attempt. Orphan files from lost
executors are therefore never read, and a directory without a manifest is incomplete.
"""

import ctypes
import sys
import uuid
import zlib
from bisect import bisect_right
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial
from itertools import accumulate, chain

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelens.llm.documents import slice_by_bytes
from hirelens.llm.tokenizing import Encoder
from hirelens.sources import files

TEXT_BYTES_PER_FILE = 256 << 20
TEXT_BYTES_PER_STEP = 2 << 20
MANIFEST = "part long, file string, documents long, tokens long, sequences long, batch_rows long, offsets array<long>"
DIGEST = pa.schema(
    [(name, pa.int64()) for name in ("doc_id", "start", "n_tokens", "ids_crc32")]
)


@dataclass(frozen=True)
class TokenLayout:
    """Storage layout for token ids. ``end_id`` is appended to every document and is also the padding token."""

    end_id: int
    sequence_length: int = 2048
    sequences_per_batch: int = 256


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_json: str,
    layout: TokenLayout,
    order_by: Sequence[Column | str] = ("doc_id",),
    text_bytes_per_file: int = TEXT_BYTES_PER_FILE,
) -> DataFrame:
    """Tokenize all texts into the new directory ``path``, in ascending ``order_by`` order, and return the manifest.

    A null or empty text yields only the end id. Nulls sort first, ties are broken by text checksum, and duplicate
    rows are kept. Ids are 16-bit if the vocabulary fits, and 32-bit otherwise. Texts are shuffled once, and each
    task streams its range partition into one file. ``path`` must be accessible to Arrow as well as Spark.
    """
    spark = docs.sparkSession
    texts = docs.select(
        F.col("doc_id").cast("long"),
        "text",
        F.struct(*order_by, F.crc32("text")).alias("place"),
    )
    total_bytes = (
        texts.selectExpr("sum(coalesce(octet_length(text), 0) + 1)").first()[0] or 0
    )
    num_partitions = max(
        spark.sparkContext.defaultParallelism, -(-total_bytes // text_bytes_per_file)
    )
    sorted_texts = (
        texts.repartitionByRange(num_partitions, "place")
        .sortWithinPartitions("place", "doc_id", "text")
        .drop("place")
    )
    write_partition = partial(
        _write_file, files.qualify_path(spark, path), tokenizer_json, layout
    )
    with _override_arrow_batch_size(spark, TEXT_BYTES_PER_STEP):
        sorted_texts.mapInArrow(write_partition, MANIFEST).write.parquet(
            files.join(path, "manifest")
        )
    return spark.read.parquet(files.join(path, "manifest"))


def digest_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read all files and return each document's ``doc_id``, token offset (``start``), ``n_tokens`` and ``ids_crc32``.

    Padding is excluded. The checksum covers the ids, including the end id, as little-endian 32-bit integers.
    """
    manifest = spark.read.parquet(files.join(path, "manifest"))
    # The unpartitioned window holds only one row per file.
    file_offsets = manifest.selectExpr(
        "int(part)", "file", "sum(tokens) OVER (ORDER BY part) - tokens AS start"
    )
    partitioned = file_offsets.repartitionById(max(manifest.count(), 1), "part")
    return partitioned.mapInArrow(
        partial(_digest_files, files.qualify_path(spark, path)),
        " long, ".join(DIGEST.names) + " long",
    )


class TokenSequences:
    """Random access to written sequences by index, for a training data loader. Does not need a Spark session.

    Local files are memory-mapped, and the returned ids and masks are zero-copy views of them.
    """

    def __init__(self, path: str):
        self.path = str(path)
        fs, manifest_path = _locate(files.join(self.path, "manifest"))
        self.parts = (
            pq.read_table(manifest_path, filesystem=fs).sort_by("part").to_pylist()
        )
        self.firsts = list(
            accumulate((part["sequences"] for part in self.parts), initial=0)
        )

    def __len__(self) -> int:
        return self.firsts[-1]

    def __getitem__(self, number: int) -> tuple[pa.Array, pa.Array]:
        """Return the input ids and attention mask of one sequence."""
        if not 0 <= number < len(self):
            raise IndexError(number)
        part_idx = bisect_right(self.firsts, number) - 1
        part = self.parts[part_idx]
        batch_idx, row_idx = divmod(number - self.firsts[part_idx], part["batch_rows"])
        with _open_input_file(f"{self.path}/{part['file']}") as file:
            schema = pa.ipc.read_schema(file)
            file.seek(part["offsets"][batch_idx])
            batch = pa.ipc.read_record_batch(pa.ipc.read_message(file), schema)
        return (
            batch["input_ids"][row_idx].values,
            batch["attention_mask"][row_idx].values,
        )


@contextmanager
def _override_arrow_batch_size(spark: SparkSession, size: int) -> Iterator[None]:
    """Temporarily limit the Arrow batch size, since both Python and the JVM hold several copies of each batch."""
    conf_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    previous_value = spark.conf.get(conf_key)
    spark.conf.set(conf_key, size)
    try:
        yield
    finally:
        spark.conf.set(conf_key, previous_value)


def _locate(path: str) -> tuple[FileSystem, str]:
    # Hadoop does not percent-encode local paths, so they cannot be parsed as URIs.
    if path.startswith("file:") or "://" not in path:
        return LocalFileSystem(), path.removeprefix("file://").removeprefix("file:")
    return FileSystem.from_uri(path)


def _open_input_file(path: str) -> pa.NativeFile:
    fs, fs_path = _locate(path)
    return (
        pa.memory_map(fs_path)
        if isinstance(fs, LocalFileSystem)
        else fs.open_input_file(fs_path)
    )


def _write_file(
    folder: str,
    tokenizer_json: str,
    layout: TokenLayout,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Write a partition's documents to one file and yield its manifest row."""
    if (first_input := next(batches, None)) is None:
        return
    chunks = (
        batch[row_slice]
        for batch in chain([first_input], batches)
        for row_slice in slice_by_bytes(batch["text"], TEXT_BYTES_PER_STEP)
    )
    packed = _pack_sequences(chunks, Encoder(tokenizer_json), layout)
    _release_memory()
    first_batch = next(packed)
    partition_id = TaskContext.get().partitionId()
    entry = {
        "part": partition_id,
        "file": f"part-{partition_id:06d}-{uuid.uuid4().hex}.arrows",
        "documents": 0,
        "tokens": 0,
    }
    entry |= {"sequences": 0, "batch_rows": layout.sequences_per_batch, "offsets": []}

    fs, fs_path = _locate(folder)
    fs.create_dir(fs_path)
    with fs.open_output_stream(f"{fs_path}/{entry['file']}") as sink, pa.ipc.new_stream(
        sink, first_batch.schema
    ) as writer:
        for batch in chain([first_batch], packed):
            # The writer defers writing the schema until the first batch.
            entry["offsets"].append(sink.tell() or first_batch.schema.serialize().size)
            writer.write_batch(batch)
            entry["documents"] += len(batch["documents"].values)
            entry["tokens"] += batch["attention_mask"].values.true_count
            entry["sequences"] += batch.num_rows
    _release_memory()
    yield pa.RecordBatch.from_pylist([entry])


def _release_memory() -> None:
    """Return freed memory to the OS. The Arrow and C allocators would otherwise hold it for the worker's lifetime."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and hasattr(libc := ctypes.CDLL(None), "malloc_trim"):
        libc.malloc_trim(0)


def _pack_sequences(
    chunks: Iterable[pa.RecordBatch], encoder: Encoder, layout: TokenLayout
) -> Iterator[pa.RecordBatch]:
    """Tokenize ``chunks`` and yield full batches of packed sequences, then a final batch with any remainder."""
    id_dtype = (
        np.uint16
        if max(len(encoder.token_bytes) - 1, layout.end_id) < 1 << 16
        else np.uint32
    )
    tokens_per_batch = layout.sequence_length * layout.sequences_per_batch
    ids = np.empty(0, id_dtype)
    ends = np.empty(0, np.int64)
    doc_ids = pa.array([], pa.int64())
    for chunk in chunks:
        new_ids, new_ends = encoder.encode(chunk["text"])
        ends = np.concatenate(
            [ends, len(ids) + new_ends + np.arange(1, len(new_ends) + 1)]
        )
        ids = np.concatenate(
            [ids, np.insert(new_ids.astype(id_dtype), new_ends, layout.end_id)]
        )
        doc_ids = pa.concat_arrays([doc_ids, chunk["doc_id"]])
        while len(ids) >= tokens_per_batch:
            num_complete = np.searchsorted(ends, tokens_per_batch, side="right")
            yield _sequences(
                ids[:tokens_per_batch],
                ends[:num_complete],
                doc_ids[:num_complete],
                layout,
            )
            ids = ids[tokens_per_batch:]
            ends = ends[num_complete:] - tokens_per_batch
            doc_ids = doc_ids[num_complete:]
    if len(ids):
        yield _sequences(ids, ends, doc_ids, layout)


def _sequences(
    ids: np.ndarray, ends: np.ndarray, doc_ids: pa.Array, layout: TokenLayout
) -> pa.RecordBatch:
    seq_len = layout.sequence_length
    padded = np.pad(ids, (0, -len(ids) % seq_len), constant_values=layout.end_id)
    mask = np.pad(np.ones(len(ids), bool), (0, len(padded) - len(ids)))
    doc_offsets = np.searchsorted(
        ends, np.arange(0, len(padded) + 1, seq_len), side="right"
    ).astype(np.int32)
    documents = pa.StructArray.from_arrays(
        [doc_ids, ((ends - 1) % seq_len + 1).astype(np.int32)], ["doc_id", "end"]
    )
    return pa.record_batch(
        {
            "input_ids": pa.FixedSizeListArray.from_arrays(padded, seq_len),
            "attention_mask": pa.FixedSizeListArray.from_arrays(mask, seq_len),
            "documents": pa.ListArray.from_arrays(doc_offsets, documents),
        }
    )


def _digest_files(
    folder: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
        with _open_input_file(f"{folder}/{entry['file']}") as file:
            yield from _digest_file(pa.ipc.open_stream(file), entry["start"])


def _digest_file(
    batches: Iterable[pa.RecordBatch], start: int
) -> Iterator[pa.RecordBatch]:
    """Yield the digests of one file's documents. The count and checksum carry over when a document spans batches."""
    count = checksum = 0
    for batch in batches:
        seq_len = batch["input_ids"].type.list_size
        ids = (
            batch["input_ids"]
            .values.filter(batch["attention_mask"].values)
            .to_numpy()
            .astype("<u4")
        )
        documents = batch["documents"].flatten()
        ends = (
            batch["documents"].value_parent_indices().to_numpy() * seq_len
            + documents.field("end").to_numpy()
        )
        *completed, remainder = np.split(ids, ends)
        rows = []
        for doc_id, tail_ids in zip(documents.field("doc_id").to_pylist(), completed):
            count += len(tail_ids)
            rows.append((doc_id, start, count, zlib.crc32(tail_ids, checksum)))
            start, count, checksum = start + count, 0, 0
        count = count + len(remainder)
        checksum = zlib.crc32(remainder, checksum)
        yield pa.RecordBatch.from_struct_array(pa.array(rows, pa.struct(DIGEST)))

"""Versioned table directories with atomic multi-table commits."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from hirelens import schemas
from hirelens.runtime import run_concurrently
from hirelens.sources import files
from hirelens.sources.buckets import read_bucket_count, read_bucketed, write_bucketed
from hirelens.sources.tables import read_table, write_table

COMMIT_MARKER = "_COMMITTED"
VERSION_DIGITS = 9
VERSION_GLOB = "v" + "[0-9]" * VERSION_DIGITS

# The two large star schema tables, which nearly every report joins.
BUCKETED_TABLES = ("fact_jobs", "job_skills")


def write_tables(
    tables: Mapping[str, DataFrame], output_dir: str, buckets: int | None = None
) -> dict[str, DataFrame]:
    """Write ``tables`` concurrently to ``output_dir`` and return DataFrames backed by the written files."""

    def write(name: str) -> DataFrame:
        if buckets and name in BUCKETED_TABLES:
            return write_bucketed(tables[name], files.join(output_dir, name), buckets)
        return write_table(tables[name], files.join(output_dir, name))

    spark = next(iter(tables.values())).sparkSession
    return dict(
        zip(tables, run_concurrently(spark, *[partial(write, name) for name in tables]))
    )


class TableFolder:
    """A directory of named tables, such as an input data directory or a warehouse.

    A table is stored at ``NAME.parquet``, ``NAME`` or ``NAME.csv``, or in a numbered version such as
    ``v000000002/NAME``. A version contains only the tables written by one job and becomes visible once
    its commit marker exists. The latest version containing a table is that table's current state, so an
    interrupted job has no effect and files are never removed from under active readers. Concurrent
    writers are not supported. If ``as_of`` is set, later versions are ignored.
    """

    def __init__(self, spark: SparkSession, path: str, as_of: int | None = None):
        self.spark = spark
        self.path = str(path)
        self.as_of = as_of

    def find(self, name: str) -> str | None:
        """Return the path of a table's current version, or None if the table does not exist."""
        if versions := self.history(name):
            return versions[max(versions)]
        unversioned_paths = (
            files.join(self.path, name + suffix) for suffix in (".parquet", "", ".csv")
        )
        return next(
            (path for path in unversioned_paths if files.exists(self.spark, path)), None
        )

    def locate(self, name: str) -> str:
        """Like :meth:`find`, but raise ``FileNotFoundError`` if the table does not exist."""
        if (path := self.find(name)) is None:
            raise FileNotFoundError(
                f"No table {name} in {self.path}; put it there as {name}.parquet or {name}.csv"
            )
        return path

    def read(self, name: str, schema: StructType | None = None) -> DataFrame:
        """Read a table with its declared schema.

        Versioned tables and ``NAME.parquet`` are assumed to match the schema, which saves a Spark job per read.
        """
        path = self.locate(name)
        schema = schema or schemas.TABLES[name]
        if path in (files.join(self.path, name), files.join(self.path, f"{name}.csv")):
            return read_table(self.spark, path, schema)
        if name in BUCKETED_TABLES and (buckets := read_bucket_count(self.spark, path)):
            return read_bucketed(self.spark, path, schema, buckets)
        return self.spark.read.schema(schema).parquet(path)

    def star(self) -> schemas.StarSchema:
        """Read the three star schema tables as of the same version."""
        return schemas.StarSchema(*map(self._pinned().read, schemas.STAR_TABLES))

    def skill_tables(self) -> tuple[DataFrame, DataFrame]:
        """Read the skill dimension and the bridge table, for analyses that need no job attributes."""
        pinned = self._pinned()
        return pinned.read("dim_skills"), pinned.read("job_skills")

    def history(self, name: str) -> dict[int, str]:
        """Return the table's path in each committed version that contains it, keyed by version number."""
        paths_by_version = self._versions_with(name)
        committed = self._committed() if paths_by_version else ()
        return {
            version: path
            for version, path in paths_by_version.items()
            if version in committed
        }

    def version_path(self, version: int) -> str:
        """Return the directory of a version, whether or not it exists."""
        return files.join(self.path, f"v{version:0{VERSION_DIGITS}d}")

    def is_committed(self, version: int) -> bool:
        """Return whether a version has a commit marker."""
        return files.exists(
            self.spark, files.join(self.version_path(version), COMMIT_MARKER)
        )

    @contextmanager
    def new_version(self, version: int | None = None) -> Iterator[str]:
        """Yield a version directory to write tables to, and commit it if the block exits without an error."""
        if version is None:
            existing_dirs = files.glob_paths(
                self.spark, files.join(self.path, VERSION_GLOB)
            )
            version = (
                int(existing_dirs[-1][-VERSION_DIGITS:]) + 1 if existing_dirs else 1
            )
        yield self.version_path(version)
        files.write_metadata_file(
            self.spark, files.join(self.version_path(version), COMMIT_MARKER)
        )

    def publish(
        self,
        tables: Mapping[str, DataFrame],
        version: int | None = None,
        buckets: int | None = None,
    ) -> dict[str, DataFrame]:
        """Atomically replace ``tables`` and return the written tables. ``buckets`` applies to ``BUCKETED_TABLES``."""
        with self.new_version(version) as version_dir:
            return write_tables(tables, version_dir, buckets)

    def buckets(self) -> int | None:
        """Return the bucket count of ``fact_jobs``, or None if it is not bucketed."""
        return read_bucket_count(self.spark, self.locate("fact_jobs"))

    def superseded(self, name: str) -> list[str]:
        """Return the paths of a table's older versions. They are never deleted; apply your own retention policy."""
        return list(self.history(name).values())[:-1]

    def _committed(self) -> set[int]:
        return {
            version
            for version in self._versions_with(COMMIT_MARKER)
            if self.as_of is None or version <= self.as_of
        }

    def _pinned(self) -> "TableFolder":
        """Return a view pinned to the current version, so a commit between reads cannot mix old and new tables."""
        return TableFolder(self.spark, self.path, max(self._committed(), default=-1))

    def _versions_with(self, name: str) -> dict[int, str]:
        paths = files.glob_paths(self.spark, files.join(self.path, VERSION_GLOB, name))
        return {int(path.split("/")[-2][1:]): path for path in paths}

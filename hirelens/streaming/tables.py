"""A keyed Parquet table with exactly-once upserts for streaming micro-batches."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hirelens.runtime import create_local_df
from hirelens.sources import files
from hirelens.sources.folders import TableFolder

MIN_DELTAS_TO_COMPACT = 8
# Beyond this many deltas, file listing becomes slow regardless of their size.
MAX_DELTAS = 256
LATEST_SNAPSHOT_FILE = "_LATEST_SNAPSHOT"


class UpsertTable:
    """A merge-on-read table with one row per ``key``.

    ``aggregations`` maps each non-key column to the SQL aggregate function that merges its values.

    To avoid rewriting the whole table for every batch, each batch is stored as a delta, which :meth:`read`
    merges by key. Deltas are compacted into a new snapshot once there are at least ``min_changes_to_fold``
    of them and they reach half the snapshot's size. This keeps the amortized cost of an upsert proportional
    to the batch size.

    Each batch is committed with its id as the version number, so a batch replayed after a restart is skipped.
    Batch ids are contiguous, so active versions are found by counting up from the latest-snapshot pointer file.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        key: Sequence[str],
        aggregations: Mapping[str, str],
        min_changes_to_fold: int = MIN_DELTAS_TO_COMPACT,
    ):
        self.spark = spark
        self.folder = TableFolder(spark, path)
        self.schema = schema
        self.key = key
        self.merge = aggregations
        self.min_changes_to_fold = min_changes_to_fold

    def read(self) -> DataFrame:
        """Return the current rows, or an empty DataFrame before the first batch."""
        snapshot_paths, delta_paths = self._live_parts()
        df = self._scan(snapshot_paths + delta_paths)
        return self.combine(df) if len(snapshot_paths + delta_paths) > 1 else df

    def stored_before(self, batch_id: int) -> DataFrame:
        """Return the unmerged rows of all batches before ``batch_id``. The result may contain duplicate keys."""
        snapshot_paths, delta_paths = self._live_parts(batch_id)
        return self._scan(snapshot_paths + delta_paths)

    def combine(self, df: DataFrame) -> DataFrame:
        """Aggregate ``df`` to one row per key. Map-side partial aggregation keeps hot keys cheap."""
        return df.groupBy(*self.key).agg(
            *[
                F.expr(f"{agg_func}({name}) AS {name}")
                for name, agg_func in self.merge.items()
            ]
        )

    def upsert(self, df: DataFrame, batch_id: int) -> None:
        """Insert the rows of ``df`` that have new keys, and merge the rest into the existing rows."""
        if self.folder.is_committed(batch_id):
            return
        df = df.select(*self.schema.names)
        snapshot_paths, delta_paths = self._live_parts()
        if self._should_fold(snapshot_paths, delta_paths):
            part = "snapshot"
            df = self._scan(snapshot_paths + delta_paths).union(df)
        else:
            part = "changes"
        # Sorting enables data skipping for readers that filter by key.
        self._publish(part, self.combine(df).sortWithinPartitions(*self.key), batch_id)

    def replace(self, df: DataFrame, batch_id: int) -> None:
        """Overwrite the table with ``df`` as of ``batch_id``. Intended for tables that stay small."""
        if not self.folder.is_committed(batch_id):
            self._publish("snapshot", df, batch_id)

    def superseded(self) -> list[str]:
        """Return the version paths compacted into the latest snapshot. Expire them with your own retention policy."""
        snapshot_version = max(self.folder.history("snapshot"), default=-1)
        compacted_paths = [
            path
            for version, path in self.folder.history("changes").items()
            if version < snapshot_version
        ]
        return sorted(
            path.rpartition("/")[0]
            for path in self.folder.superseded("snapshot") + compacted_paths
        )

    def _publish(self, part: str, df: DataFrame, batch_id: int) -> None:
        self.folder.publish({part: df}, batch_id)
        if part == "snapshot":
            files.write_metadata_file(
                self.spark,
                files.join(self.folder.path, LATEST_SNAPSHOT_FILE),
                str(batch_id),
            )

    def _live_parts(
        self, before_version: float = math.inf
    ) -> tuple[list[str], list[str]]:
        """Return the paths of the latest snapshot, if any, and its subsequent deltas, below ``before_version``."""
        pointer = files.read_metadata_file(
            self.spark, files.join(self.folder.path, LATEST_SNAPSHOT_FILE)
        )
        if (
            pointer
            and int(pointer) < before_version
            and self.folder.is_committed(int(pointer))
        ):
            version = int(pointer)
        else:
            version = max(
                (v for v in self.folder.history("snapshot") if v < before_version),
                default=0,
            )
        snapshot_paths, delta_paths = [], []
        while version < before_version and self.folder.is_committed(version):
            if files.exists(
                self.spark,
                path := files.join(self.folder.version_path(version), "snapshot"),
            ):
                snapshot_paths, delta_paths = [path], []
            else:
                delta_paths.append(
                    files.join(self.folder.version_path(version), "changes")
                )
            version += 1
        return snapshot_paths, delta_paths

    def _scan(self, paths: list[str]) -> DataFrame:
        if not paths:
            return create_local_df(self.spark, [], self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths)

    def _should_fold(self, snapshot_paths: list[str], delta_paths: list[str]) -> bool:
        if len(delta_paths) < self.min_changes_to_fold:
            return False
        snapshot_bytes, delta_bytes = (
            sum(files.size(self.spark, path) for path in paths)
            for paths in (snapshot_paths, delta_paths)
        )
        return 2 * delta_bytes >= snapshot_bytes or len(delta_paths) >= MAX_DELTAS

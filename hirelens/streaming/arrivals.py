"""Stream new files from a directory in checkpointed micro-batches."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from hirelens.sources import files
from hirelens.sources.tables import read_csv_files

# The checkpoint is stored inside the output directory so that the two are always moved or reset together.
CHECKPOINT_FOLDER = "_checkpoint"
# By default Spark silently skips files more than a week older than the newest one, which would drop backfills.
MAX_FILE_AGE = "36500d"
FILE_FORMATS = ("parquet", "csv")
POSITIONS_PER_BATCH = 1 << 38
BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)


@dataclass(frozen=True)
class FileStreamSource:
    """Streams the Parquet or CSV files in ``folder`` as rows of ``schema``, oldest first and regardless of age.

    As in the batch jobs, CSV columns are resolved by name from each file's header. If a CSV file lacks the row
    position (the schema's first column), positions are assigned in arrival order. Parquet file names must not
    contain glob characters such as brackets, which make Spark read the other files in the batch twice.
    """

    spark: SparkSession
    folder: str
    schema: StructType
    files_per_batch: int = 1000
    file_format: str = "parquet"

    def __post_init__(self):
        if self.file_format not in FILE_FORMATS:
            raise ValueError(
                f"Unknown file format {self.file_format!r}; choose one of {FILE_FORMATS}"
            )

    def follow(
        self,
        process_batch: Callable[[DataFrame, int], None],
        output_path: str,
        interval: str | None = None,
    ) -> StreamingQuery:
        """Call ``process_batch`` with each micro-batch and its id, resuming from the checkpoint in ``output_path``.

        With a trigger ``interval`` such as '5 minutes', the query keeps running. Without one, it stops after
        processing the files currently available. After a restart, the last batch may be replayed with the same id.
        """
        reader = self.spark.readStream.options(
            maxFilesPerTrigger=self.files_per_batch, maxFileAge=MAX_FILE_AGE
        )
        if self.file_format == "parquet":
            writer = (
                reader.schema(self.schema)
                .parquet(self.folder)
                .writeStream.foreachBatch(process_batch)
            )
        else:
            paths_df = reader.load(
                self.folder, "binaryFile", BINARY_FILE_SCHEMA
            ).select("path")
            writer = paths_df.writeStream.foreachBatch(
                lambda batch_df, batch_id: process_batch(
                    self._parsed(batch_df, batch_id), batch_id
                )
            )
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return writer.trigger(**trigger).start(
            checkpointLocation=files.join(output_path, CHECKPOINT_FOLDER)
        )

    def _parsed(self, paths_df: DataFrame, batch_id: int) -> DataFrame:
        paths = sorted({files.escape_glob(path) for (path,) in paths_df.collect()})
        return read_csv_files(
            self.spark, paths, self.schema, batch_id * POSITIONS_PER_BATCH
        )

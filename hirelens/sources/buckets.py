"""Parquet tables bucketed by ``job_id``, so that joins and aggregations on it avoid a shuffle.

Spark stores bucketing metadata in the catalog, not with the files. The bucket count is therefore saved
in the table directory, and a temporary catalog entry exists only while writing or opening the table.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from hirelens.sources import files

BUCKET_KEY = "job_id"
BUCKET_COUNT_FILE = "_BUCKETS"


def read_bucket_count(spark: SparkSession, path: str) -> int | None:
    """Return the bucket count of a stored table, or None if it is not bucketed."""
    content = files.read_metadata_file(spark, files.join(path, BUCKET_COUNT_FILE))
    return int(content) if content else None


def write_bucketed(df: DataFrame, path: str, num_buckets: int) -> DataFrame:
    """Write ``df`` to a new directory with one sorted file per bucket, and return the written table."""
    spark = df.sparkSession
    writer = (
        df.repartition(num_buckets, BUCKET_KEY)
        .write.bucketBy(num_buckets, BUCKET_KEY)
        .sortBy(BUCKET_KEY)
    )
    with _temp_table_name(spark) as table_name:
        writer.saveAsTable(
            table_name, format="parquet", path=files.qualify_path(spark, path)
        )
    files.write_metadata_file(
        spark, files.join(path, BUCKET_COUNT_FILE), str(num_buckets)
    )
    return read_bucketed(spark, path, df.schema, num_buckets)


def read_bucketed(
    spark: SparkSession, path: str, schema: StructType, num_buckets: int
) -> DataFrame:
    """Read a table written by :func:`write_bucketed`, exposing its bucketing to the query planner."""
    location = files.qualify_path(spark, path).replace("\\", "\\\\").replace("'", "\\'")
    with _temp_table_name(spark) as table_name:
        spark.sql(
            f"CREATE TABLE {table_name} ({schema.toNullable().toDDL()}) USING parquet "
            f"CLUSTERED BY ({BUCKET_KEY}) SORTED BY ({BUCKET_KEY}) INTO {num_buckets} BUCKETS LOCATION '{location}'"
        )
        return spark.table(table_name)


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique table name and drop the table on exit. The table is external, so its files are kept."""
    table_name = f"hirelens_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")

"""Spark runtime utilities: shared scratch directories, reliable checkpoints and concurrent actions."""

import sys
import uuid
import warnings
from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import Any

import pyarrow as pa
from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hirelens.sources import files

MAX_PARALLEL_ACTIONS = 8
MAX_TASKS_PER_SPLIT = 8
# Spark's default minimum input split size.
MIN_SPLIT_BYTES = 4 << 20


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, which the session names in ``spark.checkpoint.dir``.

    Only a local session may leave the setting out; its ``hadoop.tmp.dir`` then applies.
    """
    is_local = spark.sparkContext.master.partition("[")[0] == "local"
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
    if is_local:
        return checkpoint_dir or files.get_temp_root(spark)
    if not checkpoint_dir:
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    if files.qualify_path(spark, checkpoint_dir).startswith("file:"):
        warnings.warn(
            f"{checkpoint_dir} is on the local file system, so every machine must mount it.",
            stacklevel=1,
        )
    return checkpoint_dir


def create_scratch_dir(spark: SparkSession, purpose: str) -> str:
    """Create an empty directory under the shared directory. It is deleted when the application exits."""
    return files.create_temp_dir(
        spark, get_shared_dir(spark), f"{purpose}-{uuid.uuid4().hex}"
    )


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory, so the result survives executor loss."""
    sc = rows.sparkSession.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(create_scratch_dir(rows.sparkSession, "checkpoints"))
    return rows.checkpoint()


def materialize(rows: DataFrame, purpose: str) -> DataFrame:
    """Like :func:`checkpoint`, but write Parquet to get column pruning and accurate size statistics downstream."""
    path = files.join(create_scratch_dir(rows.sparkSession, purpose), "rows")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame as a local relation, which can be read without a Spark job or Python worker."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_table = pa.Table.from_pylist(
        [dict(zip(struct_type.names, row)) for row in rows],
        to_arrow_schema(struct_type),
    )
    return spark.createDataFrame(arrow_table, struct_type)


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate for ``rows`` without triggering a Spark job."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def repartition_small_scan(df: DataFrame, partition_key: str) -> DataFrame:
    """Repartition a scan that would leave at least half the cores idle, to parallelise CPU-heavy work.

    A large input already has enough splits and is returned unchanged, without a shuffle.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    num_splits = -(-estimate_size_bytes(df) // MIN_SPLIT_BYTES)
    if num_splits > num_cores / 2 or len(df.inputFiles()) > num_cores / 2:
        return df
    return df.repartition(
        min(num_cores, max(num_splits, 1) * MAX_TASKS_PER_SPLIT), partition_key
    )


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list:
    """Run independent Spark actions in a thread pool and return their results in input order."""
    with ThreadPoolExecutor(MAX_PARALLEL_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def register_pickle_by_value(module_name: str) -> None:
    """Serialize a module's functions by value, so executors do not need this package installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])

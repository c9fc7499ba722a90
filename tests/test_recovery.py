"""Check that results are unchanged by task retries and executor data loss."""

from pyspark import TaskContext
from pyspark.sql import DataFrame

from hirelens.operators.cleaning import clean_postings
from hirelens.operators.sampling import sample_exact
from hirelens.queries.cleaning import CLEAN_POSTINGS_SQL
from hirelens.sources.folders import TableFolder
from tests.support import assert_matches_sql, assert_same_rows


def fail_first_task_attempt(df: DataFrame) -> DataFrame:
    """Return the same rows, making every task that reads them fail at the end of its first attempt."""

    def yield_then_fail_once(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError

    return df.repartition(3, "src_ord").mapInArrow(yield_then_fail_once, df.schema)


def simulate_executor_data_loss(spark) -> None:
    """Discard all shuffle output and cached blocks."""
    java_context = spark.sparkContext._jsc
    spark_env = java_context.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd in java_context.getPersistentRDDs().values():
        rdd.unpersist(True)


def test_job_ids_are_stable_after_task_retries_and_executor_data_loss(
    spark, awkward, as_on_a_cluster
):
    jobs = clean_postings(
        fail_first_task_attempt(TableFolder(spark, awkward).read("jobs_raw"))
    )
    assert_matches_sql(jobs, CLEAN_POSTINGS_SQL, awkward)
    simulate_executor_data_loss(spark)
    assert_matches_sql(jobs, CLEAN_POSTINGS_SQL, awkward)


def test_sample_is_stable_after_task_retries(spark, medium):
    postings = TableFolder(spark, medium).read("postings").select("src_ord")
    assert_same_rows(
        sample_exact(fail_first_task_attempt(postings), 50, ["src_ord"]),
        sample_exact(postings, 50, ["src_ord"]),
    )

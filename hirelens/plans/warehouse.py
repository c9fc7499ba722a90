"""Load the star schema into a warehouse and expose it to Spark SQL."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelens import schemas
from hirelens.operators.bounded import broadcast_if_small
from hirelens.operators.integrity import enforce_integrity
from hirelens.operators.typing_faults import (
    CAST_ERROR_COLUMNS,
    get_columns_to_cast,
    find_cast_errors,
)
from hirelens.plans.outcome import Outcome, observe_metrics
from hirelens.reports import demand, market, pay
from hirelens.runtime import run_concurrently
from hirelens.schemas import STAR_TABLES, StarSchema
from hirelens.sources import files
from hirelens.sources.folders import TableFolder
from hirelens.sources.tables import read_as_stored, write_table

VIEWS = {
    "v_skill_demand": lambda star: demand.skill_demand(star.skills, star.pairs),
    "v_salary_by_category": lambda star: pay.salary_by_category(star.jobs),
    "v_jobs_by_city": lambda star: market.jobs_by_city(star.jobs),
}


def load_warehouse(
    spark: SparkSession,
    data_path: str,
    warehouse_path: str,
    buckets: int | None = None,
    strict: bool = False,
) -> Outcome:
    """Atomically replace the warehouse's three tables with those in a data folder.

    Inputs may be Parquet or CSV, and their columns are matched by name to the declared schemas. Any key
    constraint violation raises :class:`IntegrityError` before anything is written. Values that fail to cast
    are stored as null and reported. With ``strict``, a cast error rejects the load instead, and the result's
    rows list the errors. Otherwise the rows are the output of :func:`summarize_warehouse_objects`.

    For a large warehouse, set ``buckets`` to about one per GB of jobs. The load then shuffles jobs and
    pairs by job id once, so reports can skip that shuffle.
    """
    source = TableFolder(spark, data_path)
    raw_tables = run_concurrently(
        spark,
        *[partial(read_as_stored, spark, source.locate(name)) for name in STAR_TABLES],
    )
    raw_tables = dict(zip(STAR_TABLES, raw_tables))
    star = StarSchema(
        *[
            schemas.conform_to_schema(df, schemas.TABLES[name])
            for name, df in raw_tables.items()
        ]
    )
    cast_error_dfs = [
        find_cast_errors(df, schemas.TABLES[name])
        .toDF("row_id", *CAST_ERROR_COLUMNS)
        .withColumn("table_name", F.lit(name))
        for name, df in raw_tables.items()
        if get_columns_to_cast(df, schemas.TABLES[name])
    ]
    metrics, tables = {"faulty_values": 0}, {}
    if cast_error_dfs:
        error_report = _build_error_report(
            reduce(DataFrame.union, cast_error_dfs), "table_name", "column_name"
        )
        if strict and error_report.refused:
            return error_report
        metrics = error_report.figures
        tables = error_report.tables
    enforce_integrity(star)
    TableFolder(spark, warehouse_path).publish(star.tables(), buckets=buckets)

    objects = open_warehouse(spark, warehouse_path)
    summary_df = summarize_warehouse_objects(objects)
    return Outcome(
        summary_df,
        metrics,
        {
            **tables,
            "row_counts": summary_df,
            "jobs_per_category": market.value_distribution(
                objects["fact_jobs"], ["job_category"]
            ),
            "pay_per_category": objects["v_salary_by_category"],
            "top_skills": objects["v_skill_demand"].limit(10),
            "top_cities": objects["v_jobs_by_city"].limit(8),
        },
    )


def load_typed_listings(
    spark: SparkSession, listings_path: str, output_path: str
) -> Outcome:
    """Write raw listings with exact decimal salaries, provided every value casts to its declared type.

    Any cast error rejects the whole load and leaves ``output_path`` unchanged. The result's rows list each
    error with its column's ``fault_count``, so they are empty after a successful load.
    """
    files.require_disjoint_paths(spark, output_path, listings_path)
    raw_df = read_as_stored(spark, listings_path)
    typed_df = schemas.conform_to_schema(raw_df, schemas.TYPED_LISTINGS)
    error_report = _build_error_report(
        find_cast_errors(raw_df, schemas.TYPED_LISTINGS), "column_name"
    )
    if not error_report.refused:
        write_table(typed_df, output_path)
    return error_report


def _build_error_report(errors_df: DataFrame, *group_cols: str) -> Outcome:
    """Report each cast error with the error count of its ``group_cols`` group.

    Collecting the counts is safe because there are only a few distinct columns and reasons.
    """
    reason_counts_df = broadcast_if_small(
        errors_df.groupBy(*group_cols, "reason").agg(F.count("*").alias("faults"))
    )
    column_counts_df = F.broadcast(
        reason_counts_df.groupBy(*group_cols).agg(F.sum("faults").alias("fault_count"))
    )
    error_count = sum(row.faults for row in reason_counts_df.collect())
    report_df = errors_df.join(column_counts_df, list(group_cols)).select(
        *errors_df.columns, "fault_count"
    )
    return Outcome(
        report_df,
        {"faulty_values": error_count},
        {"faults_per_column": reason_counts_df},
        refused=error_count > 0,
    )


def open_warehouse(spark: SparkSession, warehouse_path: str) -> dict[str, DataFrame]:
    """Register the warehouse's current tables and views as temporary views, and return them by name."""
    star = TableFolder(spark, warehouse_path).star()
    objects = star.tables() | {
        name: build_view(star) for name, build_view in VIEWS.items()
    }
    for name, df in objects.items():
        df.createOrReplaceTempView(name)
    return objects


def summarize_warehouse_objects(objects: dict[str, DataFrame]) -> DataFrame:
    """Return each object's kind (table or view) and ``row_count``, plus the sum of ``job_count`` for views."""
    summary_dfs = [
        df.selectExpr(
            f"'{name}' AS object_name",
            f"'{'view' if name in VIEWS else 'table'}' AS object_kind",
            "count(*) AS row_count",
            f"{'coalesce(sum(job_count), 0)' if name in VIEWS else 'bigint(NULL)'} AS job_count_sum",
        )
        for name, df in objects.items()
    ]
    return reduce(DataFrame.union, summary_dfs)


def describe_warehouse(spark: SparkSession, warehouse_path: str) -> Outcome:
    """Return a single-row profile of a warehouse and a preview of its first three jobs."""
    star = TableFolder(spark, warehouse_path).star()
    profile_df = market.dataset_profile(star)
    return Outcome(
        profile_df,
        tables={"profile": profile_df, "preview": market.preview_jobs(star.jobs)},
    )


def query_warehouse(
    spark: SparkSession,
    warehouse_path: str,
    statement: str,
    output_path: str | None = None,
) -> Outcome:
    """Run a SQL statement against a warehouse's tables and views, and preview the result or write it as Parquet."""
    open_warehouse(spark, warehouse_path)
    if output_path is None:
        result_df = spark.sql(statement)
        return Outcome(result_df, tables={"result": result_df})
    files.require_disjoint_paths(spark, output_path, warehouse_path)
    result_df, observation = observe_metrics(
        spark.sql(statement), rows_written="count(*)"
    )
    return Outcome(write_table(result_df, output_path), observation.get)

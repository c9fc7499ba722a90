"""Exporting a warehouse as CSV tables with precomputed measures, for a BI tool."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelens import schemas
from hirelens.plans.outcome import Outcome
from hirelens.reports import demand, fit, market
from hirelens.runtime import checkpoint, run_concurrently
from hirelens.sources import files
from hirelens.sources.csv_files import read_csv, write_csv, write_csv_file
from hirelens.sources.dictionary import load_profile
from hirelens.sources.folders import TableFolder

# For each export, an aggregate that the BI tool can recompute to verify that it imported every row.
CONTROL_TOTALS = {
    "fact_jobs": "sum(bigint(skill_count))",
    "dim_skills": "sum(bigint(job_count))",
    "job_skills": "count(DISTINCT job_id)",
    "summary_stats": "sum(bigint(total_jobs))",
    "skill_fit": "sum(bigint(job_count)) FILTER (WHERE you_have = 'Yes')",
}

SINGLE_FILE_EXPORTS = ("dim_skills", "summary_stats", "skill_fit")

SKILL_FIT_SCHEMA = schemas.build_schema(
    schemas.DIM_SKILLS,
    job_count=schemas.LONG,
    pct_of_jobs=schemas.DOUBLE,
    avg_salary_for_skill=schemas.DOUBLE,
    you_have=schemas.TEXT,
    status=schemas.TEXT,
)


def export_bi_tables(
    spark: SparkSession,
    warehouse_path: str,
    export_path: str,
    profile_path: str | None = None,
) -> Outcome:
    """Overwrite the five CSV exports in ``export_path``.

    ``fact_jobs`` and ``job_skills`` are directories of part files. The other three have at most one row per skill
    and are single files such as ``skill_fit.csv``, so that a dashboard can reference them directly. The result's
    rows are the manifest from :func:`build_manifest`.
    """
    warehouse = TableFolder(spark, warehouse_path)
    files.require_disjoint_paths(
        spark, export_path, *map(warehouse.locate, schemas.STAR_TABLES), profile_path
    )
    star = warehouse.star()
    profile = load_profile(spark, profile_path)

    def export_table(name: str, df: DataFrame) -> None:
        (write_csv_file if name in SINGLE_FILE_EXPORTS else write_csv)(
            df, _get_export_location(export_path, name)
        )

    def export_skills() -> None:
        stats = checkpoint(demand.skill_stats(star))
        skill_fit = (
            fit.skill_fit(stats, profile)
            .coalesce(1)
            .sortWithinPartitions(*demand.demand_sort_order())
        )
        run_concurrently(
            spark,
            partial(export_table, "dim_skills", stats),
            partial(export_table, "skill_fit", skill_fit),
        )

    run_concurrently(
        spark,
        export_skills,
        lambda: export_table("summary_stats", market.summary_stats(star.jobs)),
        lambda: export_table("fact_jobs", market.jobs_enriched(star.jobs, star.pairs)),
        lambda: export_table("job_skills", star.pairs),
    )
    manifest = build_manifest(spark, export_path)
    return Outcome(manifest, tables={"exports": manifest})


def read_export(spark: SparkSession, export_path: str, name: str) -> DataFrame:
    """Read an export with all columns as strings. Only empty fields are read as null."""
    return read_csv(spark, _get_export_location(export_path, name), null_words=())


def read_skill_fit(spark: SparkSession, export_path: str) -> DataFrame:
    """Read the ``skill_fit`` export and cast it to ``SKILL_FIT_SCHEMA``."""
    return schemas.conform_to_schema(
        read_export(spark, export_path, "skill_fit"), SKILL_FIT_SCHEMA
    )


def build_manifest(spark: SparkSession, export_path: str) -> DataFrame:
    """Return each export's sorted column names, row count and control total, as read back from its files."""

    def summarize_export(name: str) -> DataFrame:
        df = read_export(spark, export_path, name)
        return df.select(
            F.lit(name).alias("export_name"),
            F.lit(",".join(sorted(df.columns))).alias("column_names"),
            F.expr("count(*) AS row_count"),
            F.expr(f"coalesce({CONTROL_TOTALS[name]}, 0) AS control_total"),
        )

    return reduce(DataFrame.union, map(summarize_export, CONTROL_TOTALS))


def _get_export_location(export_path: str, name: str) -> str:
    return files.join(
        export_path, f"{name}.csv" if name in SINGLE_FILE_EXPORTS else name
    )

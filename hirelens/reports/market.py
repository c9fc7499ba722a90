"""Market-wide reports: table sizes, summary metrics and job distributions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hirelens.functions.numbers import mean, percent, row_count_subquery, round_amount
from hirelens.operators.numbering import top_k
from hirelens.operators.quantiles import (
    MEDIAN,
    cube_cells,
    exact_quantiles,
    median_subquery,
    value_counts,
)
from hirelens.schemas import StarSchema

JOB_LABEL_COLUMNS = ("source", "job_category", "city", "seniority", "work_model")
DASHBOARD_FILTERS = ("job_category", "city", "work_model", "seniority")


def dataset_profile(star: StarSchema) -> DataFrame:
    """Return one row with the three table row counts, the posting date range and the salary coverage."""
    job_stats = star.jobs.agg(
        F.count("*").alias("job_count"),
        F.min("date_posted").alias("first_posted"),
        F.max("date_posted").alias("last_posted"),
        F.count("salary_avg").alias("salaried_count"),
    )
    return job_stats.select(
        "job_count",
        row_count_subquery(star.skills).alias("skill_count"),
        row_count_subquery(star.pairs).alias("pair_count"),
        "first_posted",
        "last_posted",
        "salaried_count",
        percent("salaried_count", "job_count", 0).alias("pct_salaried"),
    )


def preview_jobs(jobs: DataFrame, num_rows: int = 3) -> DataFrame:
    """Return the first ``num_rows`` jobs ordered by ``job_id``."""
    return jobs.orderBy("job_id").limit(num_rows)


def jobs_enriched(jobs: DataFrame, job_skills: DataFrame) -> DataFrame:
    """Add ``has_salary``, ``salary_avg_filled`` (nulls filled with zero) and ``skill_count`` to each job."""
    skill_counts = job_skills.groupBy("job_id").agg(F.count("*").alias("pair_count"))
    return jobs.join(skill_counts, "job_id", "left").select(
        *jobs.columns,
        F.when(F.isnull("salary_avg"), "No").otherwise("Yes").alias("has_salary"),
        F.zeroifnull(F.col("salary_avg").cast("double")).alias("salary_avg_filled"),
        F.zeroifnull("pair_count").alias("skill_count"),
    )


def jobs_by_city(jobs: DataFrame) -> DataFrame:
    """Return the total job count and the mean of the non-null salaries for each city."""
    city_stats = jobs.groupBy("city").agg(
        F.count("*").alias("job_count"),
        round_amount(mean("salary_avg"), half_up=True).alias("avg_salary"),
    )
    return city_stats.orderBy(F.desc("job_count"), "city")


def get_top_values(df: DataFrame, column: str, k: int = 10) -> DataFrame:
    """Return the ``k`` most frequent non-null values of a column, ranked, with their ``row_count``."""
    counts = (
        df.filter(F.isnotnull(column))
        .groupBy(column)
        .agg(F.count("*").alias("row_count"))
    )
    return top_k(counts, k, F.desc("row_count"), column)


def mode_subquery(df: DataFrame, column: str) -> Column:
    """Return a column's most frequent value as a scalar subquery, breaking ties by code-point order."""
    return get_top_values(df, column, 1).select(column).scalar()


def value_distribution(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the count, percentage of all rows and rank of each non-null value in ``columns``, in one scan."""
    unpivoted = df.unpivot([], list(columns), "column_name", "value")
    counts = unpivoted.groupBy("column_name", "value").agg(
        F.count("*").alias("row_count")
    )
    column_window = Window.partitionBy("column_name")
    with_pct = counts.withColumn(
        "pct", percent("row_count", F.sum("row_count").over(column_window), 1)
    )
    rank = F.row_number().over(column_window.orderBy(F.desc("row_count"), "value"))
    return with_pct.filter("value IS NOT NULL").withColumn("rank", rank)


def label_distribution(jobs: DataFrame, skills: DataFrame) -> DataFrame:
    """Return the :func:`value_distribution` of the five job label columns and of ``skill_category``."""
    return value_distribution(jobs, JOB_LABEL_COLUMNS).union(
        value_distribution(skills, ["skill_category"])
    )


def summary_stats(jobs: DataFrame) -> DataFrame:
    """Return one row of dashboard metrics for jobs with a salary. The top category and city use all jobs."""
    salaried_stats = jobs.filter("salary_avg IS NOT NULL").agg(
        F.count("*").alias("total_jobs"),
        F.count_distinct("company").alias("total_companies"),
        F.count_distinct("city").alias("total_cities"),
        mean("salary_avg").alias("avg_salary"),
        F.min("salary_avg").alias("min_salary"),
        F.max("salary_avg").alias("max_salary"),
    )
    salary_columns = ("avg_salary", "median_salary", "min_salary", "max_salary")
    return salaried_stats.withColumn(
        "median_salary", median_subquery(jobs, "salary_avg")
    ).select(
        "total_jobs",
        "total_companies",
        "total_cities",
        *[round_amount(name, half_up=True).alias(name) for name in salary_columns],
        mode_subquery(jobs, "job_category").alias("top_category"),
        mode_subquery(jobs, "city").alias("top_city"),
    )


def market_overview(jobs: DataFrame) -> DataFrame:
    """Summarise all jobs in one unrounded row: counts, mean and median salary, salary coverage and top category."""
    totals = jobs.agg(
        F.count("*").alias("total_jobs"),
        F.count_distinct("company").alias("total_companies"),
        mean("salary_avg").alias("avg_salary"),
        F.count("salary_avg").alias("salaried"),
    )
    return totals.select(
        "total_jobs",
        "total_companies",
        "avg_salary",
        median_subquery(jobs, "salary_avg").cast("double").alias("median_salary"),
        percent("salaried", "total_jobs").alias("pct_with_salary"),
        mode_subquery(jobs, "job_category").alias("top_category"),
    )


def market_slices(
    jobs: DataFrame, dimensions: Sequence[str] = DASHBOARD_FILTERS
) -> DataFrame:
    """Compute exact metrics for every combination of the non-nullable ``dimensions``; null means all values.

    Distinct counts and medians are not additive, and a plain cube would shuffle every job once per
    grouping set. Instead, jobs are pre-aggregated to counts and repartitioned by company before the
    explode, so each task aggregates its own companies locally and shuffles only totals.
    """
    cell_key = F.struct(*dimensions)
    company_job_counts = (
        jobs.groupBy("company", cell_key.alias("finest")).count().repartition("company")
    )
    cell_counts = (
        company_job_counts.withColumn(
            "slice", F.explode(cube_cells(dimensions, "finest"))
        )
        .groupBy("company", "slice")
        .agg(F.sum("count").alias("jobs"))
        .groupBy("slice")
        .agg(
            F.sum("jobs").alias("job_count"), F.count("company").alias("company_count")
        )
    )
    salary_stats = exact_quantiles(
        value_counts(jobs, dimensions, "salary_avg"), dimensions, MEDIAN, cube=True
    )
    return cell_counts.join(
        salary_stats.withColumn("slice", cell_key), "slice", "left"
    ).select(
        "slice.*",
        "job_count",
        "company_count",
        F.zeroifnull("size").alias("salaried_count"),
        F.col("mean").alias("avg_salary"),
        F.col("median").cast("double").alias("median_salary"),
    )

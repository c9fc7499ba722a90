"""Salary reports over jobs with a non-null ``salary_avg``. Zeros and outliers are kept, and quantiles are exact."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hirelens.functions.numbers import mean, round_amount
from hirelens.functions.pay import midpoint
from hirelens.operators.bounded import broadcast_if_small
from hirelens.operators.cleaning import categorize_title
from hirelens.operators.numbering import top_k
from hirelens.operators.quantiles import (
    MEDIAN,
    QUARTILES,
    exact_quantiles,
    value_counts,
)
from hirelens.schemas import StarSchema
from hirelens.vocabulary import UNSPECIFIED_SENIORITY, OTHER

# Minimum sample size for a skill's mean salary to be meaningful.
MIN_SALARIED_JOBS = 10


def filter_salaried_jobs(jobs: DataFrame) -> DataFrame:
    """Return the jobs with a non-null ``salary_avg``."""
    return jobs.filter("salary_avg IS NOT NULL")


def salary_counts(jobs: DataFrame) -> DataFrame:
    """Count jobs by category, seniority and salary into a ``jobs`` column.

    The summary, box plot and violin plot reports accept this in place of the jobs table, so they can share one scan.
    """
    return (
        filter_salaried_jobs(jobs)
        .groupBy("job_category", "seniority", "salary_avg")
        .agg(F.count("*").alias("jobs"))
    )


def _ensure_salary_counts(jobs: DataFrame) -> DataFrame:
    """Return salaried jobs with a ``jobs`` weight column of 1, or the input itself if already pre-aggregated."""
    return (
        jobs
        if "jobs" in jobs.columns
        else filter_salaried_jobs(jobs).withColumn("jobs", F.lit(1))
    )


def _compute_group_quantiles(
    salaries: DataFrame, group_col: str, quantiles: dict[str, float]
) -> DataFrame:
    return exact_quantiles(
        value_counts(salaries, [group_col], "salary_avg", "jobs"),
        [group_col],
        quantiles,
    )


def salary_by_category(jobs: DataFrame) -> DataFrame:
    """Return the mean salary, lowest ``salary_min`` and highest ``salary_max`` for each job category."""
    category_stats = (
        filter_salaried_jobs(jobs)
        .groupBy("job_category")
        .agg(
            F.count("*").alias("job_count"),
            round_amount(mean("salary_avg"), half_up=True).alias("avg_salary"),
            round_amount(F.min("salary_min"), half_up=True).alias("min_salary"),
            round_amount(F.max("salary_max"), half_up=True).alias("max_salary"),
        )
    )
    return category_stats.orderBy(F.desc("avg_salary"), "job_category")


def salary_summary(jobs: DataFrame) -> DataFrame:
    """Return the mean, median, range and sample standard deviation of salary for each job category."""
    salaries = _ensure_salary_counts(jobs)
    with_stats = salaries.join(
        broadcast_if_small(_compute_group_quantiles(salaries, "job_category", MEDIAN)),
        "job_category",
    )
    summary = with_stats.groupBy("job_category", "mean", "median").agg(
        F.sum("jobs").alias("job_count"),
        F.min("salary_avg").alias("min"),
        F.max("salary_avg").alias("max"),
        F.expr(
            "sqrt(try_divide(sum(jobs * pow(salary_avg - mean, 2)), sum(jobs) - 1)) AS std"
        ),
    )
    rounded_stats = [
        round_amount(name).alias(f"{name}_salary")
        for name in ("mean", "median", "min", "max", "std")
    ]
    return summary.select("job_category", "job_count", *rounded_stats).orderBy(
        F.desc("median_salary"), "job_category"
    )


def _add_iqr_inliers(jobs: DataFrame, group_col: str) -> DataFrame:
    """Add the group's quartiles and an ``inlier`` column: the salary if within 1.5 IQR of them, otherwise null."""
    salaries = _ensure_salary_counts(jobs)
    quartiles = _compute_group_quantiles(salaries, group_col, QUARTILES).select(
        group_col, *QUARTILES
    )
    is_inlier = F.expr(
        "salary_avg BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1)"
    )
    return salaries.join(broadcast_if_small(quartiles), group_col).withColumn(
        "inlier", F.when(is_inlier, F.col("salary_avg"))
    )


def _box_plot_aggregates() -> list[Column]:
    return [
        F.sum("jobs").alias("job_count"),
        *[F.first(name).cast("double").alias(name) for name in QUARTILES],
        F.min("inlier").cast("double").alias("whisker_low"),
        F.max("inlier").cast("double").alias("whisker_high"),
        F.expr("sum(if(inlier IS NULL, jobs, 0)) AS outlier_count"),
    ]


def salary_box_by_category(jobs: DataFrame) -> DataFrame:
    """Compute salary box plot statistics for each job category except 'Other'."""
    categorized_jobs = jobs.filter(F.col("job_category") != OTHER)
    return (
        _add_iqr_inliers(categorized_jobs, "job_category")
        .groupBy("job_category")
        .agg(*_box_plot_aggregates())
    )


def salary_distribution_by_seniority(
    jobs: DataFrame, bin_width: int = 10_000
) -> DataFrame:
    """Compute violin plot data: non-empty salary bins and box plot statistics for each specified seniority."""
    jobs_with_seniority = jobs.filter(F.col("seniority") != UNSPECIFIED_SENIORITY)
    bin_start = (F.col("salary_avg") - F.pmod("salary_avg", F.lit(bin_width))).cast(
        "long"
    )
    bins = (
        _add_iqr_inliers(jobs_with_seniority, "seniority")
        .groupBy("seniority", bin_start.alias("bin_start"))
        .agg(*_box_plot_aggregates())
    )
    seniority_window = Window.partitionBy("seniority")
    seniority_job_count = F.sum("job_count").over(seniority_window)
    return bins.select(
        "seniority",
        "bin_start",
        F.col("job_count").alias("bin_count"),
        (F.col("job_count") / seniority_job_count).alias("bin_share"),
        seniority_job_count.alias("job_count"),
        *QUARTILES,
        F.min("whisker_low").over(seniority_window).alias("whisker_low"),
        F.max("whisker_high").over(seniority_window).alias("whisker_high"),
        F.sum("outlier_count").over(seniority_window).alias("outlier_count"),
    )


def salary_outlier_screen(jobs: DataFrame, factor: int = 4) -> DataFrame:
    """Return jobs with an implausible salary, along with the first matching ``reason``.

    The reason is 'low' or 'high' when the salary differs from its category median by more than a
    factor of ``factor``, and 'swapped' when ``salary_min`` exceeds ``salary_max``.
    """
    medians = _compute_group_quantiles(
        _ensure_salary_counts(jobs), "job_category", MEDIAN
    ).select("job_category", *MEDIAN)
    with_median = filter_salaried_jobs(jobs).join(
        broadcast_if_small(medians), "job_category"
    )
    salary = F.col("salary_avg")
    median = F.col("median")
    reason = (
        F.when(salary * factor < median, "low")
        .when(salary > median * factor, "high")
        .when(F.expr("salary_min > salary_max"), "swapped")
    )
    return with_median.select(
        "job_id",
        "job_category",
        "salary_avg",
        median.cast("double").alias("category_median"),
        reason.alias("reason"),
    ).filter("reason IS NOT NULL")


def top_paying_skills(
    star: StarSchema, k: int = 20, min_jobs: int = MIN_SALARIED_JOBS
) -> DataFrame:
    """Return the top ``k`` skills by mean salary, among those with at least ``min_jobs`` salaried jobs."""
    skill_stats = (
        star.pairs.join(filter_salaried_jobs(star.jobs), "job_id")
        .groupBy("skill_id")
        .agg(mean("salary_avg").alias("avg_salary"), F.count("*").alias("job_count"))
    )
    eligible_skills = skill_stats.filter(F.col("job_count") >= min_jobs).join(
        star.skills, "skill_id"
    )
    return top_k(
        eligible_skills.select("skill_name", "avg_salary", "job_count"),
        k,
        F.desc("avg_salary"),
        "skill_name",
    )


def skill_salary_premium(
    star: StarSchema, min_jobs: int = MIN_SALARIED_JOBS
) -> DataFrame:
    """Compare the mean salary of jobs with and without each skill, within each job category.

    Jobs without a skill are never materialized: their count and sum are the category totals minus the skill totals.
    """
    jobs = filter_salaried_jobs(star.jobs)
    category_totals = jobs.groupBy("job_category").agg(
        F.count("*").alias("all_count"), F.sum("salary_avg").alias("all_pay")
    )
    # Deduplicate so that no job-skill pair is subtracted twice. The distinct reuses the join's partitioning.
    job_skills = star.pairs.join(
        jobs.select("job_id", "job_category", "salary_avg"), "job_id"
    ).distinct()
    skill_totals = job_skills.groupBy("job_category", "skill_id").agg(
        F.count("*").alias("with_count"), F.sum("salary_avg").alias("with_pay")
    )
    totals = (
        skill_totals.filter(F.col("with_count") >= min_jobs)
        .join(star.skills, "skill_id")
        .join(category_totals, "job_category")
    )
    return totals.selectExpr(
        "job_category",
        "skill_name",
        "with_count",
        "double(with_pay) / with_count AS avg_with",
        "all_count - with_count AS without_count",
        "try_divide(double(all_pay - with_pay), all_count - with_count) AS avg_without",
    ).withColumn("pay_ratio", F.try_divide("avg_with", "avg_without"))


def posted_vs_survey_pay(listings: DataFrame, survey_responses: DataFrame) -> DataFrame:
    """Compare the median posted salary with the median in ``survey_responses`` for each job category.

    Both datasets are categorised by title with the same rules, so their categories are comparable.
    """
    posted = listings.select(
        "job_title",
        F.lit("posted").alias("side"),
        midpoint("salary_min", "salary_max").alias("pay"),
    )
    survey = survey_responses.select(
        "job_title", F.lit("survey"), F.col("salary_in_usd").cast("double")
    )
    group_cols = ["job_category", "side"]
    medians = exact_quantiles(
        value_counts(categorize_title(posted.union(survey)), group_cols, "pay"),
        group_cols,
        MEDIAN,
    )
    agg_exprs = [
        F.expr(sql_expr)
        for side in ("posted", "survey")
        for sql_expr in (
            f"coalesce(max(size) FILTER (WHERE side = '{side}'), 0) AS {side}_count",
            f"max(median) FILTER (WHERE side = '{side}') AS {side}_median",
        )
    ]
    pivoted = medians.groupBy("job_category").agg(*agg_exprs)
    return pivoted.withColumn(
        "pay_ratio", F.try_divide("posted_median", "survey_median")
    )

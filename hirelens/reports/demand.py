"""Skill demand reports.

The bridge table is aggregated per skill before it is joined to the dimension, so even a heavily
skewed skill shuffles only one row per task.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hirelens.functions.numbers import mean, percent, row_count_subquery, round_amount
from hirelens.operators.numbering import top_k
from hirelens.schemas import StarSchema
from hirelens.vocabulary import OTHER


def demand_sort_order() -> list:
    """Return the sort order shared by all skill rankings: job count descending, then skill name."""
    return [F.desc("job_count"), "skill_name"]


def count_jobs_per_skill(skills: DataFrame, pairs: DataFrame) -> DataFrame:
    """Return the ``skills`` that appear in ``pairs``, each with its ``job_count``."""
    return skills.join(
        pairs.groupBy("skill_id").agg(F.count("*").alias("job_count")), "skill_id"
    )


def get_top_demanded_skills(skills: DataFrame, pairs: DataFrame, k: int) -> DataFrame:
    """Return the ID and name of the top ``k`` skills by job count."""
    return (
        count_jobs_per_skill(skills, pairs)
        .orderBy(*demand_sort_order(), "skill_id")
        .limit(k)
        .select("skill_id", "skill_name")
    )


def job_skill_details(star: StarSchema) -> DataFrame:
    """Return one row per job-skill pair, with the skill's name and category and the job's category and salary."""
    denormalized = star.pairs.join(star.jobs, "job_id").join(star.skills, "skill_id")
    return denormalized.select(
        "job_id",
        "skill_id",
        "skill_name",
        "skill_category",
        "job_category",
        "salary_avg",
    )


def skill_demand(skills: DataFrame, pairs: DataFrame) -> DataFrame:
    """Return each skill's job count and its percentage of the jobs that have at least one skill."""
    tagged_job_count = pairs.select(F.count_distinct("job_id")).scalar()
    share = percent("job_count", tagged_job_count, 1, half_up=True).alias("pct_of_jobs")
    return (
        count_jobs_per_skill(skills, pairs)
        .select("skill_name", "skill_category", "job_count", share)
        .orderBy(*demand_sort_order())
    )


def skill_demand_all_jobs(star: StarSchema) -> DataFrame:
    """Return each skill's job count and its percentage of all jobs, including jobs with no skills."""
    share = percent("job_count", row_count_subquery(star.jobs), 1).alias("pct")
    counts = count_jobs_per_skill(star.skills, star.pairs)
    return counts.select("skill_name", "skill_category", "job_count", share).orderBy(
        *demand_sort_order()
    )


def top_skills(demand: DataFrame, k: int = 20) -> DataFrame:
    """Return the top ``k`` rows of a demand report, ranked by job count."""
    return top_k(demand, k, *demand_sort_order())


def skill_stats(star: StarSchema) -> DataFrame:
    """Return the job count, percentage of all jobs and mean salary for every skill, including those with no jobs."""
    salaries = star.jobs.filter("salary_avg IS NOT NULL").select("job_id", "salary_avg")
    per_skill = (
        star.pairs.join(salaries, "job_id", "left")
        .groupBy("skill_id")
        .agg(F.count("*").alias("job_count"), mean("salary_avg").alias("pay"))
    )
    stats = star.skills.join(per_skill, "skill_id", "left").fillna(0, ["job_count"])
    return stats.select(
        "skill_id",
        "skill_name",
        "skill_category",
        "job_count",
        percent("job_count", row_count_subquery(star.jobs), 1, half_up=True).alias(
            "pct_of_jobs"
        ),
        round_amount("pay", half_up=True).alias("avg_salary_for_skill"),
    ).orderBy(*demand_sort_order())


def skill_category_totals(counts: DataFrame) -> DataFrame:
    """Aggregate per-skill job counts into total mentions and distinct skills per skill category."""
    totals = counts.groupBy("skill_category").agg(
        F.sum("job_count").alias("total_mentions"),
        F.count_distinct("skill_name").alias("unique_skills"),
    )
    return totals.orderBy(F.desc("total_mentions"), "skill_category")


def skill_hierarchy(counts: DataFrame) -> DataFrame:
    """Return treemap nodes with the mentions per 'skill' and a subtotal per 'category'."""
    grouping_sets = [["skill_category", "skill_name"], ["skill_category"]]
    node_kind = F.when(F.grouping("skill_name") == 1, "category").otherwise("skill")
    nodes = counts.groupingSets(grouping_sets, *grouping_sets[0]).agg(
        node_kind.alias("node_kind"), F.sum("job_count").alias("mentions")
    )
    return nodes.select("node_kind", "skill_category", "skill_name", "mentions")


def skill_category_matrix(
    star: StarSchema, skill_count: int = 15, category_count: int = 5
) -> DataFrame:
    """Return heatmap cells with the job count for each top skill and top job category.

    'Other' is excluded after the largest categories are selected. Rows and columns with no jobs are dropped,
    and other empty cells are filled with zero. ``row_order`` ranks skills by their total ``pct``, ascending.
    """
    category_sizes = star.jobs.groupBy("job_category").agg(F.count("*").alias("size"))
    top_categories = category_sizes.orderBy(F.desc("size"), "job_category").limit(
        category_count
    )
    cell_counts = (
        star.pairs.join(
            F.broadcast(get_top_demanded_skills(star.skills, star.pairs, skill_count)),
            "skill_id",
        )
        .join(star.jobs.filter(F.col("job_category") != OTHER), "job_id")
        .groupBy("skill_name", "job_category")
        .agg(F.count("*").alias("jobs"))
        .join(F.broadcast(top_categories), "job_category")
    )
    # At most skill_count * category_count rows remain, so the unpartitioned windows below are safe.
    matrix_columns = F.collect_set(F.struct("job_category", "size")).over(
        Window.partitionBy()
    )
    matrix_rows = (
        cell_counts.withColumn("columns", matrix_columns)
        .groupBy("skill_name")
        .agg(
            F.first("columns").alias("columns"),
            F.map_from_entries(F.collect_list(F.struct("job_category", "jobs"))).alias(
                "jobs"
            ),
        )
    )
    cells = (
        matrix_rows.select("skill_name", "jobs", F.inline("columns"))
        .withColumn(
            "job_count", F.expr("coalesce(try_element_at(jobs, job_category), 0)")
        )
        .withColumn("pct", percent("job_count", "size", 1))
        .withColumn(
            "row_sum",
            F.sum(F.col("pct").cast("decimal(18,1)")).over(
                Window.partitionBy("skill_name")
            ),
        )
    )
    row_order = F.dense_rank().over(Window.orderBy("row_sum", "skill_name"))
    return cells.select(
        "skill_name", "job_category", "job_count", "pct", row_order.alias("row_order")
    )


def pivot_skill_category_matrix(cells: DataFrame) -> DataFrame:
    """Pivot the output of :func:`skill_category_matrix` to one row per skill and one column per job category."""
    pivoted = (
        cells.groupBy("row_order", "skill_name")
        .pivot("job_category")
        .agg(F.first("pct"))
    )
    return pivoted.orderBy("row_order").drop("row_order")


def monthly_skill_trend(star: StarSchema) -> DataFrame:
    """Return each skill's percentage of jobs and its rank for every calendar month with at least one job.

    ``previous_pct`` is the percentage in the previous calendar month, or null if that month has no jobs.
    """
    month = F.trunc("date_posted", "month").alias("month_start")
    dated_jobs = star.jobs.filter("date_posted IS NOT NULL").select("job_id", month)
    mentions = (
        star.pairs.join(dated_jobs, "job_id")
        .groupBy("skill_id", "month_start")
        .agg(F.count("*").alias("job_count"))
    )

    # Expand each skill over a calendar with one entry per month, so months with no mentions still get a row.
    monthly_totals = dated_jobs.groupBy("month_start").agg(
        F.count("*").alias("month_jobs")
    )
    calendar = monthly_totals.select(
        F.collect_list(F.struct("month_start", "month_jobs"))
    ).scalar()
    skill_months = star.skills.withColumn("calendar", calendar).select(
        "skill_id", "skill_name", F.inline("calendar")
    )
    shares = skill_months.join(mentions, ["skill_id", "month_start"], "left").fillna(
        0, ["job_count"]
    )
    shares = shares.withColumn("pct", percent("job_count", "month_jobs"))

    skill_window = Window.partitionBy("skill_id").orderBy("month_start")
    is_consecutive = F.add_months(F.lag("month_start").over(skill_window), 1) == F.col(
        "month_start"
    )
    return shares.select(
        "skill_name",
        "month_start",
        "job_count",
        "pct",
        F.when(is_consecutive, F.lag("pct").over(skill_window)).alias("previous_pct"),
        F.row_number()
        .over(Window.partitionBy("month_start").orderBy(*demand_sort_order()))
        .alias("month_rank"),
    )


def rising_skills(star: StarSchema, min_z: float = 3.0) -> DataFrame:
    """Test each skill for a statistically significant demand trend, to separate real change from small-sample noise.

    ``points_per_year`` is the annualized least-squares slope of a skill's monthly percentage of dated jobs.
    ``z_score`` is the Cochran-Armitage trend statistic. Each is null when there is too little variation to compute it.
    ``trend`` is 'rising' or 'fading' when the absolute z-score is at least ``min_z``, and 'steady' otherwise.
    Per-skill sums and overall totals are sufficient, so the jobs that lack a skill are never enumerated.
    """
    month_index = F.expr(
        "12 * (year(date_posted) - 2000) + month(date_posted) AS month"
    )
    dated_jobs = star.jobs.filter("date_posted IS NOT NULL").select(
        "job_id", month_index
    )
    market_stats = dated_jobs.selectExpr(
        "struct(count(*) AS jobs, avg(month) AS middle, var_pop(month) * count(*) AS spread)"
    )
    mentions_by_skill = (
        star.pairs.join(dated_jobs, "job_id").distinct().groupBy("skill_id")
    )
    skill_totals = mentions_by_skill.agg(
        F.count("*").alias("job_count"), F.sum("month").alias("months")
    )
    slopes = skill_totals.withColumn("market", market_stats.scalar()).withColumns(
        {
            "slope": F.expr(
                "try_divide(months - job_count * market.middle, market.spread)"
            ),
            "share": F.expr("job_count / market.jobs"),
        }
    )
    scored = slopes.join(star.skills, "skill_id").selectExpr(
        "skill_name",
        "job_count",
        "1200 * slope AS points_per_year",
        "slope * sqrt(try_divide(market.spread, share * (1 - share))) AS z_score",
    )
    trend = (
        F.when(F.col("z_score") >= min_z, "rising")
        .when(F.col("z_score") <= -min_z, "fading")
        .otherwise("steady")
    )
    return scored.withColumn("trend", trend).orderBy(F.desc("z_score"), "skill_name")

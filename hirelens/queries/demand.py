"""Skill demand queries over a warehouse."""

from pyspark.sql import DataFrame, SparkSession

from hirelens.reports import demand
from hirelens.sources.folders import TableFolder

JOB_SKILL_DETAILS_SQL = """
SELECT job_id, skill_id, skill_name, skill_category, job_category, salary_avg
FROM job_skills JOIN fact_jobs USING (job_id) JOIN dim_skills USING (skill_id)
"""


def job_skill_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Denormalize the star schema to one row per job and skill."""
    return demand.job_skill_details(TableFolder(spark, data_dir).star())


SKILL_COUNTS_SQL = """
SELECT skill_id, skill_name, skill_category, count(*) AS job_count
FROM dim_skills JOIN job_skills USING (skill_id) GROUP BY ALL
"""
SKILL_DEMAND_SQL = f"""
SELECT skill_name, skill_category, job_count,
    round(1000 * job_count / (SELECT count(DISTINCT job_id) FROM job_skills)) / 10 AS pct_of_jobs
FROM ({SKILL_COUNTS_SQL})
"""


def skill_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each skill's job count and its percentage of jobs with at least one skill."""
    return demand.skill_demand(*TableFolder(spark, data_dir).skill_tables())


SKILL_DEMAND_ALL_JOBS_SQL = f"""
SELECT skill_name, skill_category, job_count,
    round_even(1000 * job_count / (SELECT nullif(count(*), 0) FROM fact_jobs), 0) / 10 AS pct
FROM ({SKILL_COUNTS_SQL})
"""


def skill_demand_all_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each skill's job count and its percentage of all jobs."""
    return demand.skill_demand_all_jobs(TableFolder(spark, data_dir).star())


TOP_SKILLS_SQL = f"""
SELECT row_number() OVER (ORDER BY job_count DESC, skill_name)::INT AS rank, *
FROM ({SKILL_DEMAND_ALL_JOBS_SQL}) QUALIFY rank <= 20
"""


def top_skills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 skills by job count."""
    return demand.top_skills(skill_demand_all_jobs(spark, data_dir))


SKILL_STATS_SQL = """
SELECT skill_id, skill_name, skill_category, count(job_id) AS job_count,
    round(1000 * count(job_id) / (SELECT nullif(count(*), 0) FROM fact_jobs)) / 10 AS pct_of_jobs,
    round(avg(salary_avg)) AS avg_salary_for_skill
FROM dim_skills LEFT JOIN job_skills USING (skill_id) LEFT JOIN fact_jobs USING (job_id)
GROUP BY skill_id, skill_name, skill_category
"""


def skill_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the job count, percentage of jobs and average salary for every skill."""
    return demand.skill_stats(TableFolder(spark, data_dir).star())


SKILL_CATEGORY_TOTALS_SQL = """
SELECT skill_category, count(*) AS total_mentions, count(DISTINCT skill_name) AS unique_skills
FROM dim_skills JOIN job_skills USING (skill_id) GROUP BY ALL
"""


def skill_category_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count mentions and distinct skills per skill category."""
    return demand.skill_category_totals(
        demand.count_jobs_per_skill(*TableFolder(spark, data_dir).skill_tables())
    )


SKILL_HIERARCHY_SQL = f"""
SELECT 'skill' AS node_kind, skill_category, skill_name, job_count AS mentions FROM ({SKILL_COUNTS_SQL})
UNION ALL
SELECT 'category', skill_category, NULL, total_mentions FROM ({SKILL_CATEGORY_TOTALS_SQL})
"""


def skill_hierarchy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count mentions per skill with subtotals per category, for a treemap."""
    return demand.skill_hierarchy(
        demand.count_jobs_per_skill(*TableFolder(spark, data_dir).skill_tables())
    )


SKILL_CATEGORY_MATRIX_SQL = f"""
WITH categories AS (
    SELECT job_category, count(*) AS jobs FROM fact_jobs GROUP BY ALL ORDER BY jobs DESC, job_category LIMIT 5
), hits AS (
    SELECT skill_name, job_category, jobs, count(*) AS job_count
    FROM (FROM ({SKILL_COUNTS_SQL}) ORDER BY job_count DESC, skill_name LIMIT 15)
    JOIN job_skills USING (skill_id) JOIN fact_jobs USING (job_id) JOIN categories USING (job_category)
    WHERE job_category <> 'Other' GROUP BY skill_name, job_category, jobs
), grid AS (
    SELECT DISTINCT unnest((SELECT list(skill_name) FROM hits)) AS skill_name, job_category, jobs FROM hits
), cells AS (
    SELECT skill_name, job_category, coalesce(job_count, 0) AS n, round_even(1000 * n / jobs, 0) AS tenths
    FROM grid LEFT JOIN hits USING (skill_name, job_category, jobs)
)
SELECT skill_name, job_category, n AS job_count, tenths / 10 AS pct,
    dense_rank() OVER (ORDER BY total, skill_name)::INT AS row_order
FROM (SELECT *, sum(tenths) OVER (PARTITION BY skill_name) AS total FROM cells)
"""


def skill_category_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the frequency of each top skill in each of the largest job categories, for a heatmap."""
    return demand.skill_category_matrix(TableFolder(spark, data_dir).star())


MONTHLY_SKILL_TREND_SQL = """
WITH dated AS (
    SELECT job_id, date_trunc('month', date_posted)::DATE AS month_start FROM fact_jobs WHERE date_posted IS NOT NULL
), grid AS (
    SELECT *, unnest((SELECT list(skill_id) FROM dim_skills)) AS skill_id
    FROM (SELECT month_start, count(*) AS jobs FROM dated GROUP BY ALL)
), shares AS (
    SELECT skill_name, month_start, count(job_id) AS job_count, 100 * job_count / any_value(jobs) AS pct
    FROM grid JOIN dim_skills USING (skill_id)
    LEFT JOIN (FROM dated JOIN job_skills USING (job_id)) USING (skill_id, month_start)
    GROUP BY skill_name, month_start
)
SELECT s.*, p.pct AS previous_pct,
    row_number() OVER (PARTITION BY s.month_start ORDER BY s.job_count DESC, s.skill_name)::INT AS month_rank
FROM shares s
LEFT JOIN shares p ON p.skill_name = s.skill_name AND p.month_start = (s.month_start - INTERVAL 1 MONTH)::DATE
"""


def monthly_skill_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each skill's monthly share of jobs, to track demand over time."""
    return demand.monthly_skill_trend(TableFolder(spark, data_dir).star())


RISING_SKILLS_SQL = """
WITH observations AS (
    SELECT skill_id, date_diff('month', DATE '2000-01-01', date_posted) AS month,
        EXISTS (FROM job_skills p WHERE p.job_id = j.job_id AND p.skill_id = j.skill_id)::INT AS named
    FROM (SELECT job_id, date_posted, unnest((SELECT list(skill_id) FROM dim_skills)) AS skill_id FROM fact_jobs) j
    WHERE date_posted IS NOT NULL
)
SELECT skill_name, sum(named)::BIGINT AS job_count,
    nullif(1200 * regr_slope(named, month), 'NaN') AS points_per_year,
    nullif(corr(named, month) * sqrt(count(*)), 'NaN') AS z_score,
    CASE WHEN z_score >= 3 THEN 'rising' WHEN z_score <= -3 THEN 'fading' ELSE 'steady' END AS trend
FROM observations JOIN dim_skills USING (skill_id) GROUP BY skill_id, skill_name HAVING job_count > 0
"""


def rising_skills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the yearly change in each skill's share of jobs and whether it is statistically significant."""
    return demand.rising_skills(TableFolder(spark, data_dir).star())

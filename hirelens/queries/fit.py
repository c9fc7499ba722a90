"""Job fit queries for a single candidate or a cohort of candidates."""

from pyspark.sql import DataFrame, SparkSession

from hirelens.queries.demand import (
    SKILL_COUNTS_SQL,
    SKILL_DEMAND_ALL_JOBS_SQL,
    SKILL_STATS_SQL,
)
from hirelens.reports import cohort, demand, fit
from hirelens.schemas import StarSchema
from hirelens.sources.folders import TableFolder


def _read_star_and_table(
    table: str, spark: SparkSession, data_dir: str
) -> tuple[StarSchema, DataFrame]:
    tables = TableFolder(spark, data_dir)
    return tables.star(), tables.read(table)


def _load_demand_and_profile(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    star, profile = _read_star_and_table("profile_skills", spark, data_dir)
    return demand.skill_demand_all_jobs(star), profile


IS_HELD_SQL = "coalesce(skill_name IN (SELECT skill_name FROM profile_skills), false)"

SKILL_FIT_SQL = f"""
SELECT *, if({IS_HELD_SQL}, 'Yes', 'No') AS you_have, if({IS_HELD_SQL}, '✅ You Have', '❌ Gap') AS status
FROM ({SKILL_STATS_SQL})
"""


def skill_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return demand and salary statistics per skill, flagged by whether the candidate has the skill."""
    star, profile = _read_star_and_table("profile_skills", spark, data_dir)
    return fit.skill_fit(demand.skill_stats(star), profile)


FIT_SCORE_SQL = f"""
SELECT count(*) AS demanded_skills, count(*) FILTER (held) AS held_skills,
    100 * held_skills / nullif(demanded_skills, 0) AS fit_score
FROM (SELECT {IS_HELD_SQL} AS held FROM ({SKILL_COUNTS_SQL}))
"""


def fit_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percentage of in-demand skills that the candidate has."""
    tables = TableFolder(spark, data_dir)
    return fit.fit_score(
        demand.count_jobs_per_skill(*tables.skill_tables()),
        tables.read("profile_skills"),
    )


TOP_OWNED_SKILLS_SQL = f"""
SELECT row_number() OVER (ORDER BY job_count DESC, skill_name)::INT AS rank, *
FROM ({SKILL_DEMAND_ALL_JOBS_SQL}) WHERE {IS_HELD_SQL} QUALIFY rank <= 15
"""


def top_owned_skills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the candidate's top 15 skills by demand."""
    return fit.top_owned_skills(*_load_demand_and_profile(spark, data_dir))


SKILL_GAP_SQL = f"""
SELECT row_number() OVER (ORDER BY job_count DESC, skill_name)::INT AS rank, *
FROM ({SKILL_DEMAND_ALL_JOBS_SQL}) WHERE NOT {IS_HELD_SQL} QUALIFY rank <= 15
"""


def skill_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the candidate's top 15 missing skills by demand."""
    return fit.skill_gap(*_load_demand_and_profile(spark, data_dir))


TOP_SKILL_COVERAGE_SQL = f"""
SELECT row_number() OVER (ORDER BY job_count DESC, skill_name)::INT AS rank, *,
    if({IS_HELD_SQL}, '✅ You Have', '❌ Gap') AS status
FROM ({SKILL_DEMAND_ALL_JOBS_SQL}) QUALIFY rank <= 25
"""


def top_skill_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 25 skills by demand, flagged by whether the candidate has each one."""
    return fit.top_skill_coverage(*_load_demand_and_profile(spark, data_dir))


JOB_FIT_SQL = f"""
SELECT job_id, job_category, count(held) AS skill_count, count(*) FILTER (held) AS matched_count,
    5 * matched_count >= 2 * skill_count AS qualifies
FROM fact_jobs
LEFT JOIN (SELECT job_id, {IS_HELD_SQL} AS held FROM job_skills JOIN dim_skills USING (skill_id)) USING (job_id)
GROUP BY job_id, job_category
"""


def job_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag each job by whether the candidate has at least 40% of its required skills."""
    return fit.job_fit(*_read_star_and_table("profile_skills", spark, data_dir))


QUALIFICATION_RATE_SQL = f"""
SELECT job_category, count(*) AS total, count(*) FILTER (f.qualifies) AS qualifies,
    round_even(1000 * count(*) FILTER (f.qualifies) / total, 0) / 10 AS fit_pct
FROM ({JOB_FIT_SQL}) f GROUP BY job_category
"""


def qualification_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percentage of jobs in each category that the candidate qualifies for."""
    return fit.qualification_rate(
        *_read_star_and_table("profile_skills", spark, data_dir)
    )


def sampled_qualification_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate qualification rates from a random sample of 500 jobs."""
    return fit.sampled_qualification_rate(
        *_read_star_and_table("profile_skills", spark, data_dir)
    )


def skill_learning_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Greedily select 10 skills to learn, each qualifying the candidate for the most additional jobs."""
    return fit.skill_learning_path(
        *_read_star_and_table("profile_skills", spark, data_dir)
    )


# Candidate-job pairs where the candidate has at least 40% of the job's skills. Jobs with no skills are excluded.
COVERED_JOBS_SQL = """
SELECT candidate_id, job_id, job_category, job_title, company, skill_count, count(*) AS matched_count
FROM (
    SELECT *, count(*) OVER (PARTITION BY job_id) AS skill_count FROM job_skills JOIN dim_skills USING (skill_id)
)
JOIN (SELECT DISTINCT * FROM candidate_skills) USING (skill_name) JOIN fact_jobs USING (job_id)
GROUP BY ALL HAVING 5 * matched_count >= 2 * skill_count
"""
COHORT_QUALIFICATION_RATE_SQL = f"""
WITH categories AS (
    SELECT job_category, count(*) AS total, count(*) FILTER (skill_count = 0) AS open_to_all
    FROM ({JOB_FIT_SQL}) GROUP BY ALL
)
SELECT candidate_id, job_category, total, open_to_all + count(job_id) AS qualifies,
    round_even(1000 * qualifies / total, 0) / 10 AS fit_pct
FROM (SELECT *, unnest((SELECT list(DISTINCT candidate_id) FROM candidate_skills)) AS candidate_id FROM categories)
LEFT JOIN ({COVERED_JOBS_SQL}) USING (candidate_id, job_category)
GROUP BY candidate_id, job_category, total, open_to_all
"""


def cohort_qualification_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percentage of jobs in each category that each candidate in the cohort qualifies for."""
    return cohort.cohort_qualification_rate(
        *_read_star_and_table("candidate_skills", spark, data_dir)
    )


COHORT_BEST_JOBS_SQL = f"""
SELECT candidate_id,
    row_number() OVER (
        PARTITION BY candidate_id ORDER BY matched_count / skill_count DESC, matched_count DESC, job_id
    )::INT AS rank,
    job_id, job_title, company, skill_count, matched_count, matched_count / skill_count AS coverage
FROM ({COVERED_JOBS_SQL}) QUALIFY rank <= 10
"""


def cohort_best_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 jobs by skill coverage for each candidate in the cohort."""
    return cohort.cohort_best_jobs(
        *_read_star_and_table("candidate_skills", spark, data_dir)
    )

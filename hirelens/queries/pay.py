"""Salary queries by job category, seniority and skill."""

from pyspark.sql import DataFrame, SparkSession

from hirelens.operators.feeds import adapt_postings
from hirelens.queries.cleaning import JOB_CATEGORY_SQL
from hirelens.queries.demand import JOB_SKILL_DETAILS_SQL
from hirelens.queries.ingest import ADAPT_POSTINGS_SQL
from hirelens.reports import careers, pay
from hirelens.sources.folders import TableFolder


def _read_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    return TableFolder(spark, data_dir).read("fact_jobs")


SALARIED_JOBS_SQL = (
    "SELECT *, salary_avg::DOUBLE AS pay FROM fact_jobs WHERE salary_avg IS NOT NULL"
)

SALARY_BY_CATEGORY_SQL = f"""
SELECT job_category, count(*) AS job_count, round(avg(salary_avg)) AS avg_salary,
    round(min(salary_min))::DOUBLE AS min_salary, round(max(salary_max))::DOUBLE AS max_salary
FROM ({SALARIED_JOBS_SQL}) GROUP BY ALL
"""


def salary_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the salary count, mean and range per job category."""
    return pay.salary_by_category(_read_jobs(spark, data_dir))


SALARY_SUMMARY_SQL = f"""
SELECT job_category, job_count, round_even(COLUMNS('_salary$'), 0)
FROM (
    SELECT job_category, count(*) AS job_count, avg(salary_avg) AS mean_salary, median(pay) AS median_salary,
        min(pay) AS min_salary, max(pay) AS max_salary, stddev_samp(pay) AS std_salary
    FROM ({SALARIED_JOBS_SQL}) GROUP BY ALL
)
"""


def salary_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the salary mean, median, range and standard deviation per job category."""
    return pay.salary_summary(_read_jobs(spark, data_dir))


# Box plot statistics per label. Expects a relation salaries(label, pay).
BOX_FIGURES_SQL = """
WITH quartiles AS (
    SELECT label, quantile_cont(pay, 0.25) AS q1, median(pay) AS median, quantile_cont(pay, 0.75) AS q3
    FROM salaries GROUP BY ALL
)
SELECT label, count(*) AS job_count, q1, median, q3, min(pay) FILTER (inside) AS whisker_low,
    max(pay) FILTER (inside) AS whisker_high, count(*) FILTER (NOT inside) AS outlier_count
FROM (
    SELECT *, pay BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1) AS inside
    FROM salaries JOIN quartiles USING (label)
)
GROUP BY ALL
"""
SALARY_BOX_BY_CATEGORY_SQL = f"""
WITH salaries AS (SELECT job_category AS label, pay FROM ({SALARIED_JOBS_SQL}) WHERE label <> 'Other')
SELECT * RENAME (label AS job_category) FROM ({BOX_FIGURES_SQL})
"""


def salary_box_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute salary quartiles, whiskers and outlier counts per job category for a box plot."""
    return pay.salary_box_by_category(_read_jobs(spark, data_dir))


SALARY_DISTRIBUTION_BY_SENIORITY_SQL = f"""
WITH salaries AS (SELECT seniority AS label, pay FROM ({SALARIED_JOBS_SQL}) WHERE label <> 'Not Specified'),
bins AS (
    SELECT label, floor(pay / 10000)::BIGINT * 10000 AS bin_start, count(*) AS bin_count FROM salaries GROUP BY ALL
)
SELECT label AS seniority, bin_start, bin_count, bin_count / job_count AS bin_share, box.* EXCLUDE (label)
FROM bins JOIN ({BOX_FIGURES_SQL}) box USING (label)
"""


def salary_distribution_by_seniority(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a salary histogram and box plot statistics per seniority level for a violin plot."""
    return pay.salary_distribution_by_seniority(_read_jobs(spark, data_dir))


SALARY_OUTLIER_SCREEN_SQL = f"""
SELECT job_id, job_category, salary_avg, category_median,
    CASE WHEN pay < category_median / 4 THEN 'low' WHEN pay > category_median * 4 THEN 'high'
         WHEN salary_min > salary_max THEN 'swapped' END AS reason
FROM (SELECT *, median(pay) OVER (PARTITION BY job_category) AS category_median FROM ({SALARIED_JOBS_SQL}))
WHERE reason IS NOT NULL
"""


def salary_outlier_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return jobs with implausible salaries, such as hourly rates recorded as annual amounts."""
    return pay.salary_outlier_screen(_read_jobs(spark, data_dir))


TOP_PAYING_SKILLS_SQL = f"""
SELECT row_number() OVER (ORDER BY avg(salary_avg) DESC, skill_name)::INT AS rank, skill_name,
    avg(salary_avg) AS avg_salary, count(salary_avg) AS job_count
FROM ({JOB_SKILL_DETAILS_SQL}) GROUP BY skill_id, skill_name HAVING job_count >= 10 QUALIFY rank <= 20
"""


def top_paying_skills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 skills by mean salary."""
    return pay.top_paying_skills(TableFolder(spark, data_dir).star())


SKILL_SALARY_PREMIUM_SQL = f"""
WITH cells AS (
    SELECT job_category, skill_name, list(job_id) AS members, count(*) AS with_count, avg(salary_avg) AS avg_with
    FROM (SELECT DISTINCT * FROM ({JOB_SKILL_DETAILS_SQL})) WHERE salary_avg IS NOT NULL
    GROUP BY job_category, skill_id, skill_name HAVING with_count >= 10
)
SELECT job_category, skill_name, with_count, avg_with,
    count(*) FILTER (NOT list_contains(members, job_id)) AS without_count,
    avg(salary_avg) FILTER (NOT list_contains(members, job_id)) AS avg_without,
    avg_with / nullif(avg_without, 0) AS pay_ratio
FROM cells JOIN ({SALARIED_JOBS_SQL}) USING (job_category)
GROUP BY job_category, skill_name, with_count, avg_with
"""


def skill_salary_premium(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare mean salary with and without each skill, within each job category to control for role."""
    return pay.skill_salary_premium(TableFolder(spark, data_dir).star())


POSTED_VS_SURVEY_PAY_SQL = f"""
SELECT {JOB_CATEGORY_SQL} AS job_category, count(posted) AS posted_count, median(posted) AS posted_median,
    count(reported) AS survey_count, median(reported) AS survey_median,
    posted_median / nullif(survey_median, 0) AS pay_ratio
FROM (
    SELECT job_title, list_avg([salary_min, salary_max]) AS posted, NULL AS reported FROM ({ADAPT_POSTINGS_SQL})
    UNION ALL
    SELECT job_title, NULL, salary_in_usd::DOUBLE FROM salary_survey
)
WHERE coalesce(posted, reported) IS NOT NULL GROUP BY 1
"""


def posted_vs_survey_pay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare median posted and survey-reported salaries per job category."""
    tables = TableFolder(spark, data_dir)
    listings = adapt_postings(tables.read("postings"), tables.read("posting_salaries"))
    return pay.posted_vs_survey_pay(listings, tables.read("salary_survey"))


CAREER_MOVES_SQL = """
WITH roles AS (
    SELECT job_category, count(*) AS jobs, avg(salary_avg) AS salary
    FROM fact_jobs WHERE job_category <> 'Other' GROUP BY job_category
), demand AS (
    SELECT job_category, skill_id, skill_name, count(DISTINCT job_id) AS jobs
    FROM fact_jobs JOIN job_skills USING (job_id) JOIN dim_skills USING (skill_id) GROUP BY ALL
), rises AS (
    SELECT a.job_category AS from_category, b.job_category AS to_category, a.salary AS from_salary,
        b.salary AS to_salary, wanted.skill_name, wanted.jobs * a.jobs - coalesce(held.jobs, 0) * b.jobs AS rise
    FROM roles a JOIN roles b ON a.job_category <> b.job_category
    LEFT JOIN demand wanted ON wanted.job_category = b.job_category
    LEFT JOIN demand held ON held.job_category = a.job_category AND held.skill_id = wanted.skill_id
)
SELECT from_category, to_category, from_salary, to_salary, to_salary - from_salary AS pay_gain,
    100 * pay_gain / nullif(from_salary, 0) AS pay_gain_pct,
    coalesce((list(skill_name ORDER BY rise DESC, skill_name) FILTER (rise > 0))[:5], []) AS skills_to_learn
FROM rises GROUP BY from_category, to_category, from_salary, to_salary
"""


def career_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean salary change and top five skills to learn for each transition between job categories."""
    return careers.career_moves(TableFolder(spark, data_dir).star())

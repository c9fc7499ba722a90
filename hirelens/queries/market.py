"""Job market overview and company queries."""

from pyspark.sql import DataFrame, SparkSession

from hirelens.plans.warehouse import describe_warehouse
from hirelens.reports import companies, market
from hirelens.sources.csv_files import NULL_TOKENS
from hirelens.sources.folders import TableFolder


def _read_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    return TableFolder(spark, data_dir).read("fact_jobs")


DATASET_PROFILE_SQL = """
SELECT count(*) AS job_count, (SELECT count(*) FROM dim_skills) AS skill_count,
    (SELECT count(*) FROM job_skills) AS pair_count, min(date_posted) AS first_posted,
    max(date_posted) AS last_posted, count(salary_avg) AS salaried_count,
    round_even(100 * salaried_count / nullif(job_count, 0), 0) AS pct_salaried
FROM fact_jobs
"""


def dataset_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a single-row warehouse profile with row counts, date range and salary coverage."""
    return describe_warehouse(spark, data_dir).rows


JOBS_ENRICHED_SQL = """
SELECT *, if(salary_avg IS NULL, 'No', 'Yes') AS has_salary, coalesce(salary_avg, 0)::DOUBLE AS salary_avg_filled,
    (SELECT count(*) FROM job_skills WHERE job_skills.job_id = fact_jobs.job_id) AS skill_count
FROM fact_jobs
"""


def jobs_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each job with a salary flag, a salary with nulls filled as zero, and a skill count."""
    return market.jobs_enriched(
        _read_jobs(spark, data_dir), TableFolder(spark, data_dir).read("job_skills")
    )


JOBS_BY_CITY_SQL = """
SELECT city, count(*) AS job_count, round(avg(salary_avg)) AS avg_salary FROM fact_jobs GROUP BY ALL
"""


def jobs_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the job count and mean salary per city."""
    return market.jobs_by_city(_read_jobs(spark, data_dir))


VALUE_DISTRIBUTION_SQL = """
WITH labels AS (
    UNPIVOT (SELECT source, job_category, city, seniority, work_model, count(*) OVER () AS total FROM fact_jobs)
    ON COLUMNS(* EXCLUDE total) INTO NAME column_name VALUE value
)
SELECT column_name, value, count(*) AS row_count, round_even(1000 * count(*) / total, 0) / 10 AS pct,
    row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, value)::INT AS rank
FROM (FROM labels UNION ALL SELECT count(*) OVER (), 'skill_category', skill_category FROM dim_skills)
GROUP BY column_name, value, total
"""


def value_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, percentage and rank of each value in the warehouse's categorical columns."""
    return market.label_distribution(
        _read_jobs(spark, data_dir), TableFolder(spark, data_dir).read("dim_skills")
    )


TOP_CITIES_SQL = f"""
SELECT rank, value AS city, row_count FROM ({VALUE_DISTRIBUTION_SQL}) WHERE column_name = 'city' AND rank <= 10
"""


def top_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 cities by job count."""
    return market.get_top_values(_read_jobs(spark, data_dir), "city")


SUMMARY_STATS_SQL = f"""
WITH modes AS (FROM ({VALUE_DISTRIBUTION_SQL}) WHERE rank = 1), salaried AS (FROM fact_jobs WHERE salary_avg NOTNULL),
amounts AS (
    SELECT avg(pay) AS avg_salary, median(pay) AS median_salary, min(pay) AS min_salary, max(pay) AS max_salary
    FROM (SELECT salary_avg::DOUBLE AS pay FROM salaried)
)
SELECT (SELECT count(*) FROM salaried) AS total_jobs,
    (SELECT count(DISTINCT company) FROM salaried) AS total_companies,
    (SELECT count(DISTINCT city) FROM salaried) AS total_cities, round(COLUMNS(*)),
    (SELECT value FROM modes WHERE column_name = 'job_category') AS top_category,
    (SELECT value FROM modes WHERE column_name = 'city') AS top_city
FROM amounts
"""


def summary_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute dashboard KPIs. Counts and salary statistics include only jobs with a salary."""
    return market.summary_stats(_read_jobs(spark, data_dir))


MARKET_OVERVIEW_SQL = f"""
SELECT count(*) AS total_jobs, count(DISTINCT company) AS total_companies, avg(salary_avg) AS avg_salary,
    median(salary_avg::DOUBLE) AS median_salary, 100 * count(salary_avg) / nullif(count(*), 0) AS pct_with_salary,
    (SELECT top_category FROM ({SUMMARY_STATS_SQL})) AS top_category
FROM fact_jobs
"""


def market_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a single-row market summary with job and company counts, salary statistics and the top category."""
    return market.market_overview(_read_jobs(spark, data_dir))


MARKET_SLICES_SQL = """
SELECT job_category, city, work_model, seniority, count(*) AS job_count, count(DISTINCT company) AS company_count,
    count(salary_avg) AS salaried_count, avg(salary_avg) AS avg_salary, median(salary_avg::DOUBLE) AS median_salary
FROM fact_jobs GROUP BY CUBE (job_category, city, work_model, seniority) HAVING count(*) > 0
"""


def market_slices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a cube of dashboard KPIs over job category, city, work model and seniority."""
    return market.market_slices(_read_jobs(spark, data_dir))


COMPANY_RANKING_SQL = """
SELECT row_number() OVER (ORDER BY count(*) DESC, company)::INT AS rank, company, count(*) AS job_count,
    avg(salary_avg) AS avg_salary
FROM fact_jobs WHERE company IS NOT NULL GROUP BY company
"""
TOP_COMPANIES_SQL = f"FROM ({COMPANY_RANKING_SQL}) WHERE rank <= 20"


def top_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 companies by job count, with their mean salary."""
    return companies.top_companies(companies.company_sizes(_read_jobs(spark, data_dir)))


COMPANY_TIERS_SQL = f"""
SELECT tier_ord, tier,
    (SELECT count(*) FROM ({COMPANY_RANKING_SQL}) WHERE job_count BETWEEN low AND high) AS company_count
FROM (VALUES (1, '1 posting', 1, 1), (2, '2-3 postings', 2, 3), (3, '4-10 postings', 4, 10),
             (4, '11-50 postings', 11, 50), (5, '50+ postings', 51, 1000)) AS tiers(tier_ord, tier, low, high)
"""


def company_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bucket companies into five tiers by job count and count the companies in each tier."""
    return companies.company_tiers(companies.company_sizes(_read_jobs(spark, data_dir)))


COMPANY_SKILL_PROFILE_SQL = f"""
SELECT company, row_number() OVER (PARTITION BY company ORDER BY count(*) DESC, skill_name)::INT AS rank,
    skill_name, count(*) AS job_count, company_jobs, count(*) / company_jobs AS share
FROM (SELECT company, job_count AS company_jobs FROM ({COMPANY_RANKING_SQL}))
JOIN fact_jobs USING (company) JOIN job_skills USING (job_id) JOIN dim_skills USING (skill_id)
GROUP BY company, company_jobs, skill_id, skill_name QUALIFY rank <= 5
"""


def company_skill_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each company's top five skills by job count."""
    return companies.company_skill_profile(TableFolder(spark, data_dir).star())


RESOLVE_COMPANIES_SQL = rf"""
WITH named AS (
    SELECT *, lower(form) AS company_key, count(*) OVER (PARTITION BY form) AS form_rows
    FROM (SELECT src_ord, company_name, trim(regexp_replace(company_name, '[\t-\r\x85\pZ]+', ' ', 'g')) AS form
          FROM postings)
    WHERE form NOT IN {("", *NULL_TOKENS)}
), employers AS (
    SELECT company_key, first(form ORDER BY form_rows DESC, src_ord) AS canonical_name, count(*) AS company_rows,
        count(DISTINCT company_name) AS spelling_count
    FROM named GROUP BY company_key
)
SELECT company_name, company_key, canonical_name, count(*) AS spelling_rows, company_rows, spelling_count
FROM named JOIN employers USING (company_key) GROUP BY ALL
"""


def resolve_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each company name variant in the postings feed to its canonical name."""
    return companies.resolve_companies(TableFolder(spark, data_dir).read("postings"))

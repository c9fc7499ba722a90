"""Ingestion queries for the postings feed, the salary survey and saved result pages."""

from pyspark.sql import DataFrame, SparkSession

from hirelens import schemas
from hirelens.operators import audits, feeds, sampling
from hirelens.plans import ingest
from hirelens.queries.cleaning import CLEAN_TEXT_FIELDS_SQL
from hirelens.runtime import create_scratch_dir
from hirelens.sources.csv_files import NULL_TOKENS, write_stage
from hirelens.sources.folders import TableFolder
from hirelens.sources.tables import read_table

FILTER_BY_TITLE_SQL = """
SELECT * FROM postings
WHERE regexp_matches(lower(title), 'data|analytics|business intelligence|bi analyst|bi developer'
    || '|machine learning|ml engineer|etl|reporting analyst|power bi|tableau')
"""


def filter_by_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the postings whose title matches a data role keyword."""
    return feeds.filter_by_title(TableFolder(spark, data_dir).read("postings"))


BACKFILL_SALARIES_SQL = """
SELECT p.src_ord, s.salary_ord, p.job_id,
    coalesce(if(isfinite(p.min_salary), p.min_salary, NULL),
             if(isfinite(s.min_salary), s.min_salary, NULL)) AS min_salary,
    coalesce(if(isfinite(p.max_salary), p.max_salary, NULL),
             if(isfinite(s.max_salary), s.max_salary, NULL)) AS max_salary,
    coalesce(p.pay_period, s.pay_period) AS pay_period
FROM postings p
LEFT JOIN (FROM posting_salaries WHERE compensation_type = 'BASE_SALARY') s ON p.job_id = s.job_id
"""


def backfill_salaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill missing salary bounds and pay periods from the base salary rows in `posting_salaries`."""
    tables = TableFolder(spark, data_dir)
    backfilled = feeds.backfill_salaries(
        tables.read("postings"), tables.read("posting_salaries")
    )
    return backfilled.select(
        "src_ord", "salary_ord", "job_id", "min_salary", "max_salary", "pay_period"
    )


PERIODS_PER_YEAR_SQL = """
CASE WHEN upper(pay_period) LIKE '%HOUR%' THEN 2080 WHEN upper(pay_period) LIKE '%MONTH%' THEN 12
     WHEN upper(pay_period) LIKE '%WEEK%' THEN 52 ELSE 1 END
"""
ANNUALIZE_SALARY_SQL = f"""
SELECT src_ord, pay_period,
    if(isfinite(min_salary), min_salary, NULL) * {PERIODS_PER_YEAR_SQL} AS salary_min,
    if(isfinite(max_salary), max_salary, NULL) * {PERIODS_PER_YEAR_SQL} AS salary_max
FROM postings
"""


def annualize_salary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Annualize each posting's salary bounds based on its pay period, without backfilling."""
    annualized = feeds.annualize_salary(TableFolder(spark, data_dir).read("postings"))
    return annualized.select("src_ord", "pay_period", "salary_min", "salary_max")


LISTED_DAY_SQL = """
CASE WHEN listed_time >= epoch_ms(TIMESTAMP '1677-09-22') AND listed_time < epoch_ms(TIMESTAMP '2262-04-11')
     THEN epoch_ms(floor(listed_time)::BIGINT)::DATE END
"""
ADAPT_POSTINGS_SQL = f"""
SELECT src_ord, salary_ord, title AS job_title, company_name AS company, location,
    '$' || format('{{:,}}', round_even(salary_min, 0)::BIGINT) || ' - $'
        || format('{{:,}}', round_even(salary_max, 0)::BIGINT) || '/year' AS salary_text,
    salary_min, salary_max, NULL::VARCHAR AS seniority, left(description, 2000) AS description,
    {LISTED_DAY_SQL} AS date_posted, 'https://feed.example/jobs/view/' || job_id AS url,
    'postings_feed' AS source
FROM ({FILTER_BY_TITLE_SQL})
JOIN (
    SELECT src_ord, salary_ord, min_salary * {PERIODS_PER_YEAR_SQL} AS salary_min,
        max_salary * {PERIODS_PER_YEAR_SQL} AS salary_max
    FROM ({BACKFILL_SALARIES_SQL})
) USING (src_ord)
"""


def adapt_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest data roles from the postings feed as raw listings, with salaries backfilled and annualized."""
    tables = TableFolder(spark, data_dir)
    output_dir = create_scratch_dir(spark, "raw-listings")
    return ingest.ingest_postings(
        spark, tables.locate("postings"), output_dir, tables.find("posting_salaries")
    ).rows


TRACE_POSTINGS_SQL = f"""
WITH listings AS (SELECT *, coalesce(salary_min, salary_max) IS NOT NULL AS paid FROM ({ADAPT_POSTINGS_SQL})),
jobs_raw AS (SELECT DISTINCT src_ord, job_title, company, location FROM listings),
traced AS (
    SELECT src_ord, paid, first(src_ord) OVER job AS kept_src_ord, first(paid) OVER job AS kept_paid
    FROM listings JOIN ({CLEAN_TEXT_FIELDS_SQL}) t USING (src_ord)
    WINDOW job AS (PARTITION BY t.job_title, t.company, t.location ORDER BY src_ord, salary_ord)
)
SELECT src_ord,
    CASE WHEN kept_src_ord IS NULL THEN 'filtered' WHEN kept_src_ord = src_ord THEN 'stored' ELSE 'repeat' END outcome,
    count(paid) AS listing_count, number AS job_id, kept_src_ord,
    coalesce(bool_or(paid AND NOT kept_paid), false) AS pay_lost
FROM postings LEFT JOIN (SELECT *, dense_rank() OVER (ORDER BY kept_src_ord) AS number FROM traced) USING (src_ord)
GROUP BY src_ord, number, kept_src_ord
"""


def trace_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each posting's refresh outcome (filtered out, dropped as a duplicate or stored) and its job ID."""
    tables = TableFolder(spark, data_dir)
    output_dir = create_scratch_dir(spark, "trace")
    return ingest.trace_feed(
        spark, tables.locate("postings"), output_dir, tables.find("posting_salaries")
    ).rows


PAY_CONVERSION_AUDIT_SQL = f"""
WITH listings AS (
    SELECT l.src_ord, l.salary_ord, b.pay_period, s.currency, l.salary_min, l.salary_max,
        coalesce(l.salary_min, l.salary_max) IS NOT NULL AS paid,
        isfinite(p.min_salary) IS NOT TRUE AND isfinite(s.min_salary)
            OR isfinite(p.max_salary) IS NOT TRUE AND isfinite(s.max_salary) AS filled,
        unnest([
            if(paid AND regexp_matches(upper(b.pay_period), 'BIWEEK|DAILY|DAY'), 'period_misread', NULL),
            if(filled AND s.pay_period IS NOT NULL AND s.factor <> b.factor, 'period_conflict', NULL),
            if(filled AND s.currency <> 'USD', 'foreign_currency', NULL),
            if(NOT paid AND (isfinite(p.med_salary) OR isfinite(s.med_salary)), 'median_only', NULL)
        ]) AS issue
    FROM ({ADAPT_POSTINGS_SQL}) l
    JOIN postings p ON p.src_ord = l.src_ord
    JOIN (SELECT *, {PERIODS_PER_YEAR_SQL} AS factor FROM ({BACKFILL_SALARIES_SQL})) b
        ON b.src_ord = l.src_ord AND b.salary_ord IS NOT DISTINCT FROM l.salary_ord
    LEFT JOIN (SELECT *, {PERIODS_PER_YEAR_SQL} AS factor FROM posting_salaries) s ON s.salary_ord = l.salary_ord
)
SELECT src_ord, salary_ord, issue, pay_period, currency, salary_min, salary_max FROM listings WHERE issue IS NOT NULL
"""


def pay_conversion_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag salary conversion issues: misread or conflicting pay periods, non-USD currencies and dropped medians."""
    tables = TableFolder(spark, data_dir)
    return audits.pay_conversion_audit(
        tables.read("postings"), tables.read("posting_salaries")
    )


ADAPT_SALARY_SURVEY_SQL = """
SELECT src_ord, job_title, NULL::VARCHAR AS company, company_location AS location,
    '$' || format('{:,}', salary_in_usd) || '/year (USD)' AS salary_text,
    salary_in_usd * 0.9::DOUBLE AS salary_min, salary_in_usd * 1.1::DOUBLE AS salary_max,
    experience_level AS seniority,
    concat(job_title, ' position. Category: ', job_category, '. ', employment_type, ' role, ', work_setting,
           ' setting. Company size: ', company_size, '.') AS description,
    CASE WHEN work_year BETWEEN 1000 AND 9999 THEN make_date(work_year, 6, 15) END AS date_posted,
    NULL::VARCHAR AS url, 'salary_survey' AS source
FROM salary_survey
"""


def adapt_salary_survey(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the salary survey as one raw listing per response, with an estimated salary range."""
    survey_path = TableFolder(spark, data_dir).locate("salary_survey")
    return ingest.ingest_survey(
        spark, survey_path, create_scratch_dir(spark, "raw-listings")
    ).rows


UNION_SOURCES_SQL = f"""
SELECT row_number() OVER (ORDER BY feed, src_ord, salary_ord) AS row_no, * EXCLUDE (feed, src_ord, salary_ord)
FROM (
    SELECT 1 AS feed, * FROM ({ADAPT_POSTINGS_SQL})
    UNION ALL BY NAME
    SELECT 2 AS feed, * FROM ({ADAPT_SALARY_SURVEY_SQL})
)
"""


def union_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest and union both feeds as raw listings, numbering postings before survey responses."""
    tables = TableFolder(spark, data_dir)
    paths = (
        tables.locate("postings"),
        tables.find("posting_salaries"),
        tables.locate("salary_survey"),
    )
    return ingest.ingest_feeds(
        spark, create_scratch_dir(spark, "raw-listings"), *paths
    ).rows


def extract_job_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest saved result pages as one raw listing per job card with a title and a parseable salary."""
    pages_path = TableFolder(spark, data_dir).locate("result_pages")
    listings = ingest.ingest_pages(
        spark, pages_path, create_scratch_dir(spark, "raw-listings")
    ).rows
    return listings.drop("seniority", "date_posted")


PARSE_SALARY_TEXT_SQL = """
WITH tokens AS (
    SELECT src_ord, salary_text,
        replace(replace(replace(lower(salary_text), ',', ''), '€', ''), 'eur', '') AS wording,
        coalesce(regexp_extract_all(wording, '[0-9.]+'), []) AS found,
        len(list_filter(found, lambda t: NOT regexp_full_match(t, '[0-9]+[.]?[0-9]*|[.][0-9]+'))) > 0 AS bad,
        CASE WHEN wording LIKE '%hour%' THEN 2080 WHEN wording LIKE '%day%' THEN 260
             WHEN wording LIKE '%month%' THEN 12 WHEN wording LIKE '%week%' THEN 52 ELSE 1 END AS factor
    FROM jobs_raw
)
SELECT src_ord, salary_text, if(bad, NULL, found[1])::DOUBLE * factor AS salary_min,
    if(bad, NULL, coalesce(found[2], found[1]))::DOUBLE * factor AS salary_max, bad AS salary_parse_error
FROM tokens
"""


def parse_salary_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each raw listing's free-text salary into annual bounds and flag parse errors."""
    parsed = feeds.parse_salary_text(TableFolder(spark, data_dir).read("jobs_raw"))
    return parsed.select(
        "src_ord", "salary_text", "salary_min", "salary_max", "salary_parse_error"
    )


STAGE_CSV_ROUND_TRIP_SQL = f"""
SELECT {", ".join(schemas.JOBS_RAW.names)}
FROM (SELECT if(COLUMNS(*)::VARCHAR IN {("", *NULL_TOKENS)}, NULL, COLUMNS(*)) FROM jobs_raw)
"""


def stage_csv_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the raw listings to staging CSV files and read them back as the next stage would."""
    listings = TableFolder(spark, data_dir).read("jobs_raw")
    staging_path = write_stage(listings, create_scratch_dir(spark, "stage"))
    return (
        listings
        if staging_path is None
        else read_table(spark, staging_path, schemas.JOBS_RAW)
    )


def sample_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible random sample of exactly 2,000 postings."""
    postings = (
        TableFolder(spark, data_dir)
        .read("postings")
        .select("src_ord", "job_id", "title", "company_name")
    )
    return sampling.sample_exact(postings, 2000, ["src_ord"])

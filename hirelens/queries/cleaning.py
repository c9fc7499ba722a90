"""Queries that clean and classify raw listings."""

from pyspark.sql import DataFrame, SparkSession

from hirelens.operators import cleaning, reposts
from hirelens.plans.transform import clean_listings, write_listing_history
from hirelens.runtime import create_scratch_dir
from hirelens.schemas import LISTING_KEY
from hirelens.sources.folders import TableFolder


def _read_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return TableFolder(spark, data_dir).read("jobs_raw")


CLEAN_TEXT_FIELDS_SQL = r"""
SELECT src_ord, nullif(regexp_replace(COLUMNS('^(job_title|company|location|description)$'),
    '^[\t-\r\x1c-\x1f\x85\pZ]+|[\t-\r\x1c-\x1f\x85\pZ]+$', '', 'g'), 'nan')
FROM jobs_raw
"""


def clean_text_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim leading and trailing whitespace from each listing's title, company, location and description."""
    return cleaning.clean_text_fields(_read_listings(spark, data_dir)).select(
        "src_ord", *cleaning.TEXT_FIELDS
    )


JOB_CATEGORY_SQL = """
CASE WHEN regexp_matches(lower(job_title), 'data analyst|analyst data|analytics analyst|reporting analyst')
        THEN 'Data Analyst'
     WHEN regexp_matches(lower(job_title), 'data scientist|data science|machine learning engineer|ml engineer')
        THEN 'Data Scientist'
     WHEN regexp_matches(lower(job_title), 'data engineer|etl developer|data pipeline') THEN 'Data Engineer'
     WHEN regexp_matches(lower(job_title), 'bi analyst|business intelligence analyst|bi developer|tableau analyst')
        THEN 'BI Analyst'
     WHEN regexp_matches(lower(job_title), 'business analyst') THEN 'Business Analyst'
     WHEN regexp_matches(lower(job_title), 'analytics engineer|analytical engineer') THEN 'Analytics Engineer'
     WHEN regexp_matches(lower(job_title), 'mlops engineer|ai engineer') THEN 'ML Engineer'
     ELSE 'Other' END
"""
CATEGORIZE_TITLE_SQL = (
    f"SELECT src_ord, job_title, {JOB_CATEGORY_SQL} AS job_category FROM jobs_raw"
)


def categorize_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each listing a standard job category based on keywords in its title."""
    return cleaning.categorize_title(_read_listings(spark, data_dir)).select(
        "src_ord", "job_title", "job_category"
    )


PARSE_LOCATIONS_SQL = """
SELECT src_ord, location,
    if(location IS NULL, 'Unknown', coalesce(list_filter(
        ['Dublin', 'Cork', 'Galway', 'Limerick', 'Waterford', 'Belfast', 'Kilkenny', 'Athlone', 'Dundalk',
         'Drogheda', 'Wexford', 'Sligo', 'Letterkenny', 'Ennis', 'Tralee', 'Carlow', 'Remote', 'Hybrid'],
        lambda place: contains(lower(location), lower(place)))[1], 'Other')) AS city,
    CASE WHEN lower(location) LIKE '%remote%' THEN 'Remote' WHEN lower(location) LIKE '%hybrid%' THEN 'Hybrid'
         ELSE 'On-site' END AS work_model
FROM jobs_raw
"""


def parse_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each listing's location into a standard city and work model."""
    return cleaning.parse_locations(_read_listings(spark, data_dir)).select(
        "src_ord", "location", "city", "work_model"
    )


NORMALIZE_SALARIES_SQL = r"""
WITH parsed AS (
    SELECT src_ord, try_cast(regexp_extract(COLUMNS('^salary_m')::VARCHAR,
        '^[\t-\r ]*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)[\t-\r ]*$', 1) AS DOUBLE)
    FROM jobs_raw
), bounds AS (SELECT src_ord, if(isfinite(COLUMNS('^salary_m')), COLUMNS('^salary_m'), NULL) FROM parsed)
SELECT *, coalesce((salary_min + salary_max) / 2, salary_min, salary_max) AS salary_avg FROM bounds
"""


def normalize_salaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast each listing's salary bounds to numbers and compute their mean."""
    normalized_df = cleaning.normalize_salaries(_read_listings(spark, data_dir))
    return normalized_df.select("src_ord", "salary_min", "salary_max", "salary_avg")


INFER_SENIORITY_SQL = """
SELECT src_ord, job_title,
    CASE WHEN seniority <> '' THEN seniority
         WHEN regexp_matches(lower(job_title), 'junior|jr|entry|grad') THEN 'Junior'
         WHEN regexp_matches(lower(job_title), 'senior|sr|lead|principal|staff') THEN 'Senior'
         WHEN regexp_matches(lower(job_title), 'mid|intermediate') THEN 'Mid-Level'
         ELSE 'Not Specified' END AS seniority
FROM jobs_raw
"""


def infer_seniority(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listing's seniority, inferring it from the title when missing."""
    return cleaning.infer_seniority(_read_listings(spark, data_dir)).select(
        "src_ord", "job_title", "seniority"
    )


DEDUP_POSTINGS_SQL = """
SELECT * FROM jobs_raw QUALIFY src_ord = min(src_ord) OVER (PARTITION BY job_title, company, location)
"""


def dedup_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate raw listings on exact title, company and location, keeping the first occurrence."""
    return cleaning.dedup_postings(_read_listings(spark, data_dir))


ASSIGN_JOB_ID_SQL = """
SELECT row_number() OVER (ORDER BY src_ord) AS job_id, src_ord, job_title, company, location FROM jobs_raw
"""


def assign_job_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign consecutive job ids 1..N to the raw listings in source order."""
    return cleaning.assign_job_id(
        _read_listings(spark, data_dir).select("src_ord", *LISTING_KEY)
    )


CLEAN_POSTINGS_SQL = f"""
SELECT row_number() OVER (ORDER BY src_ord) AS job_id, t.job_title, c.job_category, t.company, t.location,
    if(t.location IS NULL, 'Unknown', l.city) AS city, l.work_model, s.seniority, n.salary_min, n.salary_max,
    n.salary_avg, r.salary_text, t.description, r.date_posted, r.url, r.source
FROM (
    FROM ({CLEAN_TEXT_FIELDS_SQL}) QUALIFY src_ord = min(src_ord) OVER (PARTITION BY job_title, company, location)
) t
JOIN jobs_raw r USING (src_ord)
JOIN ({CATEGORIZE_TITLE_SQL}) c USING (src_ord)
JOIN ({PARSE_LOCATIONS_SQL}) l USING (src_ord)
JOIN ({INFER_SENIORITY_SQL}) s USING (src_ord)
JOIN ({NORMALIZE_SALARIES_SQL}) n USING (src_ord)
"""


def clean_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the cleaning job and return the trimmed, deduplicated and classified jobs with their ids."""
    listings_path = TableFolder(spark, data_dir).locate("jobs_raw")
    return clean_listings(
        spark, listings_path, create_scratch_dir(spark, "cleaned-jobs")
    ).rows


FIELD_COVERAGE_SQL = f"""
SELECT stage, row_count, with_salary,
    round_even(100 * with_salary / nullif(row_count, 0), 0) AS pct_with_salary, with_description,
    round_even(100 * with_description / nullif(row_count, 0), 0) AS pct_with_description,
    (SELECT count(*) FROM jobs_raw) - row_count AS repeats_removed
FROM (
    SELECT 'raw', count(*), count(salary_min), count(description) FROM jobs_raw
    UNION ALL
    SELECT 'cleaned', count(*), count(salary_avg), count(description) FROM ({CLEAN_POSTINGS_SQL})
) AS stages(stage, row_count, with_salary, with_description)
"""


def field_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return salary and description coverage before and after cleaning, and the number of duplicates removed."""
    return cleaning.field_coverage(_read_listings(spark, data_dir))


UNCATEGORIZED_TITLES_SQL = rf"""
SELECT row_number() OVER (ORDER BY listing_count DESC, title)::INT AS rank, *
FROM (
    SELECT trim(regexp_replace(lower(job_title), '[\t-\r\x85\pZ]+', ' ', 'g'), ' ') AS title,
        count(*) AS listing_count, count(DISTINCT company) AS company_count
    FROM jobs_raw WHERE {JOB_CATEGORY_SQL} = 'Other' GROUP BY title
)
WHERE title NOT IN ('', 'nan') QUALIFY rank <= 100
"""


def uncategorized_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 most common titles that match no category rule, to guide new rules."""
    return cleaning.uncategorized_titles(_read_listings(spark, data_dir))


def repost_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster listings by vacancy, linking reposts and edits transitively."""
    return reposts.cluster_reposts(_read_listings(spark, data_dir))


LISTING_HISTORY_SQL = f"""
WITH states AS (
    SELECT url, src_ord, date_posted,
        struct_pack(t.job_title, t.company, t.location, r.salary_text, n.salary_min, n.salary_max) AS state,
        lag(state) OVER (PARTITION BY url ORDER BY src_ord) AS earlier
    FROM jobs_raw r JOIN ({CLEAN_TEXT_FIELDS_SQL}) t USING (src_ord) JOIN ({NORMALIZE_SALARIES_SQL}) n USING (src_ord)
    WHERE url <> ''
), versions AS (
    SELECT url, version, state, min(src_ord) AS from_ord, count(*) AS times_seen, min(date_posted) AS first_posted,
        first(coalesce(earlier, state) ORDER BY src_ord) AS old
    FROM (
        SELECT *, (count_if(state IS DISTINCT FROM earlier) OVER (PARTITION BY url ORDER BY src_ord))::INT AS version
        FROM states
    )
    GROUP BY url, version, state
)
SELECT url, version, state.*, from_ord, lead(from_ord) OVER (PARTITION BY url ORDER BY version) AS to_ord,
    times_seen, first_posted,
    list_filter(['company', 'job_title', 'location', 'salary_max', 'salary_min', 'salary_text'],
        lambda name: (to_json(state) ->> name) IS DISTINCT FROM (to_json(old) ->> name)) AS changed_fields
FROM versions
"""


def listing_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of each listing's title, company, location and salary, with the changed fields."""
    listings_path = TableFolder(spark, data_dir).locate("jobs_raw")
    return write_listing_history(
        spark, listings_path, create_scratch_dir(spark, "history")
    ).rows

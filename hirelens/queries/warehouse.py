"""Queries that load, validate, update, export and report on the warehouse."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelens.operators import integrity
from hirelens.plans import export, maintenance, refresh, report, warehouse
from hirelens.queries.cleaning import CLEAN_POSTINGS_SQL, NORMALIZE_SALARIES_SQL
from hirelens.queries.demand import (
    JOB_SKILL_DETAILS_SQL,
    SKILL_DEMAND_SQL,
    TOP_SKILLS_SQL,
)
from hirelens.queries.fit import FIT_SCORE_SQL, SKILL_FIT_SQL, SKILL_GAP_SQL
from hirelens.queries.ingest import ADAPT_POSTINGS_SQL
from hirelens.queries.market import (
    JOBS_BY_CITY_SQL,
    JOBS_ENRICHED_SQL,
    TOP_COMPANIES_SQL,
    VALUE_DISTRIBUTION_SQL,
)
from hirelens.queries.pay import SALARY_BY_CATEGORY_SQL, SALARY_SUMMARY_SQL
from hirelens.queries.tagging import JOB_TAGS_SQL
from hirelens.runtime import create_local_df, create_scratch_dir
from hirelens.sources.csv_files import NULL_TOKENS
from hirelens.sources.folders import TableFolder

CHECK_INTEGRITY_SQL = """
WITH pairs AS (FROM job_skills UNION ALL FROM staged_job_skills)
SELECT 'job_null_key' AS check_name, count(*) - count(job_id) AS violations FROM fact_jobs
UNION ALL SELECT 'skill_null_key', count(*) - count(skill_id) FROM dim_skills
UNION ALL SELECT 'pair_null_key', count(*) FROM pairs WHERE job_id IS NULL OR skill_id IS NULL
UNION ALL SELECT 'job_repeated_key', count(job_id) - count(DISTINCT job_id) FROM fact_jobs
UNION ALL SELECT 'skill_repeated_key', count(skill_id) - count(DISTINCT skill_id) FROM dim_skills
UNION ALL SELECT 'pair_repeated_key', count(*) - count(DISTINCT (job_id, skill_id)) FROM pairs
    WHERE job_id IS NOT NULL AND skill_id IS NOT NULL
UNION ALL SELECT 'pair_unknown_job', count(job_id) FROM pairs ANTI JOIN fact_jobs USING (job_id)
UNION ALL SELECT 'pair_unknown_skill', count(skill_id) FROM pairs ANTI JOIN dim_skills USING (skill_id)
"""


def check_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the key violations the star schema would have if the staged pairs were appended without validation."""
    folder = TableFolder(spark, data_dir)
    star = folder.star()
    return integrity.check_integrity(
        star._replace(pairs=star.pairs.union(folder.read("staged_job_skills")))
    )


LOAD_STAR_SCHEMA_SQL = f"""
WITH objects(object_name, object_kind, row_count, job_count_sum, violations) AS (
    SELECT 'fact_jobs', 'table', count(*), NULL, count(*) FILTER (job_id IS NULL OR copies > 1)
    FROM (SELECT job_id, count(*) OVER (PARTITION BY job_id) AS copies FROM fact_jobs)
    UNION ALL
    SELECT 'dim_skills', 'table', count(*), NULL, count(*) FILTER (skill_id IS NULL OR copies > 1)
    FROM (SELECT skill_id, count(*) OVER (PARTITION BY skill_id) AS copies FROM dim_skills)
    UNION ALL
    SELECT 'job_skills', 'table', count(*), NULL, count(*) FILTER (valid IS NOT TRUE)
    FROM (
        SELECT count(*) OVER (PARTITION BY job_id, skill_id) = 1 AND job_id IN (SELECT job_id FROM fact_jobs)
            AND skill_id IN (SELECT skill_id FROM dim_skills) AS valid
        FROM job_skills
    )
    UNION ALL SELECT 'v_skill_demand', 'view', count(*), coalesce(sum(job_count), 0), 0 FROM ({SKILL_DEMAND_SQL})
    UNION ALL SELECT 'v_jobs_by_city', 'view', count(*), coalesce(sum(job_count), 0), 0 FROM ({JOBS_BY_CITY_SQL})
    UNION ALL
    SELECT 'v_salary_by_category', 'view', count(*), coalesce(sum(job_count), 0), 0 FROM ({SALARY_BY_CATEGORY_SQL})
)
SELECT object_name, object_kind, if(max(violations) OVER () = 0, row_count, NULL) AS row_count,
    if(max(violations) OVER () = 0, job_count_sum, NULL)::BIGINT AS job_count_sum, violations
FROM objects
"""


def load_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the star schema into a new warehouse and list its tables and views.

    If the integrity checks fail, ``row_count`` and ``job_count_sum`` are null.
    """
    try:
        result = warehouse.load_warehouse(
            spark, data_dir, create_scratch_dir(spark, "warehouse")
        )
    except integrity.IntegrityError as error:
        table_rows = [
            (name, "table", None, None, count)
            for name, count in error.violations.items()
        ]
        view_rows = [(name, "view", None, None, 0) for name in warehouse.VIEWS]
        schema = "object_name string, object_kind string, row_count long, job_count_sum long, violations long"
        return create_local_df(spark, table_rows + view_rows, schema)
    return result.rows.withColumn("violations", F.lit(0).cast("long"))


STRICT_TYPED_LOAD_SQL = f"""
WITH given AS (
    SELECT src_ord, unnest(['salary_min', 'salary_max']) AS column_name,
        unnest([r.salary_min, r.salary_max]) AS given_text, unnest([n.salary_min, n.salary_max]) AS number
    FROM jobs_raw r JOIN ({NORMALIZE_SALARIES_SQL}) n USING (src_ord)
)
SELECT src_ord, column_name, given_text, if(number IS NULL, 'not_a_number', 'too_large') AS reason,
    count(*) OVER (PARTITION BY column_name) AS fault_count
FROM given
WHERE given_text NOT IN {("", *NULL_TOKENS)} AND (number IS NULL OR try_cast(given_text AS DECIMAL(18, 3)) IS NULL)
"""


def strict_typed_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw listings with decimal salaries. If any cast fails, load nothing and return the invalid values."""
    listings_path = TableFolder(spark, data_dir).locate("jobs_raw")
    return warehouse.load_typed_listings(
        spark, listings_path, create_scratch_dir(spark, "typed-listings")
    ).rows


OPEN_WAREHOUSE_SQL = f"""
SELECT 'fact_jobs' AS object_name, 'table' AS object_kind, count(*) AS row_count FROM fact_jobs
UNION ALL SELECT 'dim_skills', 'table', count(*) FROM dim_skills
UNION ALL SELECT 'job_skills', 'table', count(*) FROM job_skills
UNION ALL SELECT 'v_skill_demand', 'view', count(*) FROM ({SKILL_DEMAND_SQL})
UNION ALL SELECT 'v_salary_by_category', 'view', count(*) FROM ({SALARY_BY_CATEGORY_SQL})
UNION ALL SELECT 'v_jobs_by_city', 'view', count(*) FROM ({JOBS_BY_CITY_SQL})
"""


def open_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register an existing warehouse's tables and views for SQL queries, and list them with their row counts."""
    dfs_by_name = {
        name: spark.table(name) for name in warehouse.open_warehouse(spark, data_dir)
    }
    return warehouse.summarize_warehouse_objects(dfs_by_name).drop("job_count_sum")


EXPORT_BI_TABLES_SQL = f"""
WITH fit AS ({SKILL_FIT_SQL})
SELECT export_name, column_names, row_count::BIGINT AS row_count, coalesce(total, 0)::BIGINT AS control_total
FROM (
    SELECT 'fact_jobs', 'city,company,date_posted,description,has_salary,job_category,job_id,job_title,location,'
        || 'salary_avg,salary_avg_filled,salary_max,salary_min,salary_text,seniority,skill_count,source,url,'
        || 'work_model', count(*), sum(skill_count)
    FROM ({JOBS_ENRICHED_SQL})
    UNION ALL
    SELECT 'dim_skills', 'avg_salary_for_skill,job_count,pct_of_jobs,skill_category,skill_id,skill_name',
        count(*), sum(job_count)
    FROM fit
    UNION ALL
    SELECT 'job_skills', 'job_id,skill_id', count(*), count(DISTINCT job_id) FROM job_skills
    UNION ALL
    SELECT 'summary_stats', 'avg_salary,max_salary,median_salary,min_salary,top_category,top_city,total_cities,'
        || 'total_companies,total_jobs', 1, count(salary_avg)
    FROM fact_jobs
    UNION ALL
    SELECT 'skill_fit', 'avg_salary_for_skill,job_count,pct_of_jobs,skill_category,skill_id,skill_name,status,'
        || 'you_have', count(*), sum(job_count) FILTER (you_have = 'Yes')
    FROM fit
) AS exports(export_name, column_names, row_count, total)
"""


def export_bi_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the warehouse as five CSV tables, and summarize each one by reading back its output files."""
    profile_path = TableFolder(spark, data_dir).locate("profile_skills")
    return export.export_bi_tables(
        spark, data_dir, create_scratch_dir(spark, "exports"), profile_path
    ).rows


KEY_FINDINGS_SQL = f"""
WITH gaps AS ({SKILL_GAP_SQL}), modes AS (FROM ({VALUE_DISTRIBUTION_SQL}) WHERE rank = 1)
SELECT 'top_skill' AS finding, rank, skill_name AS label, pct AS value FROM ({TOP_SKILLS_SQL}) WHERE rank <= 3
UNION ALL
SELECT 'median_salary', rank, job_category, median_salary
FROM (VALUES (1, 'Data Analyst'), (2, 'Data Scientist'), (3, 'Data Engineer')) AS roles(rank, job_category)
LEFT JOIN ({SALARY_SUMMARY_SQL}) USING (job_category)
UNION ALL SELECT 'fit_score', 1, NULL, round_even(fit_score, 0) FROM ({FIT_SCORE_SQL})
UNION ALL SELECT 'top_gap', rank, skill_name, job_count FROM gaps WHERE rank <= 5
UNION ALL SELECT 'learn_next', rank, skill_name, job_count FROM gaps WHERE rank <= 3
UNION ALL SELECT 'top_category', 1, value, pct FROM modes WHERE column_name = 'job_category'
UNION ALL
SELECT 'top_work_model', 1, value, round_even(100 * row_count / (SELECT count(*) FROM fact_jobs), 0)
FROM modes WHERE column_name = 'work_model'
UNION ALL SELECT 'company_count', 1, NULL, count(DISTINCT company) FROM fact_jobs
UNION ALL SELECT 'target_company', rank, company, job_count FROM ({TOP_COMPANIES_SQL}) WHERE rank <= 5
"""


def key_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the market report and return its key findings on skills, salaries, companies and candidate fit."""
    profile_path = TableFolder(spark, data_dir).locate("profile_skills")
    return report.write_market_report(
        spark, data_dir, create_scratch_dir(spark, "report"), profile_path
    ).rows


FULL_MARKET_REFRESH_SQL = f"""
WITH jobs_raw AS (
    SELECT * REPLACE (row_number() OVER (ORDER BY src_ord, salary_ord) AS src_ord) FROM ({ADAPT_POSTINGS_SQL})
), jobs AS ({CLEAN_POSTINGS_SQL}), tagged AS ({JOB_TAGS_SQL}),
fact_jobs AS (SELECT job_id, try_cast(salary_avg AS DECIMAL(18, 3)) AS salary_avg FROM jobs),
dim_skills AS (SELECT DISTINCT skill_id, skill_name, skill_category FROM tagged),
job_skills AS (SELECT job_id, skill_id FROM tagged)
FROM ({SKILL_FIT_SQL})
"""


def full_market_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline from the postings feed to the BI exports, and return the exported skill fit table."""
    folder = TableFolder(spark, data_dir)
    return refresh.refresh_market(
        spark,
        folder.locate("postings"),
        create_scratch_dir(spark, "refresh"),
        salaries_path=folder.find("posting_salaries"),
        dictionary_path=folder.locate("skill_keywords"),
        profile_path=folder.locate("profile_skills"),
    ).rows


UPSERT_LISTINGS_SQL = f"""
WITH batch AS (
    SELECT * REPLACE (try_cast(salary_min::VARCHAR AS DECIMAL(18, 3)) AS salary_min,
                      try_cast(salary_max::VARCHAR AS DECIMAL(18, 3)) AS salary_max,
                      try_cast(salary_avg::VARCHAR AS DECIMAL(18, 3)) AS salary_avg)
    FROM ({CLEAN_POSTINGS_SQL})
), matches AS (
    SELECT s.job_id AS stored_id, b.job_id AS batch_id
    FROM fact_jobs s JOIN batch b ON s.job_title IS NOT DISTINCT FROM b.job_title
        AND s.company IS NOT DISTINCT FROM b.company AND s.location IS NOT DISTINCT FROM b.location
)
SELECT *, 'kept' AS action FROM fact_jobs ANTI JOIN matches ON job_id = stored_id
UNION ALL
SELECT batch.* REPLACE (stored_id AS job_id), 'updated' FROM batch JOIN matches ON job_id = batch_id
UNION ALL
SELECT * REPLACE ((SELECT coalesce(max(job_id), 0) FROM fact_jobs) + row_number() OVER (ORDER BY job_id) AS job_id),
    'inserted'
FROM batch ANTI JOIN matches ON job_id = batch_id
"""


def upsert_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and upsert the raw listings, and return every job labeled 'kept', 'updated' or 'inserted'."""
    listings_path = TableFolder(spark, data_dir).locate("jobs_raw")
    output_path = create_scratch_dir(spark, "merged-jobs")
    return maintenance.upsert_listings(
        spark, listings_path, data_dir, output_path, jobs_only=True
    ).rows


INCREMENTAL_MARKET_REFRESH_SQL = f"""
WITH merged AS ({UPSERT_LISTINGS_SQL}), jobs AS (FROM merged WHERE action <> 'kept'), tagged AS ({JOB_TAGS_SQL}),
skills AS (
    FROM dim_skills
    UNION ALL
    SELECT (SELECT coalesce(max(skill_id), 0) FROM dim_skills) + row_number() OVER (ORDER BY skill_id),
        skill_name, skill_category
    FROM (SELECT DISTINCT skill_id, skill_name, skill_category FROM tagged ANTI JOIN dim_skills USING (skill_name))
), pairs AS (
    SELECT DISTINCT job_id, skill_id FROM job_skills SEMI JOIN dim_skills USING (skill_id) ANTI JOIN jobs USING (job_id)
    UNION ALL
    SELECT job_id, min(skills.skill_id) FROM tagged JOIN skills USING (skill_name) GROUP BY job_id, skill_name
)
SELECT job_id, skill_id, action, job_category, salary_avg, skill_name, skill_category
FROM merged LEFT JOIN pairs USING (job_id) LEFT JOIN skills USING (skill_id)
"""


def incremental_market_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the warehouse and its exports from the raw listings, and return every job with its action and skills."""
    folder = TableFolder(spark, data_dir)
    result = refresh.refresh_from_batch(
        spark,
        folder.locate("jobs_raw"),
        data_dir,
        create_scratch_dir(spark, "exports"),
        dictionary_path=folder.locate("skill_keywords"),
        profile_path=folder.locate("profile_skills"),
        output_path=create_scratch_dir(spark, "warehouse"),
    )
    return result.rows.select(
        "job_id",
        "skill_id",
        "action",
        "job_category",
        "salary_avg",
        "skill_name",
        "skill_category",
    )


MERGE_STAGED_PAIRS_SQL = """
SELECT *,
    CASE WHEN job_id IS NULL OR skill_id IS NULL THEN 'null_key'
         WHEN job_id NOT IN (SELECT job_id FROM fact_jobs) THEN 'unknown_job'
         WHEN skill_id NOT IN (SELECT skill_id FROM dim_skills) THEN 'unknown_skill'
         WHEN EXISTS (FROM job_skills p WHERE p.job_id = s.job_id AND p.skill_id = s.skill_id) THEN 'already_stored'
         ELSE 'inserted' END AS outcome
FROM (SELECT job_id, skill_id, count(*) AS copies FROM staged_job_skills GROUP BY ALL) s
"""


def merge_staged_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge valid staged pairs into the bridge table, quarantine the rest, and return each pair's outcome."""
    staged_path = TableFolder(spark, data_dir).locate("staged_job_skills")
    return maintenance.merge_staged_pairs(
        spark, staged_path, data_dir, create_scratch_dir(spark, "merged-pairs")
    ).rows


RETAG_WAREHOUSE_SKILLS_SQL = f"""
WITH jobs AS (FROM fact_jobs), fresh AS (SELECT job_id, skill_name FROM ({JOB_TAGS_SQL})),
earlier AS (SELECT job_id, skill_name FROM ({JOB_SKILL_DETAILS_SQL}))
SELECT *, 'added' AS change FROM (FROM fresh EXCEPT FROM earlier)
UNION ALL
SELECT *, 'removed' FROM (FROM earlier EXCEPT FROM fresh)
"""


def retag_warehouse_skills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retag the existing jobs with the current skill dictionary, and return the added and removed tags."""
    dictionary_path = TableFolder(spark, data_dir).locate("skill_keywords")
    return maintenance.retag_skills(
        spark, data_dir, dictionary_path, create_scratch_dir(spark, "retagged")
    ).rows

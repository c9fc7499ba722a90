"""Queries that match dictionary skills in job text and build the star schema from the matches."""

from pyspark.sql import DataFrame, SparkSession

from hirelens.operators import tagging
from hirelens.plans import transform
from hirelens.queries.cleaning import CLEAN_POSTINGS_SQL
from hirelens.runtime import create_scratch_dir, repartition_small_scan
from hirelens.sources.folders import TableFolder


def _read_postings_and_dictionary(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    tables = TableFolder(spark, data_dir)
    return repartition_small_scan(tables.read("postings"), "src_ord"), tables.read(
        "skill_keywords"
    )


def _read_listings_and_dictionary(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    tables = TableFolder(spark, data_dir)
    return repartition_small_scan(
        tables.read("jobs_raw").withColumnRenamed("src_ord", "job_id"), "job_id"
    ), tables.read("skill_keywords")


# Keyword matches per row, flagged by matching rule (default or whole-word). Expects a relation texts(id, text).
KEYWORD_HITS_SQL = r"""
WITH entries AS (FROM skill_keywords QUALIFY dict_ord = min(dict_ord) OVER (PARTITION BY skill_name)),
occurrences AS (
    WITH RECURSIVE walk AS (
        SELECT id, entries.*, text, strpos(text, skill_name) AS place
        FROM (SELECT id, lower(text) AS text FROM texts) JOIN entries ON contains(text, skill_name)
        UNION ALL
        SELECT * REPLACE (place + strpos(substr(text, place + 1), skill_name) AS place)
        FROM walk WHERE contains(substr(text, place + 1), skill_name)
    )
    SELECT *, regexp_matches(substr(' ' || text, place, 1), '[\pL\pN_]') AS word_before,
        regexp_matches(substr(text, place + length(skill_name), 1), '[\pL\pN_]') AS word_after
    FROM walk
)
SELECT id, dict_ord, skill_name, skill_category,
    bool_or(length(skill_name) > 3 OR (word_before <> regexp_matches(skill_name, '^[\pL\pN_]')
                                   AND word_after <> regexp_matches(skill_name, '[\pL\pN_]$'))) AS by_default,
    bool_or(NOT word_before AND NOT word_after) AS whole_word
FROM occurrences GROUP BY id, dict_ord, skill_name, skill_category
"""

MATCH_SKILLS_SQL = f"""
WITH texts AS (SELECT src_ord AS id, description AS text FROM postings),
found AS (
    SELECT id, list(skill_name ORDER BY dict_ord) AS names, list(skill_category ORDER BY dict_ord) AS categories
    FROM ({KEYWORD_HITS_SQL}) WHERE by_default GROUP BY id
)
SELECT id AS src_ord, coalesce(names, []) AS skill_names, coalesce(categories, []) AS skill_categories
FROM texts LEFT JOIN found USING (id)
"""


def match_skills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dictionary skills matched in each posting's full description, in dictionary order."""
    return tagging.match_skills(*_read_postings_and_dictionary(spark, data_dir))


# Matched skills per job, with skill IDs assigned. Expects a relation jobs(job_id, job_title, description).
JOB_TAGS_SQL = f"""
WITH texts AS (SELECT job_id AS id, concat(job_title, ' ', description) AS text FROM jobs),
tags AS (SELECT *, min(id) OVER (PARTITION BY skill_name) AS first_job FROM ({KEYWORD_HITS_SQL}) WHERE by_default)
SELECT id AS job_id, dense_rank() OVER (ORDER BY first_job, dict_ord) AS skill_id, skill_name, skill_category
FROM tags
"""
EXTRACT_SKILL_TABLES_SQL = (
    f"WITH jobs AS (SELECT src_ord AS job_id, * FROM jobs_raw) FROM ({JOB_TAGS_SQL})"
)


def extract_skill_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the tagging job on the uncleaned raw listings and return one row per listing and skill ID."""
    tables = TableFolder(spark, data_dir)
    output_dir = create_scratch_dir(spark, "skill-tables")
    listings_path = tables.locate("jobs_raw")
    dictionary_path = tables.locate("skill_keywords")
    return transform.extract_skills(
        spark, listings_path, output_dir, dictionary_path, id_column="src_ord"
    ).rows


BUILD_DIM_SKILLS_SQL = f"SELECT DISTINCT skill_id, skill_name, skill_category FROM ({EXTRACT_SKILL_TABLES_SQL})"


def build_dim_skills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the skill dimension from the raw listings, assigning IDs in order of first appearance."""
    return tagging.build_dim_skills(
        tagging.tag_jobs(*_read_listings_and_dictionary(spark, data_dir))
    )


BUILD_JOB_SKILLS_SQL = f"SELECT job_id, skill_id FROM ({EXTRACT_SKILL_TABLES_SQL})"


def build_job_skills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the bridge table that maps each raw listing to its matched skill IDs."""
    return tagging.extract_skill_tables(
        *_read_listings_and_dictionary(spark, data_dir)
    ).pairs


BUILD_STAR_SQL = f"""
WITH jobs AS ({CLEAN_POSTINGS_SQL})
SELECT job_id, skill_id, job_title, company, job_category, salary_avg, skill_name, skill_category
FROM jobs LEFT JOIN ({JOB_TAGS_SQL}) USING (job_id)
"""


def build_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and tag the raw listings, returning one row per job-skill pair and one per job with no skills."""
    tables = TableFolder(spark, data_dir)
    output_dir = create_scratch_dir(spark, "star")
    return transform.build_star(
        spark, tables.locate("jobs_raw"), output_dir, tables.locate("skill_keywords")
    ).rows.select(
        "job_id",
        "skill_id",
        "job_title",
        "company",
        "job_category",
        "salary_avg",
        "skill_name",
        "skill_category",
    )


WHOLE_WORD_SKILL_AUDIT_SQL = f"""
WITH texts AS (SELECT src_ord AS id, description AS text FROM postings)
SELECT skill_name, count(*) FILTER (by_default) AS default_count, count(*) FILTER (whole_word) AS whole_word_count,
    count(*) FILTER (by_default AND NOT whole_word) AS only_default,
    count(*) FILTER (whole_word AND NOT by_default) AS only_whole_word
FROM (SELECT DISTINCT skill_name FROM skill_keywords) LEFT JOIN ({KEYWORD_HITS_SQL}) USING (skill_name)
GROUP BY skill_name
"""


def whole_word_skill_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count extra and missed matches per skill under default substring matching versus whole-word matching."""
    return tagging.whole_word_skill_audit(
        *_read_postings_and_dictionary(spark, data_dir)
    )


TRUNCATION_SKILL_LOSS_SQL = f"""
WITH texts AS (
    SELECT {{'src_ord': src_ord, 'cut': cut}} AS id, if(cut, left(description, 2000), description) AS text
    FROM (SELECT *, unnest([false, true]) AS cut FROM postings)
), named AS (
    SELECT skill_name, bool_or(NOT id.cut) AS in_full, bool_or(id.cut) AS in_cut
    FROM ({KEYWORD_HITS_SQL}) WHERE by_default GROUP BY skill_name, id.src_ord
)
SELECT skill_name, count(*) FILTER (in_full) AS full_count, count(*) FILTER (in_cut) AS cut_count,
    count(*) FILTER (in_full AND NOT in_cut) AS lost_count, lost_count / nullif(full_count, 0) AS lost_share
FROM (SELECT DISTINCT skill_name FROM skill_keywords) LEFT JOIN named USING (skill_name)
GROUP BY skill_name
"""


def truncation_skill_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the mentions of each skill lost when ingestion truncates descriptions to 2,000 characters."""
    return tagging.truncation_skill_loss(
        *_read_postings_and_dictionary(spark, data_dir)
    )

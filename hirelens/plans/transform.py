"""Transform jobs that clean raw listings and build the three star schema tables."""

from pyspark.sql import DataFrame, SparkSession

from hirelens import schemas
from hirelens.operators.cleaning import clean_postings
from hirelens.operators.history import listing_history
from hirelens.operators.tagging import extract_skill_tables
from hirelens.plans.outcome import Outcome, observe_metrics
from hirelens.reports import demand, market
from hirelens.runtime import repartition_small_scan, run_concurrently
from hirelens.sources import files
from hirelens.sources.dictionary import load_skill_dictionary
from hirelens.sources.tables import read_feed, read_listings, read_table, write_table


def clean_listings(
    spark: SparkSession, listings_path: str, output_path: str
) -> Outcome:
    """Clean the raw listings from any ingest job and overwrite ``output_path`` with the cleaned jobs."""
    files.require_disjoint_paths(spark, output_path, listings_path)
    listings_df, source_order = read_listings(spark, listings_path)
    cleaned_df, input_count = run_concurrently(
        spark, lambda: clean_postings(listings_df, source_order), listings_df.count
    )
    cleaned_df, observation = observe_metrics(
        cleaned_df, jobs="count(*)", jobs_with_salary="count(salary_avg)"
    )
    jobs_df = write_table(cleaned_df, output_path)
    return Outcome(
        jobs_df,
        {
            "listings_read": input_count,
            "repeats_removed": input_count - observation.get["jobs"],
            **observation.get,
        },
        {
            "jobs_per_label": market.value_distribution(
                jobs_df, ["job_category", "city", "seniority"]
            )
        },
    )


def extract_skills(
    spark: SparkSession,
    jobs_path: str,
    output_path: str,
    dictionary_path: str | None = None,
    whole_word: bool = False,
    id_column: str = "job_id",
) -> Outcome:
    """Tag jobs with skills and overwrite ``dim_skills`` and ``job_skills`` in ``output_path``.

    The dictionary is a table or a JSON object mapping categories to keywords. The result's rows are the
    written job-skill pairs joined to ``dim_skills``.
    """
    for table_name in ("dim_skills", "job_skills"):
        files.require_disjoint_paths(
            spark, files.join(output_path, table_name), jobs_path, dictionary_path
        )
    input_schema = schemas.build_schema(
        **{id_column: schemas.LONG}, job_title=schemas.TEXT, description=schemas.TEXT
    )
    jobs_df, dictionary_df = run_concurrently(
        spark,
        lambda: read_table(spark, jobs_path, input_schema),
        lambda: load_skill_dictionary(spark, dictionary_path),
    )
    return _write_skill_tables(
        jobs_df.withColumnRenamed(id_column, "job_id"),
        dictionary_df,
        output_path,
        whole_word,
    )


def build_star(
    spark: SparkSession,
    listings_path: str,
    output_path: str,
    dictionary_path: str | None = None,
    whole_word: bool = False,
) -> Outcome:
    """Clean and tag raw listings, and overwrite the three star schema tables in ``output_path``.

    The result has one row per written job and skill. Jobs without skills appear once with a null skill.
    """
    for table_name in schemas.STAR_TABLES:
        files.require_disjoint_paths(
            spark, files.join(output_path, table_name), listings_path, dictionary_path
        )
    dictionary_df = load_skill_dictionary(spark, dictionary_path)
    clean_result = clean_listings(
        spark, listings_path, files.join(output_path, "fact_jobs")
    )
    tag_result = _write_skill_tables(
        clean_result.rows, dictionary_df, output_path, whole_word
    )
    denormalized_df = clean_result.rows.join(tag_result.rows, "job_id", "left")
    return Outcome(
        denormalized_df,
        clean_result.figures | tag_result.figures,
        clean_result.tables | tag_result.tables,
    )


def write_listing_history(
    spark: SparkSession, listings_path: str, output_path: str
) -> Outcome:
    """Overwrite ``output_path`` with the version history of each listing's title, company, location and salary."""
    files.require_disjoint_paths(spark, output_path, listings_path)
    history_df, observation = observe_metrics(
        listing_history(read_feed(spark, listings_path, schemas.JOBS_RAW)),
        listings="count_if(version = 1)",
        edits="count_if(version > 1)",
    )
    return Outcome(write_table(history_df, output_path), observation.get)


def _write_skill_tables(
    jobs_df: DataFrame, dictionary_df: DataFrame, output_path: str, whole_word: bool
) -> Outcome:
    star = extract_skill_tables(
        repartition_small_scan(jobs_df, "job_id"), dictionary_df, whole_word
    )
    observed_skills_df, skill_observation = observe_metrics(
        star.skills, skills="count(*)"
    )
    observed_pairs_df, pair_observation = observe_metrics(star.pairs, pairs="count(*)")
    skills_df, pairs_df = run_concurrently(
        jobs_df.sparkSession,
        lambda: write_table(
            observed_skills_df.coalesce(1), files.join(output_path, "dim_skills")
        ),
        lambda: write_table(observed_pairs_df, files.join(output_path, "job_skills")),
    )
    return Outcome(
        pairs_df.join(skills_df, "skill_id").select(
            "job_id", *schemas.DIM_SKILLS.names
        ),
        skill_observation.get | pair_observation.get,
        {
            "skills_per_category": market.value_distribution(
                skills_df, ["skill_category"]
            ),
            "top_skills": demand.top_skills(
                demand.count_jobs_per_skill(skills_df, pairs_df), 15
            ),
        },
    )

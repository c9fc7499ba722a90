"""Incremental jobs that update a warehouse between full refreshes.

Each job commits its tables atomically as a new version, either in the warehouse or in ``output_path``
if given. Input files are never modified, and an interrupted job leaves either the old or the new version.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelens import schemas
from hirelens.operators import merging, tagging
from hirelens.operators.bounded import broadcast_if_small
from hirelens.operators.integrity import enforce_integrity
from hirelens.plans.outcome import Outcome, observe_metrics
from hirelens.runtime import checkpoint, materialize, repartition_small_scan
from hirelens.sources.dictionary import load_skill_dictionary
from hirelens.sources.folders import TableFolder, write_tables
from hirelens.sources.tables import read_listings, read_table


def upsert_listings(
    spark: SparkSession,
    listings_path: str,
    warehouse_path: str,
    output_path: str | None = None,
    dictionary_path: str | None = None,
    whole_word: bool = False,
    jobs_only: bool = False,
) -> Outcome:
    """Clean a batch of raw listings and upsert it into the warehouse, preserving existing job ids.

    Inserted and updated jobs are tagged, and the three tables are validated and published atomically.
    ``fact_jobs`` gets an extra ``action`` column. With ``jobs_only``, only ``fact_jobs`` is written, so
    reports treat new jobs as having no skills until :func:`retag_skills` has run.
    """
    listings_df, source_order = read_listings(spark, listings_path)
    star = TableFolder(spark, warehouse_path).star()
    merged_df, observation = observe_metrics(
        merging.upsert_listings(star.jobs, listings_df, source_order),
        **_build_count_exprs("action", "kept", "updated", "inserted"),
    )
    if jobs_only:
        return Outcome(
            _publish(spark, warehouse_path, output_path, fact_jobs=merged_df)[
                "fact_jobs"
            ],
            observation.get,
        )

    buckets = TableFolder(spark, warehouse_path).buckets()
    dictionary_df = load_skill_dictionary(spark, dictionary_path)
    # Validate the tables after writing them. If validation fails, the version is never committed.
    with TableFolder(spark, output_path or warehouse_path).new_version() as version:
        (jobs_df,) = write_tables({"fact_jobs": merged_df}, version, buckets).values()
        new_skills_df, pairs_df = merging.tag_upserted(
            star._replace(jobs=jobs_df), dictionary_df, whole_word
        )
        tables = {
            "dim_skills": star.skills.union(new_skills_df).coalesce(1),
            "job_skills": pairs_df,
        }
        enforce_integrity(
            schemas.StarSchema(
                jobs_df, *write_tables(tables, version, buckets).values()
            )
        )
    return Outcome(jobs_df, {**observation.get, "skills_added": new_skills_df.count()})


def merge_staged_pairs(
    spark: SparkSession,
    staged_path: str,
    warehouse_path: str,
    output_path: str | None = None,
) -> Outcome:
    """Insert valid staged pairs into ``job_skills`` without duplicates, and write rejected pairs to ``quarantine``.

    Pairs rejected by earlier merges stay quarantined until they are staged again. The result's rows are the
    distinct staged pairs with their merge ``outcome``.
    """
    star = TableFolder(spark, warehouse_path).star()
    classified_df, observation = observe_metrics(
        merging.classify_staged_pairs(
            star, read_table(spark, staged_path, schemas.JOB_SKILLS)
        ),
        **_build_count_exprs("outcome", "inserted", "already_stored", *merging.REFUSED),
    )
    classified_df = checkpoint(classified_df)
    merged_df = star.pairs.union(
        classified_df.filter("outcome = 'inserted'").select("job_id", "skill_id")
    )
    rejected_df = classified_df.filter(
        F.col("outcome").isin(*merging.REFUSED)
    ).withColumnRenamed("outcome", "reason")
    if quarantine_path := TableFolder(spark, warehouse_path).find("quarantine"):
        pair_key = F.struct("job_id", "skill_id").alias("pair")
        still_quarantined_df = (
            spark.read.parquet(quarantine_path)
            .select(pair_key, "*")
            .join(classified_df.select(pair_key), "pair", "left_anti")
        )
        rejected_df = rejected_df.unionByName(still_quarantined_df.drop("pair"))
    _publish(
        spark, warehouse_path, output_path, job_skills=merged_df, quarantine=rejected_df
    )
    return Outcome(classified_df, observation.get)


def retag_skills(
    spark: SparkSession,
    warehouse_path: str,
    dictionary_path: str | None = None,
    output_path: str | None = None,
    whole_word: bool = False,
) -> Outcome:
    """Retag the stored jobs, replacing ``job_skills`` and extending ``dim_skills``.

    Added and removed tags are written to ``tag_changes`` and returned as the result's rows.
    """
    star = TableFolder(spark, warehouse_path).star()
    dictionary_df = load_skill_dictionary(spark, dictionary_path)
    tags_df = materialize(
        tagging.tag_jobs(
            repartition_small_scan(star.jobs, "job_id"), dictionary_df, whole_word
        ),
        "tags",
    )
    skills_df = broadcast_if_small(
        merging.extend_dim_skills(star.skills, tags_df, dictionary_df)
    )
    skill_ids = merging.skill_ids_by_name(skills_df)
    changes_df, observation = observe_metrics(
        merging.tag_changes(star, tags_df),
        **_build_count_exprs("change", "added", "removed"),
    )
    tables = {
        "dim_skills": skills_df.coalesce(1),
        "job_skills": tagging.build_job_skills(tags_df, skill_ids),
    }
    published_tables = _publish(
        spark, warehouse_path, output_path, **tables, tag_changes=changes_df
    )
    return Outcome(published_tables["tag_changes"], observation.get)


def _publish(
    spark: SparkSession,
    warehouse_path: str,
    output_path: str | None,
    **tables: DataFrame,
) -> dict[str, DataFrame]:
    """Publish the changed tables using the warehouse's existing bucket count."""
    buckets = TableFolder(spark, warehouse_path).buckets()
    return TableFolder(spark, output_path or warehouse_path).publish(
        tables, buckets=buckets
    )


def _build_count_exprs(column: str, *values: str) -> dict[str, str]:
    return {value: f"count_if({column} = '{value}')" for value in values}

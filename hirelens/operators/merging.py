"""Incremental updates to a stored star schema from new listings, staged pairs or a new dictionary."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirelens import schemas
from hirelens.operators import cleaning
from hirelens.operators.baskets import filter_known_pairs
from hirelens.operators.bounded import broadcast_if_small
from hirelens.operators.integrity import count_rows_per_key, flag_known_keys
from hirelens.operators.matching import dedup_keywords
from hirelens.operators.numbering import number_rows
from hirelens.operators.skew import salted_left_join
from hirelens.operators.tagging import build_dim_skills, build_job_skills, tag_jobs
from hirelens.runtime import materialize, repartition_small_scan
from hirelens.schemas import LISTING_KEY, StarSchema, conform_to_schema

# Outcomes of staged pairs that would violate the bridge table's key constraints.
REFUSED = ("null_key", "unknown_job", "unknown_skill")


def upsert_listings(
    existing_jobs: DataFrame,
    listings: DataFrame,
    order: Sequence[str] = cleaning.SOURCE_ORDER,
) -> DataFrame:
    """Upsert a batch of raw ``listings`` into ``existing_jobs``, recording the ``action`` for each row.

    The batch is cleaned first. An existing job that matches a batch row on title, company and location keeps
    its id and takes all of that row's other values ('updated'); other existing jobs are 'kept'. The
    remaining batch rows are 'inserted', with ids that continue from the maximum existing id, in ``order``.

    Ids are assigned using only the keys. Full rows are shuffled at most once, and existing rows not at all
    when few jobs are updated.
    """
    key = F.struct(*LISTING_KEY).alias("_key")
    batch = cleaning.with_position(cleaning.clean_text_fields(listings), order)
    deduped_keys = cleaning.min_position_per_key(batch).select(key, "_position")
    matches = salted_left_join(
        deduped_keys, existing_jobs.select(key, "job_id"), "_key", right_id="job_id"
    )
    matches = materialize(matches.select("_position", "job_id"), "matches")

    updated = matches.filter("job_id IS NOT NULL").withColumn(
        "action", F.lit("updated")
    )
    inserted = number_rows(
        matches.filter("job_id IS NULL"), ["_position"], "_number"
    ).select(
        "_position",
        F.col("_number") + _max_key_subquery(existing_jobs, "job_id"),
        F.lit("inserted"),
    )
    changed = cleaning.enrich_listings(batch.join(updated.union(inserted), "_position"))
    unchanged = existing_jobs.join(updated, "job_id", "left_anti").withColumn(
        "action", F.lit("kept")
    )
    output_schema = schemas.build_schema(schemas.FACT_JOBS, action=schemas.TEXT)
    return conform_to_schema(unchanged, output_schema).union(
        conform_to_schema(changed, output_schema)
    )


def tag_upserted(
    star: StarSchema, dictionary: DataFrame, whole_word: bool = False
) -> tuple[DataFrame, DataFrame]:
    """Return the new skills and the full bridge table for a star whose jobs come from :func:`upsert_listings`.

    A 'kept' job retains its pairs with existing skills, deduplicated. All other jobs are retagged from their
    current text, so only their text is scanned.
    """
    changed_jobs = repartition_small_scan(
        star.jobs.filter("action != 'kept'"), "job_id"
    )
    tags = materialize(tag_jobs(changed_jobs, dictionary, whole_word), "tags")
    new_skills = broadcast_if_small(find_new_skills(star.skills, tags))
    retained_pairs = filter_known_pairs(star.skills, star.pairs).join(
        star.jobs.filter("action = 'kept'"), "job_id", "left_semi"
    )
    new_pairs = build_job_skills(tags, skill_ids_by_name(star.skills.union(new_skills)))
    return new_skills, retained_pairs.select("job_id", "skill_id").distinct().union(
        new_pairs
    )


def classify_staged_pairs(star: StarSchema, staged: DataFrame) -> DataFrame:
    """Return each distinct staged pair with its row count (``copies``) and its ``outcome``.

    The outcome is the first of ``REFUSED`` that applies, else 'already_stored', else 'inserted'.
    """
    pair_cols = ["job_id", "skill_id"]
    pair_counts = count_rows_per_key(staged, *pair_cols)
    # Pairs with a null id bypass the joins, where they would all hash to one partition.
    has_null_key = F.expr("job_id IS NULL OR skill_id IS NULL")
    existing_pairs = star.pairs.select(*pair_cols, F.lit(True).alias("stored"))
    flagged = flag_known_keys(
        pair_counts.filter(~has_null_key).join(existing_pairs, pair_cols, "left"), star
    )
    outcome = (
        F.when(~F.col("known_job"), "unknown_job")
        .when(~F.col("known_skill"), "unknown_skill")
        .when(F.col("stored"), "already_stored")
        .otherwise("inserted")
    )
    classified = flagged.select(*pair_cols, "copies", outcome.alias("outcome"))
    return classified.union(
        pair_counts.filter(has_null_key).withColumn("outcome", F.lit("null_key"))
    )


def extend_dim_skills(
    skills: DataFrame, tags: DataFrame, dictionary: DataFrame
) -> DataFrame:
    """Append the skills found only in ``tags`` to the existing ``skills``, assigning them the next ids.

    An existing skill takes its category from the dictionary if it is listed there. A skill removed from the
    dictionary keeps its row, so that its id is never reused.
    """
    categories = dedup_keywords(dictionary).select(
        "skill_name", F.col("skill_category").alias("listed_as")
    )
    existing_skills = skills.join(categories, "skill_name", "left").select(
        "skill_id",
        "skill_name",
        F.coalesce("listed_as", "skill_category").alias("skill_category"),
    )
    return existing_skills.union(find_new_skills(skills, tags))


def find_new_skills(skills: DataFrame, tags: DataFrame) -> DataFrame:
    """Return the skills in ``tags`` but not in ``skills``, with the next ids in order of first appearance."""
    new_skills = build_dim_skills(tags.join(skills, "skill_name", "left_anti"))
    return new_skills.withColumn(
        "skill_id", F.col("skill_id") + _max_key_subquery(skills, "skill_id")
    )


def skill_ids_by_name(skills: DataFrame) -> DataFrame:
    """Return a ``skill_name`` to ``skill_id`` lookup table, using the lowest id for duplicate names."""
    return broadcast_if_small(
        skills.groupBy("skill_name").agg(F.min("skill_id").alias("skill_id"))
    )


def tag_changes(star: StarSchema, tags: DataFrame) -> DataFrame:
    """Diff new ``tags`` against the star, returning each 'added' or 'removed' ``(job_id, skill_name)``."""
    existing_tags = star.pairs.join(star.skills, "skill_id").join(
        star.jobs, "job_id", "left_semi"
    )
    all_tags = existing_tags.select(
        "job_id", "skill_name", F.lit(False).alias("fresh")
    ).union(tags.select("job_id", "skill_name", F.lit(True)))
    source_flags = all_tags.groupBy("job_id", "skill_name").agg(
        F.min("fresh").alias("all_fresh"), F.max("fresh").alias("fresh")
    )
    change = F.when(F.col("fresh"), "added").otherwise("removed")
    return source_flags.filter("all_fresh = fresh").select(
        "job_id", "skill_name", change.alias("change")
    )


def _max_key_subquery(df: DataFrame, key: str) -> Column:
    return df.select(F.coalesce(F.max(key), F.lit(0))).scalar()

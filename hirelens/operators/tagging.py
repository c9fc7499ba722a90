"""Tagging jobs with skills, and auditing how the matching rules affect the counts."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hirelens import schemas
from hirelens.operators.bounded import broadcast_if_small
from hirelens.operators.feeds import MAX_DESCRIPTION_LENGTH
from hirelens.operators.matching import KeywordMatcher, filter_hits_by_rule
from hirelens.runtime import materialize


def match_skills(
    postings: DataFrame,
    dictionary: DataFrame,
    key: str = "src_ord",
    text_col: str = "description",
    whole_word: bool = False,
) -> DataFrame:
    """Return each row's ``key`` with the ``skill_names`` found in its text and their ``skill_categories``.

    Both arrays are in dictionary order, and empty when there is no match or no text.
    """
    matches = KeywordMatcher(dictionary).search(
        postings, key, hits=F.coalesce(text_col, F.lit(""))
    )
    return matches.withColumn(
        "hits", filter_hits_by_rule("hits", whole_word)
    ).selectExpr(
        key, "hits.skill_name AS skill_names", "hits.skill_category AS skill_categories"
    )


def tag_jobs(
    jobs: DataFrame, dictionary: DataFrame, whole_word: bool = False
) -> DataFrame:
    """Return one row per ``job_id`` and dictionary entry matched in the job's title or description."""
    text = F.expr("concat(coalesce(job_title, ''), ' ', coalesce(description, ''))")
    matches = KeywordMatcher(dictionary).search(jobs, "job_id", hits=text)
    tags = matches.select("job_id", F.inline(filter_hits_by_rule("hits", whole_word)))
    return tags.select("job_id", *schemas.SKILL_KEYWORDS.names)


def build_dim_skills(tags: DataFrame) -> DataFrame:
    """Build the skill dimension from ``tags``, assigning ids from 1 by first job and then by dictionary order."""
    distinct_skills = tags.groupBy(*schemas.SKILL_KEYWORDS.names).agg(
        F.min("job_id").alias("first_job")
    )
    # The unpartitioned window holds at most one row per keyword, regardless of the number of jobs.
    skill_id = F.row_number().over(Window.orderBy("first_job", "dict_ord")).cast("long")
    return distinct_skills.select(
        skill_id.alias("skill_id"), "skill_name", "skill_category"
    )


def build_job_skills(tags: DataFrame, skills: DataFrame) -> DataFrame:
    """Build the ``(job_id, skill_id)`` bridge table from ``tags``. Names in ``skills`` must be unique."""
    return tags.join(skills.select("skill_id", "skill_name"), "skill_name").select(
        "job_id", "skill_id"
    )


def extract_skill_tables(
    jobs: DataFrame, dictionary: DataFrame, whole_word: bool = False
) -> schemas.StarSchema:
    """Build the star schema for ``jobs``. Both skill tables share the materialized tags, so text is scanned once."""
    tags = materialize(tag_jobs(jobs, dictionary, whole_word), "tags")
    skills = broadcast_if_small(build_dim_skills(tags))
    return schemas.StarSchema(jobs, skills, build_job_skills(tags, skills))


def whole_word_skill_audit(postings: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Count, per keyword, the postings matched by the default rule, by the whole-word rule, and by only one of them."""
    matches = KeywordMatcher(dictionary).search(
        postings, "src_ord", hits=F.col("description")
    )
    return _count_hits_per_keyword(
        matches.select(F.inline("hits")),
        dictionary,
        default_count=F.col("by_default"),
        whole_word_count=F.col("whole_word"),
        only_default=F.expr("by_default AND NOT whole_word"),
        only_whole_word=F.expr("whole_word AND NOT by_default"),
    )


def truncation_skill_loss(
    postings: DataFrame, dictionary: DataFrame, length: int = MAX_DESCRIPTION_LENGTH
) -> DataFrame:
    """Count, per keyword, the postings matched in full, after truncation to ``length``, and only in full.

    Only descriptions that may be truncated are scanned a second time.
    """
    description = F.col("description")
    truncated = F.when(
        F.octet_length(description) > length, description.substr(1, length)
    )
    matches = KeywordMatcher(dictionary).search(
        postings, "src_ord", whole=description, cut=truncated
    )
    full_skills, truncated_skills = (
        filter_hits_by_rule(hits_col)["skill_name"] for hits_col in ("whole", "cut")
    )
    skill_names = matches.select(
        full_skills.alias("whole"),
        F.coalesce(truncated_skills, full_skills).alias("cut"),
    )
    in_full, in_truncated = (
        F.array_contains(skills_col, F.col("skill_name"))
        for skills_col in ("whole", "cut")
    )
    counts = _count_hits_per_keyword(
        skill_names.withColumn("skill_name", F.explode(F.array_union("whole", "cut"))),
        dictionary,
        full_count=in_full,
        cut_count=in_truncated,
        lost_count=in_full & ~in_truncated,
    )
    return counts.withColumn("lost_share", F.try_divide("lost_count", "full_count"))


def _count_hits_per_keyword(
    hits: DataFrame, dictionary: DataFrame, **conditions: Column
) -> DataFrame:
    """Count the ``hits`` that meet each condition per keyword, including keywords with no hits."""
    counts = hits.groupBy("skill_name").agg(
        *[F.count_if(condition).alias(name) for name, condition in conditions.items()]
    )
    return (
        dictionary.select("skill_name")
        .distinct()
        .join(counts, "skill_name", "left")
        .fillna(0)
    )

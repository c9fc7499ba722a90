"""Loaders for the skill dictionary and the candidate profile."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelens import schemas
from hirelens.operators.numbering import number_rows
from hirelens.runtime import create_local_df
from hirelens.sources import files
from hirelens.sources.tables import read_table
from hirelens.vocabulary import DEFAULT_PROFILE, DEFAULT_SKILLS, KeywordRules


def build_skill_dictionary(
    spark: SparkSession, keywords: KeywordRules = DEFAULT_SKILLS
) -> DataFrame:
    """Build the skill dictionary from a category-to-keywords mapping, numbering entries in input order."""
    entries = [
        (name, category) for category, names in keywords.items() for name in names
    ]
    return create_local_df(
        spark,
        [(ordinal, *entry) for ordinal, entry in enumerate(entries, 1)],
        schemas.SKILL_KEYWORDS,
    )


def load_skill_dictionary(spark: SparkSession, path: str | None = None) -> DataFrame:
    """Load the dictionary as ``(dict_ord, skill_name, skill_category)``, or the default one if ``path`` is None.

    ``path`` is either a table with those columns or a JSON object mapping categories to keyword
    lists. The order of the JSON categories and keywords is preserved.
    """
    if path is None:
        return build_skill_dictionary(spark)
    file_prefix = files.read_first_bytes(spark, path, 1024).decode(
        "utf-8-sig", errors="replace"
    )
    if file_prefix.lstrip().startswith("{"):
        return _read_json_dictionary(spark, path)
    return read_table(spark, path, schemas.SKILL_KEYWORDS)


def _read_json_dictionary(spark: SparkSession, path: str) -> DataFrame:
    json_text = F.btrim("value", F.lit("\N{BYTE ORDER MARK}"))
    category_names = F.coalesce(
        F.json_object_keys(json_text),
        F.raise_error("MALFORMED: the dictionary is not a JSON object"),
    )
    categories = spark.read.text(path, wholetext=True).select(
        F.input_file_name().alias("file"),
        F.from_json(
            json_text, "map<string, array<string>>", {"mode": "FAILFAST"}
        ).alias("keywords"),
        F.posexplode(category_names).alias("category_no", "skill_category"),
    )
    entries = categories.select(
        "file",
        "category_no",
        "skill_category",
        F.posexplode(F.col("keywords")[F.col("skill_category")]).alias(
            "keyword_no", "skill_name"
        ),
    )
    numbered = number_rows(entries, ["file", "category_no", "keyword_no"], "dict_ord")
    return numbered.select(*schemas.SKILL_KEYWORDS.names)


def load_profile(spark: SparkSession, path: str | None = None) -> DataFrame:
    """Load the candidate's ``skill_name`` column from a table, or the default profile if ``path`` is None."""
    if path is None:
        return create_local_df(
            spark, [(name,) for name in DEFAULT_PROFILE], schemas.PROFILE_SKILLS
        )
    return read_table(spark, path, schemas.PROFILE_SKILLS)

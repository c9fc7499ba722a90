"""Clean, deduplicate and classify raw listings, and assign job ids."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirelens import schemas, vocabulary
from hirelens.functions.numbers import finite_or_null, numeric_text_or_null, percent
from hirelens.functions.pay import midpoint
from hirelens.functions.text import (
    MISSING_TEXT,
    first_matching_label,
    normalize_whitespace,
    clean_string,
)
from hirelens.operators.numbering import number_rows, top_k
from hirelens.schemas import LISTING_KEY
from hirelens.vocabulary import KeywordRules

TEXT_FIELDS = (*LISTING_KEY, "description")
SOURCE_ORDER = ("src_ord",)


def clean_text_fields(
    listings: DataFrame, columns: Sequence[str] = TEXT_FIELDS
) -> DataFrame:
    """Trim whitespace from the text ``columns`` and convert the literal 'nan' to null."""
    return listings.withColumns({name: clean_string(name) for name in columns})


def categorize_title(
    listings: DataFrame,
    rules: KeywordRules = vocabulary.TITLE_RULES,
    title: str = "job_title",
) -> DataFrame:
    """Set ``job_category`` from keywords in the title, defaulting to 'Other'."""
    category = first_matching_label(F.col("_lowered"), rules, vocabulary.OTHER)
    return _with_label_column(listings, title, "job_category", category)


def extract_city(
    listings: DataFrame, rules: KeywordRules = vocabulary.CITY_RULES
) -> DataFrame:
    """Set ``city`` from place names in the location: 'Other' if none match, 'Unknown' if the location is null."""
    default = F.when(F.isnull("_lowered"), vocabulary.UNKNOWN_CITY).otherwise(
        vocabulary.OTHER
    )
    return _with_label_column(
        listings,
        "location",
        "city",
        first_matching_label(F.col("_lowered"), rules, default),
    )


def extract_work_model(
    listings: DataFrame, rules: KeywordRules = vocabulary.WORK_MODEL_RULES
) -> DataFrame:
    """Set ``work_model`` from keywords in the location, defaulting to 'On-site'."""
    return _with_label_column(
        listings,
        "location",
        "work_model",
        first_matching_label(F.col("_lowered"), rules, vocabulary.ON_SITE),
    )


def parse_locations(
    listings: DataFrame, cities: KeywordRules = vocabulary.CITY_RULES
) -> DataFrame:
    """Set both ``city`` and ``work_model``."""
    return extract_work_model(extract_city(listings, cities))


def infer_seniority(
    listings: DataFrame, rules: KeywordRules = vocabulary.SENIORITY_RULES
) -> DataFrame:
    """Fill a null, empty or absent ``seniority`` from keywords in the title. Existing values are preserved."""
    existing = (
        F.nullif("seniority", F.lit(""))
        if "seniority" in listings.columns
        else F.lit(None)
    )
    inferred = first_matching_label(
        F.col("_lowered"), rules, vocabulary.UNSPECIFIED_SENIORITY
    )
    return _with_label_column(
        listings, "job_title", "seniority", F.coalesce(existing, inferred)
    )


def _with_label_column(
    df: DataFrame, input_col: str, output_col: str, label: Column
) -> DataFrame:
    """Set ``output_col`` to ``label``, an expression over ``_lowered`` (the lowercased ``input_col``).

    The separate projection lowercases the input once instead of once per rule.
    """
    return (
        df.withColumn("_lowered", F.lower(input_col))
        .withColumn(output_col, label)
        .drop("_lowered")
    )


def normalize_salaries(listings: DataFrame) -> DataFrame:
    """Cast both salary bounds to finite doubles or null, and add their mean as ``salary_avg``."""
    dtypes = dict(listings.dtypes)
    bounds = {
        name: (
            numeric_text_or_null(F.col(name))
            if dtypes[name] == "string"
            else F.col(name)
        ).try_cast("double")
        for name in ("salary_min", "salary_max")
    }
    normalized = listings.withColumns(bounds).withColumns(
        {name: finite_or_null(name) for name in bounds}
    )
    return normalized.withColumn("salary_avg", midpoint(*bounds))


def with_position(listings: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Combine the ``order_by`` columns, which must be unique per row, into a single sort key ``_position``."""
    return listings.withColumn(
        "_position", F.struct(*order_by) if len(order_by) > 1 else F.col(order_by[0])
    )


def min_position_per_key(df: DataFrame, key: Sequence[str] = LISTING_KEY) -> DataFrame:
    """Return the minimum ``_position`` for each ``key``, treating nulls as equal.

    This narrow aggregate benefits from map-side combining, and full rows are then joined back by
    position. That avoids skew: a heavily duplicated listing is never shuffled to a single task.
    """
    return df.groupBy(*key).agg(F.min("_position").alias("_position"))


def dedup_postings(
    listings: DataFrame,
    key: Sequence[str] = LISTING_KEY,
    order_by: Sequence[str] = SOURCE_ORDER,
) -> DataFrame:
    """Deduplicate on ``key``, keeping the first row by ``order_by``, which must be unique per row."""
    positioned = with_position(listings, order_by)
    return positioned.join(
        min_position_per_key(positioned, key), "_position", "left_semi"
    ).drop("_position")


def assign_job_id(
    listings: DataFrame, order_by: Sequence[str] = SOURCE_ORDER
) -> DataFrame:
    """Prepend a sequential ``job_id`` (1..N) ordered by ``order_by``, which must be unique per row."""
    return number_rows(listings, order_by, "job_id")


def enrich_listings(
    listings: DataFrame,
    titles: KeywordRules = vocabulary.TITLE_RULES,
    cities: KeywordRules = vocabulary.CITY_RULES,
    levels: KeywordRules = vocabulary.SENIORITY_RULES,
) -> DataFrame:
    """Add the row-level derived columns: category, city, work model, seniority and salary."""
    return (
        listings.transform(categorize_title, titles)
        .transform(parse_locations, cities)
        .transform(infer_seniority, levels)
        .transform(normalize_salaries)
    )


def clean_postings(
    listings: DataFrame, order_by: Sequence[str] = SOURCE_ORDER, **rules: KeywordRules
) -> DataFrame:
    """Return cleaned jobs, deduplicated on title, company and location, with ids assigned in ``order_by`` order.

    ``rules`` override the default vocabularies and are forwarded to :func:`enrich_listings`.
    """
    positioned = with_position(clean_text_fields(listings), order_by)
    job_ids = assign_job_id(
        min_position_per_key(positioned).select("_position"), ["_position"]
    )
    return enrich_listings(positioned.join(job_ids, "_position"), **rules).select(
        *schemas.CLEANED_JOBS.names
    )


def field_coverage(
    listings: DataFrame, order_by: Sequence[str] = SOURCE_ORDER
) -> DataFrame:
    """Report salary and description coverage, with one row for the 'raw' stage and one for 'cleaned'.

    Both come from a single scan: each listing key aggregates its raw counts along with two flags
    from the row that deduplication keeps.
    """
    raw = listings.withColumns(
        {
            "raw_salary": F.isnotnull("salary_min"),
            "raw_text": F.isnotnull("description"),
        }
    )
    key_stats = (
        normalize_salaries(clean_text_fields(with_position(raw, order_by)))
        .groupBy(*LISTING_KEY)
        .agg(
            F.count("*").alias("copies"),
            F.count_if("raw_salary").alias("raw_salary"),
            F.count_if("raw_text").alias("raw_text"),
            F.min_by(F.isnotnull("salary_avg"), "_position").alias("has_salary"),
            F.min_by(F.isnotnull("description"), "_position").alias("has_text"),
        )
    )
    totals = key_stats.agg(
        *[
            F.coalesce(F.sum(name), F.lit(0)).alias(name)
            for name in ("copies", "raw_salary", "raw_text")
        ],
        *[F.count_if(name).alias(name) for name in ("has_salary", "has_text")],
        F.count("*").alias("jobs"),
    )
    stages = totals.selectExpr(
        "stack(2, 'raw', copies, raw_salary, raw_text, 0L, 'cleaned', jobs, has_salary, has_text, copies - jobs)"
        " AS (stage, row_count, with_salary, with_description, repeats_removed)"
    )
    return stages.select(
        "stage",
        "row_count",
        "with_salary",
        percent("with_salary", "row_count", 0).alias("pct_with_salary"),
        "with_description",
        percent("with_description", "row_count", 0).alias("pct_with_description"),
        "repeats_removed",
    )


def uncategorized_titles(
    listings: DataFrame, k: int = 100, rules: KeywordRules = vocabulary.TITLE_RULES
) -> DataFrame:
    """Return the ``k`` most common titles that match no category rule, normalized for case and whitespace."""
    uncategorized = categorize_title(listings, rules).filter(
        F.col("job_category") == vocabulary.OTHER
    )
    title_counts = uncategorized.groupBy(
        normalize_whitespace(F.lower("job_title")).alias("title")
    ).agg(
        F.count("*").alias("listing_count"),
        F.count_distinct("company").alias("company_count"),
    )
    return top_k(
        title_counts.filter(~F.col("title").isin("", MISSING_TEXT)),
        k,
        F.desc("listing_count"),
        "title",
    )

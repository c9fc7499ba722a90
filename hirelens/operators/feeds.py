"""Adapters that map each job posting source to the raw listing schema."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirelens import schemas
from hirelens.functions import pay
from hirelens.functions.dates import mid_year_date, epoch_millis_to_date
from hirelens.functions.numbers import finite_or_null
from hirelens.functions.text import contains_any
from hirelens.operators.numbering import number_rows
from hirelens.operators.skew import SaltingPlan, salted_left_join
from hirelens.sources.pages import JOB_BOARD_LAYOUT, Layout, parse_job_cards
from hirelens.vocabulary import (
    DATA_ROLE_KEYWORDS,
    FEED_PERIODS_PER_YEAR,
    TEXT_PERIODS_PER_YEAR,
)

FEED_URL = "https://feed.example/jobs/view/"
BOARD_URL = "https://board.example"

# Posting descriptions are truncated to this many characters.
MAX_DESCRIPTION_LENGTH = 2000
BACKFILL_COLUMNS = ("min_salary", "max_salary", "pay_period")

# Used to derive a salary range and a description from a survey response, which has only a single salary figure.
SURVEY_RANGE_FACTORS = (0.9, 1.1)
SURVEY_DESCRIPTION_TEMPLATE = (
    "%s position. Category: %s. %s role, %s setting. Company size: %s."
)
SURVEY_DESCRIPTION_FIELDS = (
    "job_title",
    "job_category",
    "employment_type",
    "work_setting",
    "company_size",
)


def is_data_role(keywords: Sequence[str] = DATA_ROLE_KEYWORDS) -> Column:
    """Return a predicate that is true when the lowercased title contains any of the ``keywords``."""
    return contains_any(F.lower("title"), keywords)


def filter_by_title(
    postings: DataFrame, keywords: Sequence[str] = DATA_ROLE_KEYWORDS
) -> DataFrame:
    """Filter postings to data roles by title keyword."""
    return postings.filter(is_data_role(keywords))


def filter_base_salaries(salaries: DataFrame) -> DataFrame:
    """Return the rows usable for backfilling: base salaries with a non-null ``job_id``."""
    return salaries.filter("compensation_type = 'BASE_SALARY' AND job_id IS NOT NULL")


def join_base_salaries(
    postings: DataFrame, salaries: DataFrame, lanes: SaltingPlan | None = None
) -> DataFrame:
    """Left join postings to base salaries on ``job_id``, adding ``salary_ord`` and the salary struct ``side``.

    A posting appears once per matching row. Both columns are null if there is no match. NaN and
    infinite bounds become null.
    """
    salary_struct = F.struct(*BACKFILL_COLUMNS, "med_salary", "currency").alias("side")
    base_salaries = _with_finite_bounds(filter_base_salaries(salaries)).select(
        "job_id", "salary_ord", salary_struct
    )
    return salted_left_join(
        _with_finite_bounds(postings),
        base_salaries,
        "job_id",
        "src_ord",
        "salary_ord",
        lanes=lanes,
    )


def fill_missing_pay(joined: DataFrame) -> DataFrame:
    """Fill null salary bounds and pay period, each independently, in the output of :func:`join_base_salaries`."""
    return joined.withColumns(
        {name: F.coalesce(name, f"side.{name}") for name in BACKFILL_COLUMNS}
    )


def backfill_salaries(
    postings: DataFrame, salaries: DataFrame | None, lanes: SaltingPlan | None = None
) -> DataFrame:
    """Backfill missing salary fields from ``salaries``, if provided. See :func:`join_base_salaries`."""
    if salaries is None:
        return _with_finite_bounds(postings).withColumn(
            "salary_ord", F.lit(None).cast("long")
        )
    return fill_missing_pay(join_base_salaries(postings, salaries, lanes)).drop("side")


def _with_finite_bounds(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: finite_or_null(name) for name in ("min_salary", "max_salary")}
    )


def annualize_salary(
    postings: DataFrame, periods: Mapping[str, int] = FEED_PERIODS_PER_YEAR
) -> DataFrame:
    """Add annual ``salary_min`` and ``salary_max``, scaled by the first keyword matching the uppercased pay period."""
    with_factor = postings.withColumn(
        "_factor", pay.periods_per_year(F.upper("pay_period"), periods)
    )
    annual_bounds = {
        f"salary_{bound}": finite_or_null(F.expr(f"{bound}_salary * _factor"))
        for bound in ("min", "max")
    }
    return with_factor.withColumns(annual_bounds).drop("_factor")


def parse_salary_text(
    listings: DataFrame, periods: Mapping[str, int] = TEXT_PERIODS_PER_YEAR
) -> DataFrame:
    """Parse the free-text ``salary_text`` into annual ``salary_min`` and ``salary_max``.

    The bounds are the first two amounts, unsorted; a single amount is used for both. If any sequence
    of digits and dots is not a valid number, both are null and ``salary_parse_error`` is true.
    """
    extracted = listings.withColumn(
        "_wording", pay.normalize_salary_text("salary_text")
    ).withColumns(
        {
            "_amounts": pay.extract_amounts("_wording"),
            "_factor": pay.periods_per_year(F.col("_wording"), periods),
        }
    )
    # sort_array puts nulls first, so checking the first element detects any unparseable amount.
    has_parse_error = F.expr(
        "coalesce(size(_amounts) > 0 AND get(sort_array(_amounts), 0) IS NULL, false)"
    )
    first = F.get("_amounts", 0)
    second = F.get("_amounts", 1)
    is_valid = ~F.col("salary_parse_error")
    bounds = {
        "salary_min": F.when(is_valid, first * F.col("_factor")),
        "salary_max": F.when(is_valid, F.coalesce(second, first) * F.col("_factor")),
    }
    parsed = extracted.withColumn("salary_parse_error", has_parse_error).withColumns(
        bounds
    )
    return parsed.drop("_wording", "_amounts", "_factor")


def adapt_postings(
    postings: DataFrame,
    salaries: DataFrame | None = None,
    keywords: Sequence[str] = DATA_ROLE_KEYWORDS,
    description_length: int | None = MAX_DESCRIPTION_LENGTH,
    url_prefix: str = FEED_URL,
    lanes: SaltingPlan | None = None,
) -> DataFrame:
    """Convert the data roles in the postings feed (batch or streaming) to raw listings.

    The output is keyed by ``(src_ord, salary_ord)``. A ``description_length`` of None disables truncation.
    Passing a salting plan as ``lanes`` skips hot key detection in the join with ``salaries``.
    """
    data_roles = filter_by_title(postings, keywords)
    if description_length is not None:
        # Truncate before the join to avoid shuffling text that is not stored.
        data_roles = data_roles.withColumn(
            "description", F.col("description").substr(1, description_length)
        )
    return _to_listing_schema(
        annualize_salary(backfill_salaries(data_roles, salaries, lanes)),
        ["src_ord", "salary_ord"],
        job_title=F.col("title"),
        company=F.col("company_name"),
        salary_text=F.concat(
            pay.format_dollars("salary_min"),
            F.lit(" - "),
            pay.format_dollars("salary_max"),
            F.lit("/year"),
        ),
        date_posted=epoch_millis_to_date(F.col("listed_time")),
        url=F.concat(F.lit(url_prefix), "job_id"),
        source=F.lit("postings_feed"),
    )


def adapt_salary_survey(responses: DataFrame) -> DataFrame:
    """Convert each salary survey response to a raw listing, with an estimated range around its salary."""
    low, high = (F.col("salary_in_usd") * factor for factor in SURVEY_RANGE_FACTORS)
    fields = [F.coalesce(name, F.lit("")) for name in SURVEY_DESCRIPTION_FIELDS]
    return _to_listing_schema(
        responses,
        ["src_ord"],
        location=F.col("company_location"),
        salary_text=F.concat(pay.format_dollars("salary_in_usd"), F.lit("/year (USD)")),
        salary_min=low,
        salary_max=high,
        seniority=F.col("experience_level"),
        description=F.format_string(SURVEY_DESCRIPTION_TEMPLATE, *fields),
        date_posted=mid_year_date(F.col("work_year")),
        source=F.lit("salary_survey"),
    )


def parse_pages(pages: DataFrame, layout: Layout = JOB_BOARD_LAYOUT) -> DataFrame:
    """Parse each saved page into a ``cards`` array, dropping its ``html`` and search ``url``."""
    return pages.withColumn("cards", parse_job_cards("html", layout)).drop(
        "html", "url"
    )


def cards_to_listings(
    parsed_pages: DataFrame,
    base_url: str = BOARD_URL,
    keep_unreadable_pay: bool = False,
) -> DataFrame:
    """Explode the output of :func:`parse_pages` into one raw listing per card with a non-empty title.

    The page columns and ``card_no`` come first. Cards with an unparseable salary are dropped, unless
    ``keep_unreadable_pay`` is set, in which case they are kept with null bounds.
    """
    page_columns = [name for name in parsed_pages.columns if name != "cards"]
    cards = parsed_pages.select(
        *page_columns, F.posexplode("cards").alias("at", "card")
    )
    titled_cards = cards.selectExpr(
        *page_columns, "at + 1 AS card_no", "card.*"
    ).filter("job_title != ''")
    with_salary = parse_salary_text(titled_cards)
    href = F.nullif("href", F.lit(""))
    return _to_listing_schema(
        (
            with_salary
            if keep_unreadable_pay
            else with_salary.filter("NOT salary_parse_error")
        ),
        [*page_columns, "card_no"],
        url=F.when(href.startswith("http"), href).otherwise(
            F.concat(F.lit(base_url), href)
        ),
        source=F.lit("job_board"),
    )


def extract_job_cards(
    pages: DataFrame, layout: Layout = JOB_BOARD_LAYOUT, base_url: str = BOARD_URL
) -> DataFrame:
    """Extract raw listings from saved search result pages, keyed by ``(page_id, card_no)``."""
    return cards_to_listings(parse_pages(pages, layout), base_url)


def union_sources(feeds: Sequence[DataFrame]) -> DataFrame:
    """Union ``feeds`` in the given order and assign a sequential ``row_no`` (1..N).

    Within a feed, rows are ordered by the integer columns that precede the listing columns.
    """

    def add_sort_keys(feed_idx: int, feed: DataFrame) -> DataFrame:
        order_cols = [
            name for name in feed.columns if name not in schemas.LISTING.names
        ]
        sort_key = F.array(*order_cols).cast("array<long>")
        return feed.select(
            F.lit(feed_idx).alias("_feed"),
            sort_key.alias("_place"),
            *schemas.LISTING.names,
        )

    listings = reduce(
        DataFrame.unionByName,
        [add_sort_keys(feed_idx, feed) for feed_idx, feed in enumerate(feeds)],
    )
    return number_rows(listings, ["_feed", "_place"], "row_no").drop("_feed", "_place")


def _to_listing_schema(
    df: DataFrame, order_cols: Sequence[str], **overrides: Column
) -> DataFrame:
    """Select ``order_cols`` and the listing columns, each from ``overrides``, then ``df``, defaulting to null."""
    available = {*df.columns, *overrides}
    null_cols = {
        field.name: F.lit(None).cast(field.dataType)
        for field in schemas.LISTING
        if field.name not in available
    }
    return df.withColumns(overrides | null_cols).select(
        *order_cols, *schemas.LISTING.names
    )

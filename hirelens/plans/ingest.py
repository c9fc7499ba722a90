"""Ingest jobs: each reads a feed (Parquet, or CSV with a header) and overwrites a directory of raw listings."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelens import schemas
from hirelens.operators import audits, feeds
from hirelens.operators.sampling import DEFAULT_SEED, sample_exact
from hirelens.plans.outcome import Outcome, observe_metrics
from hirelens.reports.market import get_top_values
from hirelens.runtime import checkpoint, repartition_small_scan, run_concurrently
from hirelens.sources import files
from hirelens.sources.csv_files import write_csv
from hirelens.sources.synthetic import generate_postings
from hirelens.sources.tables import read_feed, read_table, write_table

log = logging.getLogger(__name__)

LISTING_METRICS = {
    "listings_written": "count(*)",
    "with_salary": "count(salary_min)",
    "with_description": "count(description)",
}


def ingest_postings(
    spark: SparkSession,
    postings_path: str,
    output_path: str,
    salaries_path: str | None = None,
    limit: int | None = None,
    seed: int = DEFAULT_SEED,
    whole_descriptions: bool = False,
) -> Outcome:
    """Ingest the data roles from the postings feed.

    Missing salaries are filled from the salary table if there is one. With ``limit``, only a seeded random
    sample of that many listings is written. Descriptions are truncated unless ``whole_descriptions`` is set.
    """
    files.require_disjoint_paths(spark, output_path, postings_path, salaries_path)
    max_length = None if whole_descriptions else feeds.MAX_DESCRIPTION_LENGTH
    postings, salaries = _read_data_roles(
        spark, postings_path, salaries_path, max_length
    )
    listings = _sample_if_limited(
        feeds.adapt_postings(postings, salaries, description_length=max_length),
        limit,
        seed,
    )
    listings, metrics = observe_metrics(listings, **LISTING_METRICS)
    written, posting_count = run_concurrently(
        spark, lambda: write_table(listings, output_path), postings.count
    )
    return Outcome(written, {"postings_found": posting_count, **metrics.get})


def ingest_survey(spark: SparkSession, survey_path: str, output_path: str) -> Outcome:
    """Ingest the salary survey responses."""
    files.require_disjoint_paths(spark, output_path, survey_path)
    listings, metrics = observe_metrics(
        _read_survey_listings(spark, survey_path), **LISTING_METRICS
    )
    return Outcome(write_table(listings, output_path), metrics.get)


def ingest_feeds(
    spark: SparkSession,
    output_path: str,
    postings_path: str | None = None,
    salaries_path: str | None = None,
    survey_path: str | None = None,
    limit: int | None = None,
    seed: int = DEFAULT_SEED,
) -> Outcome:
    """Ingest the postings feed, the salary survey or both into one ordered CSV directory.

    A feed is included by passing its path, which must exist. Postings come first, and ``limit``
    applies only to them. Reading the part files in name order yields the listings in ``row_no`` order.
    """
    if postings_path is None and survey_path is None:
        raise ValueError("Choose a feed: give postings_path, survey_path or both")
    files.require_disjoint_paths(
        spark, output_path, postings_path, salaries_path, survey_path
    )
    source_dfs = []
    if postings_path is not None:
        postings, salaries = _read_data_roles(
            spark, postings_path, salaries_path, feeds.MAX_DESCRIPTION_LENGTH
        )
        source_dfs.append(
            _sample_if_limited(feeds.adapt_postings(postings, salaries), limit, seed)
        )
    if survey_path is not None:
        source_dfs.append(_read_survey_listings(spark, survey_path))
    listings = feeds.union_sources(source_dfs)
    observed, metrics = observe_metrics(listings, **LISTING_METRICS)
    write_csv(observed, output_path)
    return Outcome(
        listings, metrics.get, {"rows_per_source": get_top_values(listings, "source")}
    )


def ingest_pages(
    spark: SparkSession,
    pages_path: str,
    output_path: str,
    base_url: str = feeds.BOARD_URL,
    keep_unreadable_pay: bool = False,
) -> Outcome:
    """Ingest the job cards from saved search result pages.

    If no listings are found, for example after the job board changes its markup, nothing is written and any
    existing output is preserved.
    """
    files.require_disjoint_paths(spark, output_path, pages_path)
    pages = read_table(
        spark, pages_path, schemas.build_schema(page_id=schemas.LONG, html=schemas.TEXT)
    )
    parsed, page_metrics = observe_metrics(
        feeds.parse_pages(repartition_small_scan(pages, "page_id")),
        pages="count(*)",
        pages_without_cards="count_if(size(cards) = 0)",
    )
    listings = feeds.cards_to_listings(
        checkpoint(parsed), base_url, keep_unreadable_pay
    )
    if listings.isEmpty():
        return Outcome(
            listings, {**page_metrics.get, **dict.fromkeys(LISTING_METRICS, 0)}
        )
    listings, metrics = observe_metrics(listings, **LISTING_METRICS)
    return Outcome(
        write_table(listings, output_path), {**page_metrics.get, **metrics.get}
    )


def generate_listings(
    spark: SparkSession, output_path: str, size: int = 800, seed: int = DEFAULT_SEED
) -> Outcome:
    """Write synthetic raw listings, for trying out the other jobs without a feed."""
    listings, metrics = observe_metrics(
        generate_postings(spark, size, seed), **LISTING_METRICS
    )
    return Outcome(write_table(listings, output_path), metrics.get)


def trace_feed(
    spark: SparkSession,
    postings_path: str,
    output_path: str,
    salaries_path: str | None = None,
) -> Outcome:
    """Write each posting's outcome under a full refresh, and report the funnel from postings to jobs."""
    files.require_disjoint_paths(spark, output_path, postings_path, salaries_path)
    postings = read_feed(
        spark, postings_path, schemas.POSTINGS, shorten={"description": F.lit("")}
    )
    traced, funnel_metrics = observe_metrics(
        audits.trace_postings(postings, read_posting_salaries(spark, salaries_path)),
        postings="count(*)",
        data_roles="count(job_id)",
        raw_listings="coalesce(sum(listing_count), 0)",
        cleaned_jobs="count_if(outcome = 'stored')",
    )
    return Outcome(write_table(traced, output_path), funnel_metrics.get)


def read_posting_salaries(spark: SparkSession, path: str | None) -> DataFrame | None:
    """Read the feed's salary table, or return None if ``path`` is None or does not exist."""
    if path is None:
        return None
    if not files.exists(spark, path):
        log.warning("No salary table at %s; missing pay stays missing", path)
        return None
    return read_feed(spark, path, schemas.POSTING_SALARIES)


def _read_data_roles(
    spark: SparkSession,
    postings_path: str,
    salaries_path: str | None,
    description_length: int | None,
) -> list[DataFrame | None]:
    """Read the feed's data roles and salary table, filtering and truncating before anything is materialized."""
    truncate_exprs = (
        {"description": F.substring("description", 1, description_length)}
        if description_length
        else {}
    )
    return run_concurrently(
        spark,
        lambda: read_feed(
            spark, postings_path, schemas.POSTINGS, feeds.is_data_role(), truncate_exprs
        ),
        lambda: read_posting_salaries(spark, salaries_path),
    )


def _sample_if_limited(listings: DataFrame, limit: int | None, seed: int) -> DataFrame:
    return (
        listings
        if limit is None
        else sample_exact(listings, limit, ["src_ord", "salary_ord"], seed)
    )


def _read_survey_listings(spark: SparkSession, survey_path: str) -> DataFrame:
    return feeds.adapt_salary_survey(
        read_feed(spark, survey_path, schemas.SALARY_SURVEY)
    )

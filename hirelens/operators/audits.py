"""Audits of feed ingestion and cleaning: per-posting lineage and pay conversion issues."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelens.functions.numbers import finite_or_null
from hirelens.functions.pay import periods_per_year
from hirelens.functions.text import contains_any
from hirelens.operators import feeds
from hirelens.operators.cleaning import assign_job_id, clean_text_fields
from hirelens.operators.skew import salted_left_join
from hirelens.runtime import materialize
from hirelens.schemas import LISTING_KEY
from hirelens.vocabulary import FEED_PERIODS_PER_YEAR

# Pay periods that the feed's rules misinterpret: biweekly as weekly, and daily as yearly.
MISREAD_PERIODS = ("BIWEEK", "DAILY", "DAY")
FEED_CURRENCY = "USD"
HAS_BOUND = "coalesce(salary_min, salary_max) IS NOT NULL"


def trace_postings(postings: DataFrame, salaries: DataFrame | None = None) -> DataFrame:
    """Return each posting's ``outcome`` in a full refresh: 'filtered' by title, 'repeat' (deduplicated) or 'stored'.

    Unless filtered, a posting has the ``job_id`` of the job with the same title, company and location, and the
    ``kept_src_ord`` of the posting stored for that job. ``pay_lost`` is true if any of its ``listing_count``
    listings has a salary but the stored listing does not.
    """
    listings = clean_text_fields(feeds.adapt_postings(postings, salaries), LISTING_KEY)
    posting_stats = listings.withColumn("paid", F.expr(HAS_BOUND)).groupBy(
        "src_ord", F.struct(*LISTING_KEY).alias("key")
    )
    posting_stats = posting_stats.agg(
        F.count("*").alias("listing_count"),
        F.max("paid").alias("paid"),
        F.expr("min_by(paid, coalesce(salary_ord, 0)) AS first_paid"),
    )
    posting_stats = materialize(posting_stats, "roles")
    jobs = posting_stats.groupBy("key").agg(
        F.min("src_ord").alias("kept_src_ord"),
        F.min_by("first_paid", "src_ord").alias("kept_paid"),
    )
    lineage = salted_left_join(
        posting_stats, assign_job_id(jobs, ["kept_src_ord"]), "key", left_id="src_ord"
    )
    return (
        postings.select("src_ord")
        .join(lineage, "src_ord", "left")
        .selectExpr(
            "src_ord",
            "CASE WHEN job_id IS NULL THEN 'filtered' WHEN src_ord = kept_src_ord THEN 'stored' ELSE 'repeat' END outcome",
            "coalesce(listing_count, 0) AS listing_count",
            "job_id",
            "kept_src_ord",
            "coalesce(paid AND NOT kept_paid, false) AS pay_lost",
        )
    )


def pay_conversion_audit(postings: DataFrame, salaries: DataFrame) -> DataFrame:
    """Return one row per feed listing and pay ``issue``, with the uncorrected annualized salary bounds.

    - 'period_misread': the listing has a salary bound and a daily or biweekly pay period.
    - 'period_conflict': a bound comes from a ``salaries`` row whose period has a different annualization factor.
    - 'foreign_currency': a bound comes from a ``salaries`` row in another currency.
    - 'median_only': the listing has no bounds, only a median that ingestion drops.
    """
    joined = feeds.join_base_salaries(feeds.filter_by_title(postings), salaries)
    filled_expr = " OR ".join(
        f"{name} IS NULL AND side.{name} IS NOT NULL"
        for name in ("min_salary", "max_salary")
    )
    listings = feeds.annualize_salary(
        feeds.fill_missing_pay(joined.withColumn("filled", F.expr(filled_expr)))
    )
    applied_factor, stated_factor = (
        periods_per_year(F.upper(period), FEED_PERIODS_PER_YEAR)
        for period in ("pay_period", "side.pay_period")
    )
    issue_conditions = {
        "period_misread": F.expr(HAS_BOUND)
        & contains_any(F.upper("pay_period"), MISREAD_PERIODS),
        "period_conflict": F.col("filled")
        & F.isnotnull("side.pay_period")
        & (applied_factor != stated_factor),
        "foreign_currency": F.col("filled") & (F.col("side.currency") != FEED_CURRENCY),
        "median_only": ~F.expr(HAS_BOUND)
        & F.coalesce(
            finite_or_null("med_salary"), finite_or_null("side.med_salary")
        ).isNotNull(),
    }
    issue = F.explode(
        F.array(
            *[F.when(condition, name) for name, condition in issue_conditions.items()]
        )
    )
    return (
        listings.withColumn("issue", issue)
        .filter("issue IS NOT NULL")
        .select(
            "src_ord",
            "salary_ord",
            "issue",
            "pay_period",
            "side.currency",
            "salary_min",
            "salary_max",
        )
    )

"""Hiring reports by company. Jobs with a null company are excluded, and stored names are compared exactly."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelens.functions.numbers import mean
from hirelens.functions.text import normalize_whitespace
from hirelens.operators.numbering import top_k, top_k_per_group
from hirelens.reports.demand import demand_sort_order
from hirelens.schemas import StarSchema
from hirelens.sources.csv_files import NULL_TOKENS

# Maps each company tier to its inclusive (min, max) job count.
COMPANY_TIERS = {
    "1 posting": (1, 1),
    "2-3 postings": (2, 3),
    "4-10 postings": (4, 10),
    "11-50 postings": (11, 50),
    "50+ postings": (51, 1000),
}


def company_sizes(jobs: DataFrame) -> DataFrame:
    """Return each company's ``job_count`` and mean salary, ignoring null salaries in the mean."""
    jobs_by_company = jobs.filter("company IS NOT NULL").groupBy("company")
    return jobs_by_company.agg(
        F.count("*").alias("job_count"), mean("salary_avg").alias("avg_salary")
    )


def top_companies(sizes: DataFrame, k: int = 20) -> DataFrame:
    """Return the top ``k`` companies from :func:`company_sizes`, ranked by job count."""
    return top_k(sizes, k, F.desc("job_count"), "company")


def company_tiers(sizes: DataFrame, open_top: bool = False) -> DataFrame:
    """Count the companies from :func:`company_sizes` in each tier.

    Companies above the last tier's upper bound are counted in that tier only if ``open_top`` is set.
    """
    job_count = F.col("job_count")
    if open_top:
        job_count = F.least(
            job_count,
            F.lit(max(upper_bound for _, upper_bound in COMPANY_TIERS.values())),
        )
    tiers = [
        F.struct(
            F.lit(ordinal).alias("tier_ord"),
            F.lit(tier).alias("tier"),
            F.count_if(job_count.between(*bounds)).alias("company_count"),
        )
        for ordinal, (tier, bounds) in enumerate(COMPANY_TIERS.items(), 1)
    ]
    return sizes.agg(F.array(*tiers).alias("tiers")).select(F.inline("tiers"))


def company_skill_profile(star: StarSchema, k: int = 5) -> DataFrame:
    """Return each company's top ``k`` skills by demand, with their ``share`` of all its jobs.

    Mentions are aggregated before ranking, so each company's window partition has one row per skill.
    """
    job_companies = star.jobs.filter("company IS NOT NULL").select("job_id", "company")
    mentions = (
        star.pairs.join(job_companies, "job_id")
        .groupBy("company", "skill_id")
        .agg(F.count("*").alias("job_count"))
    )
    ranked_skills = top_k_per_group(
        mentions.join(star.skills, "skill_id"), "company", k, *demand_sort_order()
    )
    sizes = company_sizes(star.jobs).select(
        "company", F.col("job_count").alias("company_jobs")
    )
    return ranked_skills.join(sizes, "company").selectExpr(
        "company",
        "rank",
        "skill_name",
        "job_count",
        "company_jobs",
        "job_count / company_jobs AS share",
    )


def resolve_companies(postings: DataFrame) -> DataFrame:
    """Map each spelling of a company name in the postings feed to a ``canonical_name``.

    Spellings that differ only in case and whitespace share a ``company_key``. The canonical name is the most frequent
    whitespace-normalized spelling, with ties broken by first occurrence. Empty names and null tokens are excluded.
    """
    spellings = postings.groupBy("company_name").agg(
        F.count("*").alias("rows"), F.min("src_ord").alias("first")
    )
    spellings = spellings.withColumn(
        "form", normalize_whitespace("company_name")
    ).withColumn("company_key", F.lower("form"))
    normalized_names = spellings.groupBy("company_key", "form").agg(
        F.sum("rows").alias("rows"),
        F.min("first").alias("first"),
        F.count("*").alias("spellings"),
    )
    has_name = ~F.col("form").isin("", *NULL_TOKENS)
    canonical_names = (
        normalized_names.filter(has_name)
        .groupBy("company_key")
        .agg(
            F.expr("min_by(form, struct(-rows, first)) AS canonical_name"),
            F.sum("rows").alias("company_rows"),
            F.sum("spellings").alias("spelling_count"),
        )
    )
    return (
        spellings.filter(has_name)
        .join(canonical_names, "company_key")
        .selectExpr(
            "company_name",
            "company_key",
            "canonical_name",
            "rows AS spelling_rows",
            "company_rows",
            "spelling_count",
        )
    )

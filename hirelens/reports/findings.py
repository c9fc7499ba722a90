"""Key findings of the market report, derived from its small per-section tables."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirelens.functions.numbers import percent

# Job categories whose median salary is reported as a key finding, in display order.
HEADLINE_CATEGORIES = ("Data Analyst", "Data Scientist", "Data Engineer")


def key_findings(
    overview: DataFrame,
    labels: DataFrame,
    skills: DataFrame,
    salaries: DataFrame,
    companies: DataFrame,
    score: DataFrame,
    gaps: DataFrame,
) -> DataFrame:
    """Return one ``(finding, rank, label, value)`` row per key finding.

    The arguments are the results of ``market_overview``, ``label_distribution``, ``top_skills``,
    ``salary_summary``, ``top_companies``, ``fit_score`` and ``skill_gap``.
    """
    median_cols = [
        F.max(F.when(F.col("job_category") == name, F.col("median_salary")))
        for name in HEADLINE_CATEGORIES
    ]
    median_salaries = salaries.agg(
        F.map_from_arrays(
            F.lit(list(HEADLINE_CATEGORIES)), F.array(*median_cols)
        ).alias("medians")
    )
    median_salaries = median_salaries.select(F.posexplode("medians")).withColumn(
        "rank", F.col("pos") + 1
    )
    job_share = percent("row_count", overview.select("total_jobs").scalar(), 0)
    findings = [
        _build_ranked_finding("top_skill", skills, 3, "skill_name", F.col("pct")),
        _build_ranked_finding(
            "median_salary",
            median_salaries,
            len(HEADLINE_CATEGORIES),
            "key",
            F.col("value"),
        ),
        _build_scalar_finding(
            "fit_score", score, percent("held_skills", "demanded_skills", 0)
        ),
        _build_ranked_finding("top_gap", gaps, 5, "skill_name", F.col("job_count")),
        _build_ranked_finding("learn_next", gaps, 3, "skill_name", F.col("job_count")),
        _build_ranked_finding(
            "top_category",
            labels.filter("column_name = 'job_category'"),
            1,
            "value",
            F.col("pct"),
        ),
        _build_ranked_finding(
            "top_work_model",
            labels.filter("column_name = 'work_model'"),
            1,
            "value",
            job_share,
        ),
        _build_scalar_finding("company_count", overview, F.col("total_companies")),
        _build_ranked_finding(
            "target_company", companies, 5, "company", F.col("job_count")
        ),
    ]
    return reduce(DataFrame.union, findings).toDF("finding", "rank", "label", "value")


def _build_ranked_finding(
    finding: str, ranked_df: DataFrame, k: int, label_col: str, value: Column
) -> DataFrame:
    return ranked_df.filter(f"rank <= {k}").select(
        F.lit(finding), "rank", label_col, value.cast("double")
    )


def _build_scalar_finding(
    finding: str, single_row_df: DataFrame, value: Column
) -> DataFrame:
    return single_row_df.select(
        F.lit(finding), F.lit(1), F.lit(None).cast("string"), value.cast("double")
    )

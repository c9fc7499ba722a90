"""Build the market report's section tables and key findings."""

from collections import ChainMap
from collections.abc import Callable
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from hirelens import schemas
from hirelens.plans.outcome import Outcome
from hirelens.reports import companies, demand, fit, market, network, pay
from hirelens.reports.findings import key_findings
from hirelens.runtime import checkpoint, run_concurrently
from hirelens.sources import files
from hirelens.sources.dictionary import load_profile
from hirelens.sources.folders import TableFolder
from hirelens.sources.tables import write_table


def write_market_report(
    spark: SparkSession,
    warehouse_path: str,
    report_path: str,
    profile_path: str | None = None,
) -> Outcome:
    """Analyse a warehouse and overwrite the report tables in ``report_path``.

    Tables are grouped into the ``market``, ``skills``, ``pay``, ``companies`` and ``fit`` sections. The
    result's rows are the ``findings`` table.
    """
    warehouse = TableFolder(spark, warehouse_path)
    files.require_disjoint_paths(
        spark, report_path, *map(warehouse.locate, schemas.STAR_TABLES), profile_path
    )
    star = warehouse.star()
    profile = load_profile(spark, profile_path)

    def write_group(
        load_input: Callable[[], Any], builders: dict[str, Callable[[Any], DataFrame]]
    ) -> dict[str, DataFrame]:
        shared_input = load_input()
        write_tasks = [
            lambda name=name: write_table(
                builders[name](shared_input), files.join(report_path, name)
            )
            for name in builders
        ]
        return dict(zip(builders, run_concurrently(spark, *write_tasks)))

    # Most tables derive from the skill, salary or company counts, so compute each aggregate only once.
    demand_builders = {
        "skills/demand": lambda counts_df: counts_df,
        "skills/top": demand.top_skills,
        "skills/category_totals": demand.skill_category_totals,
        "skills/hierarchy": demand.skill_hierarchy,
        "fit/score": partial(fit.fit_score, profile=profile),
        "fit/top_owned": partial(fit.top_owned_skills, profile=profile),
        "fit/gaps": partial(fit.skill_gap, profile=profile),
        "fit/coverage": partial(fit.top_skill_coverage, profile=profile),
    }
    salary_builders = {
        "pay/summary": pay.salary_summary,
        "pay/box_by_category": pay.salary_box_by_category,
        "pay/by_seniority": pay.salary_distribution_by_seniority,
    }
    company_builders = {
        "companies/top": companies.top_companies,
        "companies/tiers": companies.company_tiers,
    }
    star_builders = {
        "skills/by_job_category": demand.skill_category_matrix,
        "skills/cooccurrence": lambda star: network.skill_cooccurrence(
            star.skills, star.pairs
        ),
        "pay/top_paying_skills": pay.top_paying_skills,
        "market/overview": lambda star: market.market_overview(star.jobs),
        "market/labels": lambda star: market.label_distribution(star.jobs, star.skills),
        "fit/qualification_rate": partial(fit.qualification_rate, profile=profile),
    }
    table_groups = run_concurrently(
        spark,
        partial(
            write_group,
            lambda: checkpoint(demand.skill_demand_all_jobs(star)),
            demand_builders,
        ),
        partial(
            write_group,
            lambda: checkpoint(pay.salary_counts(star.jobs)),
            salary_builders,
        ),
        partial(
            write_group,
            lambda: checkpoint(companies.company_sizes(star.jobs)),
            company_builders,
        ),
        partial(write_group, lambda: star, star_builders),
    )
    report_tables = ChainMap(*table_groups)
    findings_df = key_findings(
        overview=report_tables["market/overview"],
        labels=report_tables["market/labels"],
        skills=report_tables["skills/top"],
        salaries=report_tables["pay/summary"],
        companies=report_tables["companies/top"],
        score=report_tables["fit/score"],
        gaps=report_tables["fit/gaps"],
    )
    findings_df = write_table(
        findings_df.coalesce(1), files.join(report_path, "findings")
    )
    return Outcome(findings_df, tables={"findings": findings_df})

"""Test reports against hand-computed results for a small star schema and against brute-force implementations."""

from collections import Counter
from itertools import combinations

import pytest

from hirelens import schemas
from hirelens.operators import baskets
from hirelens.queries import fit as fit_queries
from hirelens.queries import network as network_queries
from hirelens.reports import cohort, companies, demand, fit, market, network, pay
from hirelens.sources.folders import TableFolder
from tests.brute_force import reference_pagerank, read_skills_by_job
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    create_df,
    read_parquet_records,
    tuples,
)


@pytest.fixture
def star(spark, five_jobs):
    return TableFolder(spark, five_jobs).star()


@pytest.fixture
def profile(spark, five_jobs):
    return TableFolder(spark, five_jobs).read("profile_skills")


def test_demand_reports_use_different_denominators(star):
    pct_of_tagged_jobs = tuples(
        demand.skill_demand(star.skills, star.pairs), "skill_name", "pct_of_jobs"
    )
    pct_of_all_jobs = tuples(demand.skill_demand_all_jobs(star), "skill_name", "pct")
    assert pct_of_tagged_jobs[:3] == [("sql", 75), ("python", 50), ("aws", 25)]
    assert pct_of_all_jobs[:3] == [("sql", 60), ("python", 40), ("aws", 20)]


def test_pay_reports_are_sorted(star):
    assert tuples(pay.salary_by_category(star.jobs)) == [
        ("Data Engineer", 2, 80000, 70000, 100000),
        ("Data Analyst", 1, 50000, 40000, 60000),
    ]
    assert tuples(pay.salary_summary(star.jobs), "median_salary", "std_salary") == [
        (80000, 14142),
        (50000, None),
    ]
    assert tuples(market.jobs_by_city(star.jobs)) == [
        ("Dublin", 3, 70000),
        ("Cork", 1, None),
        ("Other", 1, None),
    ]
    stats = tuples(demand.skill_stats(star), "skill_name", "avg_salary_for_skill")
    assert stats[:2] + stats[-1:] == [
        ("sql", 70000),
        ("python", 80000),
        ("tableau", None),
    ]


def test_summary_uses_salaried_jobs_for_stats_and_all_jobs_for_modes(star):
    assert tuples(market.summary_stats(star.jobs)) == [
        (3, 2, 1, 70000, 70000, 50000, 90000, "Data Analyst", "Dublin")
    ]
    assert tuples(market.preview_jobs(star.jobs), "job_id") == [(1,), (2,), (3,)]


def test_profile_qualifies_at_forty_percent_match_or_when_job_has_no_skills(
    star, profile
):
    assert_same_rows(
        fit.job_fit(star, profile).select("job_id", "qualifies"),
        enumerate([True, False, True, True, True], 1),
    )
    rates = tuples(fit.qualification_rate(star, profile), "job_category", "fit_pct")
    assert rates == [("Data Engineer", 100), ("Other", 100), ("Data Analyst", 50)]
    assert tuples(
        fit.fit_score(demand.count_jobs_per_skill(star.skills, star.pairs), profile)
    ) == [(8, 3, 37.5)]


def test_pivoted_matrix_has_one_column_per_category(star):
    pivoted_df = demand.pivot_skill_category_matrix(
        demand.skill_category_matrix(star, skill_count=2)
    )
    assert pivoted_df.columns == ["skill_name", "Data Analyst", "Data Engineer"]
    assert tuples(pivoted_df) == [("python", 0, 100), ("sql", 100, 50)]


@pytest.mark.parametrize("open_top, largest", [(False, 2), (True, 3)])
def test_tier_bounds_are_inclusive(spark, open_top, largest):
    jobs = [
        {"company": str(size)}
        for size in (1, 3, 4, 50, 51, 1000, 1001)
        for _ in range(size)
    ] + [{}]
    tiers = companies.company_tiers(
        companies.company_sizes(create_df(spark, schemas.FACT_JOBS, jobs)), open_top
    )
    assert tuples(tiers, "company_count") == [(1,), (1,), (1,), (1,), (largest,)]


def test_salary_equal_to_threshold_is_not_an_outlier(spark):
    def create_jobs_df(*salaries):
        return create_df(
            spark,
            schemas.FACT_JOBS,
            [{"job_category": "A", "salary_avg": salary} for salary in salaries],
        )

    outliers_df = pay.salary_outlier_screen(create_jobs_df(24, 25, 100, 400, 401))
    assert sorted(tuples(outliers_df, "salary_avg", "reason")) == [
        (24, "low"),
        (401, "high"),
    ]
    assert tuples(pay.salary_box_by_category(create_jobs_df(9, 40, 50, 60, 90))) == [
        ("A", 5, 40, 50, 60, 40, 90, 1)
    ]


def test_learning_path_matches_brute_force_search(spark, any_data):
    skills_by_job = read_skills_by_job(any_data)
    skill_set_counts = Counter(
        frozenset(skills_by_job[job["job_id"]])
        for job in read_parquet_records(any_data, "fact_jobs")
    )
    known_skills = {
        row["skill_name"] for row in read_parquet_records(any_data, "profile_skills")
    }
    all_skills = {
        row["skill_name"] for row in read_parquet_records(any_data, "dim_skills")
    }

    def count_qualified(skills: set) -> int:
        return sum(
            count
            for required, count in skill_set_counts.items()
            if 5 * len(required & skills) >= 2 * len(required)
        )

    expected = []
    while len(expected) < 10 and all_skills - known_skills:
        best = min(
            all_skills - known_skills,
            key=lambda name: (-count_qualified(known_skills | {name}), name),
        )
        expected.append(
            (
                len(expected) + 1,
                best,
                count_qualified(known_skills | {best}) - count_qualified(known_skills),
                count_qualified(known_skills | {best}),
            )
        )
        known_skills.add(best)
    assert tuples(fit_queries.skill_learning_path(spark, any_data)) == expected


def test_learning_path_stops_when_no_skills_remain(star, profile):
    path = tuples(fit.skill_learning_path(star, profile), "skill_name", "jobs_gained")
    assert path == [
        ("reporting", 1),
        ("aws", 0),
        ("kafka", 0),
        ("scala", 0),
        ("tableau", 0),
    ]


def test_sampling_all_jobs_gives_exact_rates(spark, awkward):
    assert_matches_sql(
        fit_queries.sampled_qualification_rate(spark, awkward),
        fit_queries.QUALIFICATION_RATE_SQL,
        awkward,
    )


def test_sampled_rates_approximate_exact_rates(spark, medium):
    exact = {
        row.job_category: row
        for row in fit_queries.qualification_rate(spark, medium).collect()
    }
    sampled = fit_queries.sampled_qualification_rate(spark, medium).collect()
    total_jobs = sum(row.total for row in exact.values())
    assert sum(row.total for row in sampled) == 500
    for row in sampled:
        assert (
            abs(row.fit_pct - exact[row.job_category].fit_pct) <= 200 / row.total**0.5
        )
        assert abs(row.total / 500 - exact[row.job_category].total / total_jobs) <= 0.1


def test_multi_pass_cohort_reports_match_reference_sql(
    spark, awkward, as_on_a_cluster, monkeypatch
):
    monkeypatch.setattr(cohort, "CANDIDATES_PER_TILE", 2)
    data = TableFolder(spark, awkward)
    inputs = data.star(), data.read("candidate_skills")
    rates = cohort.cohort_qualification_rate(*inputs, candidates_per_pass=5)
    assert_matches_sql(rates, fit_queries.COHORT_QUALIFICATION_RATE_SQL, awkward)
    assert_matches_sql(
        cohort.cohort_best_jobs(*inputs, candidates_per_pass=5),
        fit_queries.COHORT_BEST_JOBS_SQL,
        awkward,
    )


def test_centrality_matches_pagerank_of_cooccurrence_graph(spark, any_data):
    weights = Counter(
        pair
        for skills in read_skills_by_job(any_data).values()
        for pair in combinations(sorted(skills), 2)
    )
    assert_same_rows(
        network_queries.skill_centrality(spark, any_data), reference_pagerank(weights)
    )


def test_frequent_itemsets_match_brute_force_despite_duplicate_pairs(spark, awkward):
    jobs = [sorted(skills) for skills in read_skills_by_job(awkward).values()]
    counts = Counter(
        subset
        for job in jobs
        for size in range(2, len(job) + 1)
        for subset in combinations(job, size)
    )
    expected = [
        ("|".join(subset), len(subset), count, count / len(jobs))
        for subset, count in counts.items()
        if count >= 3
    ]
    assert len(expected) > 100 and max(size for _, size, _, _ in expected) > 4
    skills, pairs = TableFolder(spark, awkward).skill_tables()
    assert_same_rows(
        network.frequent_skill_sets(skills, pairs.union(pairs), min_jobs=3), expected
    )


def test_pair_counts_are_summed_across_blocks(spark, medium, configure, monkeypatch):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "130"})
    monkeypatch.setattr(baskets, "JOBS_PER_BLOCK", 500)
    monkeypatch.setattr(baskets, "MAX_BLOCK_BITS", 10_000)
    assert_matches_sql(
        network_queries.skill_pair_lift(spark, medium),
        network_queries.SKILL_PAIR_LIFT_SQL,
        medium,
    )

"""Test queries against hand-computed results on small tables, including ties at top-N cutoffs and in rounding."""

from datetime import date
from math import sqrt

import pytest

from hirelens import schemas
from hirelens.operators.history import listing_history
from hirelens.queries.catalog import QUERIES
from tests import datasets
from tests.support import assert_same_rows, build_numbered_records, tuples

NAN = float("nan")
LABELS = {
    "job_category": "Analyst",
    "city": "Cork",
    "work_model": "Remote",
    "seniority": "Junior",
}


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a named query over the given tables."""
    return lambda name, **tables: QUERIES[name](spark, datasets.write(tmp_path, tables))


def star(*jobs: dict, unused: str = "") -> dict[str, list[dict]]:
    """Build star schema tables with job IDs starting at 1. Each character in a job's ``skills`` is a skill name."""
    skill_names = sorted(
        {*unused, *(name for job in jobs for name in job.get("skills", ""))}
    )
    return {
        "fact_jobs": [
            {"job_id": job_id, **LABELS, **job} for job_id, job in enumerate(jobs, 1)
        ],
        # IDs sort in the opposite order to names, so tests catch ties broken by ID instead of name.
        "dim_skills": [
            {"skill_id": -ord(name), "skill_name": name, "skill_category": "Tools"}
            for name in skill_names
        ],
        "job_skills": [
            {"job_id": job_id, "skill_id": -ord(name)}
            for job_id, job in enumerate(jobs, 1)
            for name in job.get("skills", "")
        ],
    }


def add_row_numbers(*rows: dict, key: str = "src_ord") -> list[dict]:
    return [{key: row_number, **row} for row_number, row in enumerate(rows, 1)]


def test_market_overview(run):
    jobs = [
        {"salary_avg": salary, "company": name}
        for salary, name in ((10, "A"), (20, "a"), (25, None))
    ]
    jobs += [
        {"job_category": "Other", "company": "A", "salary_avg": salary}
        for salary in (105, None, None)
    ]
    assert_same_rows(
        run("market_overview", **star(*jobs)), [(6, 2, 40.0, 22.5, 400 / 6, "Analyst")]
    )


def test_market_cube(run):
    jobs = [
        {"company": "A", "salary_avg": 10},
        {"company": "B", "salary_avg": 15},
        {"company": None},
    ]
    cube_df = run(
        "market_slices",
        **star(*jobs, {"company": "A", "city": "Sligo", "salary_avg": 50}),
    )
    assert cube_df.count() == 8 * 3
    assert_same_rows(
        cube_df.filter(
            "job_category IS NULL AND work_model = 'Remote' AND seniority IS NULL"
        ).drop("job_category", "work_model", "seniority"),
        [
            ("Cork", 3, 2, 2, 12.5, 12.5),
            ("Sligo", 1, 1, 1, 50.0, 50.0),
            (None, 4, 2, 3, 25.0, 15.0),
        ],
    )


def test_monthly_skill_trend(run):
    days = [
        date(2024, 12, 31),
        date(2025, 1, 1),
        date(2025, 1, 31),
        date(2025, 3, 9),
        None,
    ]
    jobs = [
        {"date_posted": day, "skills": skills}
        for day, skills in zip(days, ("b", "ab", "", "a", "a"))
    ]
    december = date(2024, 12, 1)
    january = date(2025, 1, 1)
    march = date(2025, 3, 1)
    assert_same_rows(
        run("monthly_skill_trend", **star(*jobs)),
        [
            ("b", december, 1, 100.0, None, 1),
            ("a", december, 0, 0.0, None, 2),
            ("a", january, 1, 50.0, 0.0, 1),
            ("b", january, 1, 50.0, 100.0, 2),
            ("a", march, 1, 100.0, None, 1),
            ("b", march, 0, 0.0, None, 2),
        ],
    )


def test_rising_skills(run):
    # With two months, the statistic reduces to a two-proportion z-test: (1 - 0) / sqrt(0.5 * 0.5 * 2 / 10) for 'r'.
    january_jobs = [{"date_posted": date(2025, 1, 5), "skills": "fe"}] * 10
    february_jobs = [
        {"date_posted": date(2025, 2, 5), "skills": "re" + "o" * (i == 0)}
        for i in range(10)
    ]
    assert_same_rows(
        run("rising_skills", **star(*january_jobs, *february_jobs)),
        [
            ("r", 10, 1200.0, sqrt(20), "rising"),
            ("f", 10, -1200.0, -sqrt(20), "fading"),
            ("o", 1, 120.0, 0.1 / sqrt(0.05 * 0.95 * 2 / 10), "steady"),
            ("e", 20, 0.0, None, "steady"),
        ],
    )


def test_skill_salary_premium(run):
    analysts = [{"salary_avg": 60, "skills": "ab"}] * 9 + [
        {"salary_avg": 0, "skills": "a"},
        {"skills": "b"},
    ]
    others = [{"job_category": "Other", "salary_avg": 7, "skills": "a"}] * 10
    assert_same_rows(
        run("skill_salary_premium", **star(*analysts, {"salary_avg": 36}, *others)),
        [
            ("Analyst", "a", 10, 54.0, 1, 36.0, 1.5),
            ("Other", "a", 10, 7.0, 0, None, None),
        ],
    )


def test_posted_vs_survey_pay(run):
    postings = add_row_numbers(
        {
            "title": "Data Analyst",
            "min_salary": 10.0,
            "max_salary": 20.0,
            "pay_period": "HOURLY",
        },
        {"title": "Data Analyst", "job_id": "7"},
        {"title": "Data Engineer", "max_salary": 5.0},
        {"title": "Chef", "max_salary": 9.0},
    )
    salary_row = {
        "job_id": "7",
        "min_salary": 1000.0,
        "pay_period": "MONTHLY",
        "compensation_type": "BASE_SALARY",
    }
    survey_rows = [
        {"job_title": "data analyst", "salary_in_usd": 43_200},
        {"job_title": "Chef", "salary_in_usd": 1},
    ]
    tables = {
        "postings": postings,
        "posting_salaries": [{"salary_ord": 1, **salary_row}],
        "salary_survey": survey_rows,
    }
    assert_same_rows(
        run("posted_vs_survey_pay", **tables),
        [
            ("Data Analyst", 2, (31_200 + 12_000) / 2, 1, 43_200.0, 0.5),
            ("Data Engineer", 1, 5.0, 0, None, None),
            ("Other", 0, None, 1, 1.0, None),
        ],
    )


def test_salary_distribution_by_seniority(run):
    jobs = [{"salary_avg": salary} for salary in (-1, 20_000, 29_999, 30_000, 45_000)]
    bins = {-10_000: 1, 20_000: 2, 30_000: 1, 40_000: 1}
    box_stats = (5, 20_000.0, 29_999.0, 30_000.0, 20_000.0, 45_000.0, 1)
    assert_same_rows(
        run(
            "salary_distribution_by_seniority",
            **star(*jobs, {"seniority": "Not Specified", "salary_avg": 1}),
        ),
        [
            ("Junior", start, count, count / 5, *box_stats)
            for start, count in bins.items()
        ],
    )


def test_company_skill_profile(run):
    jobs = [
        {"company": "A", "skills": skills} for skills in ("abcdefZ", "f", "", "")
    ] + [{"skills": "a"}]
    assert_same_rows(
        run("company_skill_profile", **star(*jobs, {"company": "B"})),
        [("A", 1, "f", 2, 4, 0.5)]
        + [("A", rank, name, 1, 4, 0.25) for rank, name in enumerate("Zabc", 2)],
    )


def test_top_paying_skills(run):
    tied_skills = "abcdefghijklmnopqrstu"
    jobs = [{"salary_avg": 10, "skills": tied_skills + "z"}] * 10 + [
        {"salary_avg": 21, "skills": "z"}
    ]
    jobs += [{"salary_avg": 99, "skills": "y"}] * 9 + [{"skills": "y"}]
    expected = [(1, "z", 11.0, 11)] + [
        (rank, name, 10.0, 10) for rank, name in enumerate(tied_skills[:19], 2)
    ]
    assert tuples(run("top_paying_skills", **star(*jobs))) == expected


def test_skill_pair_lift(run):
    tables = star(
        *[{"skills": skills} for skills in ("ab", "ab", "a", "a", "c", "")], unused="d"
    )
    tables["job_skills"].append({"job_id": 6, "skill_id": 404})
    assert_same_rows(
        run("skill_pair_lift", **tables), [("a", "b", 2, 0.5, 1.0, 0.5, 1.25)]
    )


def test_compute_field_coverage(run):
    # 1/8 and 3/8 are exactly 12.5% and 37.5%, which exercises half-even rounding.
    listings = [
        {"job_title": "a", "description": ""},
        {"job_title": " a ", "salary_min": "1", "description": "x"},
    ]
    listings += [
        {"job_title": "b", "salary_max": "2", "description": "nan"},
        {"job_title": "c"},
        *[{}] * 4,
    ]
    assert_same_rows(
        run("field_coverage", jobs_raw=add_row_numbers(*listings)),
        [("raw", 8, 1, 12.0, 3, 38.0, 0), ("cleaned", 4, 1, 25.0, 1, 25.0, 4)],
    )


def test_top_uncategorized_titles(run):
    listings = [
        {"job_title": title, "company": name}
        for title, name in (("Zoo\xa0 Vet ", "A"), ("zoo vet", "a"))
    ]
    titles = [
        "ZOO VET",
        "Data Analyst",
        " NaN",
        " ",
        None,
        *(f"role {n:03}" for n in range(120, 0, -1)),
    ]
    result_df = run(
        "uncategorized_titles",
        jobs_raw=add_row_numbers(
            *listings, *({"job_title": title} for title in titles)
        ),
    )
    assert tuples(result_df) == [(1, "zoo vet", 3, 2)] + [
        (n + 1, f"role {n:03}", 1, 0) for n in range(1, 100)
    ]


def test_cohort_qualification_rate(run):
    # 1/16 and 3/16 are exactly 6.25% and 18.75%, which exercises half-even rounding.
    jobs = [{"skills": ""}] + [{"skills": "abcde"}] * 2 + [{"skills": "acd"}] * 13
    cohort = [{"candidate_id": 1, "skill_name": name} for name in "aab"] + [
        {"candidate_id": 2, "skill_name": "A"}
    ]
    assert_same_rows(
        run("cohort_qualification_rate", **star(*jobs), candidate_skills=cohort),
        [(1, "Analyst", 16, 3, 18.8), (2, "Analyst", 16, 1, 6.2)],
    )


def test_cohort_best_jobs(run):
    jobs = [{"skills": skills} for skills in ("", "abcde", *"a" * 10, "ab")]
    cohort = [
        {"candidate_id": candidate_id, "skill_name": name}
        for candidate_id, name in zip((0, 0, 1, 1, 2), "abcde")
    ]
    best_jobs_df = run("cohort_best_jobs", **star(*jobs), candidate_skills=cohort).drop(
        "job_title", "company"
    )
    assert_same_rows(
        best_jobs_df,
        [
            (0, 1, 13, 2, 2, 1.0),
            *[(0, rank, rank + 1, 1, 1, 1.0) for rank in range(2, 11)],
            (1, 1, 2, 5, 2, 0.4),
        ],
    )


def test_career_transitions(run):
    # The share of jobs requiring 'g' rises by 1 - 2/3 and that of five other skills by 1/3 - 0. These tie in exact
    # arithmetic but not in floating point. The share for 'z' does not rise.
    analysts = [{"skills": "gz", "salary_avg": 0}, {"skills": "gz"}, {"skills": "z"}]
    engineers = [
        {"job_category": "Engineer", "skills": skills, "salary_avg": 30}
        for skills in ("gzbcdef", "gz", "gz")
    ]
    assert_same_rows(
        run(
            "career_moves",
            **star(*analysts, *engineers, {"job_category": "Other", "skills": "b"}),
        ),
        [
            ("Analyst", "Engineer", 0.0, 30.0, 30.0, None, [*"bcdef"]),
            ("Engineer", "Analyst", 30.0, 0.0, -30.0, -100.0, []),
        ],
    )


def test_resolve_companies(run):
    names = [
        "ÄRLA  Ltd",
        "Ärla Ltd",
        "Ärla Ltd",
        "\u3000ÄRLA\tLtd",
        "Arla Ltd",
        " N/A ",
        "",
        None,
        "NAN",
    ]
    assert_same_rows(
        run(
            "resolve_companies",
            postings=build_numbered_records("src_ord", "company_name", [*names, "nan"]),
        ),
        [
            (name, "ärla ltd", "ÄRLA Ltd", names.count(name), 4, 3)
            for name in set(names[:4])
        ]
        + [
            ("Arla Ltd", "arla ltd", "Arla Ltd", 1, 1, 1),
            ("NAN", "nan", "NAN", 1, 1, 1),
        ],
    )


def test_trace_posting_outcomes(run):
    postings = add_row_numbers(
        {"title": "Chef", "min_salary": 1.0},
        {"title": "Data Analyst", "job_id": "7"},
        {"title": "Data Engineer", "min_salary": 1.0},
        {"title": " Data Analyst", "company_name": "nan", "max_salary": NAN},
        {"title": "Data Engineer", "min_salary": 2.0},
    )
    salary_rows = [
        {"job_id": "7", "compensation_type": "BASE_SALARY", "min_salary": salary}
        for salary in (None, 5.0)
    ]
    assert_same_rows(
        run(
            "trace_postings",
            postings=postings,
            posting_salaries=add_row_numbers(*salary_rows, key="salary_ord"),
        ),
        [
            (1, "filtered", 0, None, None, False),
            (2, "stored", 2, 1, 2, True),
            (3, "stored", 1, 2, 3, False),
            (4, "repeat", 1, 1, 2, False),
            (5, "repeat", 1, 2, 3, False),
        ],
    )


def test_audit_pay_conversion(run):
    postings = [
        {"min_salary": 1.0, "pay_period": "Biweekly"},
        {"job_id": "7", "min_salary": 1.0, "max_salary": NAN, "pay_period": "MONTHLY"},
        {"job_id": "7", "max_salary": 3.0, "pay_period": "MONTHLY"},
        {"med_salary": 4.0, "pay_period": "DAILY"},
        {"med_salary": NAN},
    ]
    salary_row = {
        "job_id": "7",
        "max_salary": 2.0,
        "pay_period": "YEARLY",
        "currency": "usd",
    }
    audit_df = run(
        "pay_conversion_audit",
        postings=add_row_numbers(
            *({"title": "Data Analyst", **row} for row in postings)
        ),
        posting_salaries=[
            {"salary_ord": 9, "compensation_type": "BASE_SALARY", **salary_row}
        ],
    )
    assert_same_rows(
        audit_df,
        [
            (1, None, "period_misread", "Biweekly", None, 52.0, None),
            (2, 9, "period_conflict", "MONTHLY", "usd", 12.0, 24.0),
            (2, 9, "foreign_currency", "MONTHLY", "usd", 12.0, 24.0),
            (4, None, "median_only", "DAILY", None, None, None),
        ],
    )


def test_listing_history(run):
    jan_1, jan_2 = date(2025, 1, 1), date(2025, 1, 2)
    listings = add_row_numbers(
        {"url": "u", "job_title": "A", "salary_min": "10", "date_posted": jan_2},
        {"url": "v", "job_title": "A"},
        {
            "url": "u",
            "job_title": " A",
            "company": "nan",
            "salary_min": "1e1",
            "date_posted": jan_1,
        },
        {"url": "u", "job_title": "a"},
        {"url": "", "job_title": "A"},
        {"url": "u", "job_title": "A", "salary_min": "10"},
    )
    changed_fields = ["job_title", "salary_min"]
    assert_same_rows(
        run("listing_history", jobs_raw=listings).drop(
            "company", "location", "salary_text", "salary_max"
        ),
        [
            ("u", 1, "A", 10.0, 1, 4, 2, jan_1, []),
            ("u", 2, "a", None, 4, 6, 1, None, changed_fields),
            ("u", 3, "A", 10.0, 6, None, 1, None, changed_fields),
            ("v", 1, "A", None, 2, None, 1, None, []),
        ],
    )


def test_listing_versions_are_consecutive_across_partitions(spark, as_on_a_cluster):
    raw_df = spark.range(7000).selectExpr(
        "id AS src_ord", "'u' AS url", "string(id div 7 % 2) AS job_title"
    )
    history_df = listing_history(
        schemas.conform_to_schema(
            raw_df, schemas.JOBS_RAW, optional=schemas.JOBS_RAW.names
        )
    )
    assert_same_rows(
        history_df.select("version", "from_ord", "to_ord", "times_seen"),
        [(n + 1, 7 * n, 7 * n + 7 if n < 999 else None, 7) for n in range(1000)],
    )


def test_hot_and_unskewed_listings_handle_duplicate_and_blank_rows_consistently(
    spark, as_on_a_cluster
):
    day = date(2025, 1, 1)
    copies_by_url = {"hot": 200, "twice": 2, "once": 1, "": 2, None: 200}
    records = [
        (None, None, None),
        (1, "nan", None),
        (2, "", None),
        (3, " ", day),
        (4, None, None),
    ]
    raw_df = spark.createDataFrame(
        [
            (url, *record)
            for url, copies in copies_by_url.items()
            for record in records * copies
        ],
        "url string, src_ord long, job_title string, date_posted date",
    )
    history_df = listing_history(
        schemas.conform_to_schema(
            raw_df, schemas.JOBS_RAW, optional=schemas.JOBS_RAW.names
        )
    )
    changed_fields = ["job_title"]
    versions = [
        (2, 1, None, 1, 2, None, []),
        (2, 2, "", 2, 4, day, changed_fields),
        (1, 3, None, 4, None, None, changed_fields),
    ]
    assert_same_rows(
        history_df[
            "url",
            "times_seen",
            "version",
            "job_title",
            "from_ord",
            "to_ord",
            "first_posted",
            "changed_fields",
        ],
        [
            (url, times_seen * copies, *rest)
            for url, copies in copies_by_url.items()
            if url
            for times_seen, *rest in versions
        ],
    )

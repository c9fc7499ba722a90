"""Tests for feed adapters and listing cleaning, using hand-computed expected values."""

from collections import Counter
from datetime import date

import pytest

from hirelens import schemas
from hirelens.operators import cleaning, feeds, graphs
from hirelens.operators.reposts import cluster_reposts
from hirelens.queries import cleaning as queries
from hirelens.sources.folders import TableFolder
from hirelens.sources.synthetic import generate_postings
from tests import datasets
from tests.brute_force import reference_connected_components
from tests.support import (
    assert_same_rows,
    create_df,
    build_numbered_records,
    read_parquet_records,
    tuples,
)


def create_listings_df(spark, column, values):
    return create_df(
        spark, schemas.JOBS_RAW, build_numbered_records("src_ord", column, values)
    )


def test_category_and_seniority_follow_rule_precedence(spark):
    cases = [
        ("Junior Data Analyst", "Data Analyst", "Junior"),
        ("SR. DATA ENGINEER", "Data Engineer", "Senior"),
        ("Business Data Analyst", "Data Analyst", "Not Specified"),
        ("Data Engineer or Reporting Analyst", "Data Analyst", "Not Specified"),
        ("HTML Engineer", "Data Scientist", "Not Specified"),
        ("Staff MLOps Engineer", "ML Engineer", "Senior"),
        ("Midwest BI Developer", "BI Analyst", "Mid-Level"),
        ("Senior Data Entry Clerk", "Other", "Junior"),
        ("Data-Analyst", "Other", "Not Specified"),
        (None, "Other", "Not Specified"),
    ]
    enriched_df = cleaning.enrich_listings(
        create_listings_df(spark, "job_title", [case[0] for case in cases])
    )
    assert tuples(enriched_df, "job_title", "job_category", "seniority") == cases


def test_custom_category_rules_match_literally(spark):
    rules = {"Systems": ("c++ dev", "(ré)al.time"), "Nothing": ()}
    titles_df = create_listings_df(
        spark, "job_title", ["C++ Developer", "(RÉ)al.time lead", "réal-time lead"]
    )
    assert tuples(cleaning.categorize_title(titles_df, rules), "job_category") == [
        ("Systems",),
        ("Systems",),
        ("Other",),
    ]


def test_existing_seniority_is_preserved(spark):
    listings_df = create_df(
        spark,
        schemas.JOBS_RAW,
        [{"job_title": "Lead", "seniority": level} for level in ("Associate", " ", "")],
    )
    assert tuples(cleaning.infer_seniority(listings_df), "seniority") == [
        ("Associate",),
        (" ",),
        ("Senior",),
    ]
    assert (
        tuples(cleaning.infer_seniority(listings_df.drop("seniority")), "seniority")
        == [("Senior",)] * 3
    )


def test_city_and_work_model_follow_list_precedence(spark):
    cases = [
        ("Dublin - Remote", "Dublin", "Remote"),
        ("Hybrid - Cork", "Cork", "Hybrid"),
        ("Cork or Dublin", "Dublin", "On-site"),
        ("Hybrid or remote", "Remote", "Remote"),
        ("Enniscorthy", "Ennis", "On-site"),
        ("", "Other", "On-site"),
        (None, "Unknown", "On-site"),
    ]
    parsed_df = cleaning.parse_locations(
        create_listings_df(spark, "location", [case[0] for case in cases])
    )
    assert tuples(parsed_df, "location", "city", "work_model") == cases


def test_parses_salary_text_into_annual_range(spark):
    cases = [
        ("€35,000 - €45,000 a year", 35000, 45000, False),
        ("€20.50 an hour", 42640, 42640, False),
        ("EUR 400 on Saturdays", 104000, 104000, False),
        ("€3,000 a month", 36000, 36000, False),
        ("€45k", 45, 45, False),
        ("€600 a week, 40 hours", 1248000, 83200, False),
        ("1e,ur2", 12, 12, False),
        ("Competitive", None, None, False),
        ("€50,000 - €60,000 p.a.", None, None, True),
        ("1.2.3", None, None, True),
        (None, None, None, False),
    ]
    parsed_df = feeds.parse_salary_text(
        create_listings_df(spark, "salary_text", [case[0] for case in cases])
    )
    assert (
        tuples(
            parsed_df, "salary_text", "salary_min", "salary_max", "salary_parse_error"
        )
        == cases
    )


def test_missing_salary_fields_are_filled_independently(spark):
    posting = {
        "src_ord": 1,
        "job_id": "9",
        "title": "ETL",
        "min_salary": float("nan"),
        "max_salary": 90.0,
        "listed_time": -1.0,
    }
    salary = {
        "job_id": "9",
        "min_salary": 50.0,
        "max_salary": 70.0,
        "pay_period": "HOURLY",
    }
    comp_types = build_numbered_records(
        "salary_ord", "compensation_type", ["BONUS", "BASE_SALARY"]
    )
    postings_df = create_df(spark, schemas.POSTINGS, [posting])
    adapted_df = feeds.adapt_postings(
        postings_df,
        create_df(
            spark,
            schemas.POSTING_SALARIES,
            [salary | comp_type for comp_type in comp_types],
        ),
    )
    columns = ("salary_ord", "salary_max", "salary_text", "date_posted")
    assert tuples(adapted_df, *columns) == [
        (2, 187200, "$104,000 - $187,200/year", date(1969, 12, 31))
    ]
    assert tuples(feeds.adapt_postings(postings_df), *columns) == [
        (None, 90, None, date(1969, 12, 31))
    ]


@pytest.mark.parametrize("length, kept", [(2000, 2000), (None, 2500)])
def test_descriptions_are_truncated_by_code_point_when_length_is_set(
    spark, length, kept
):
    postings_df = create_df(
        spark,
        schemas.POSTINGS,
        [{"src_ord": 1, "title": "data", "description": "🧭" * 2500}],
    )
    assert tuples(
        feeds.adapt_postings(postings_df, description_length=length), "description"
    ) == [("🧭" * kept,)]


def test_strips_all_unicode_whitespace(spark):
    whitespace = "".join(filter(str.isspace, map(chr, range(0x10000))))
    titles = [
        f"{whitespace}a{whitespace}b{whitespace}",
        "\N{ZERO WIDTH SPACE}a",
        " nan\n",
        "NaN",
        whitespace,
    ]
    assert tuples(
        cleaning.clean_text_fields(create_listings_df(spark, "job_title", titles)),
        "job_title",
    ) == [
        (f"a{whitespace}b",),
        ("\N{ZERO WIDTH SPACE}a",),
        (None,),
        ("NaN",),
        ("",),
    ]


def test_deduplication_keeps_first_listing(spark):
    jobs_df = cleaning.clean_postings(
        create_listings_df(
            spark, "job_title", ["Analyst\t", "Analyst", None, "analyst", "nan"]
        )
    )
    assert_same_rows(
        jobs_df.select("job_id", "job_title"),
        [(1, "Analyst"), (2, None), (3, "analyst")],
    )


def test_cleaning_is_independent_of_partitioning_and_idempotent(
    spark, awkward, as_on_a_cluster
):
    raw_df = TableFolder(spark, awkward).read("jobs_raw")
    jobs_df = cleaning.clean_postings(raw_df)
    assert_same_rows(cleaning.clean_postings(raw_df.repartition(7, "url")), jobs_df)
    assert_same_rows(
        cleaning.clean_postings(jobs_df.withColumnRenamed("job_id", "src_ord")), jobs_df
    )


def expected_clusters(data_dir: str) -> list[tuple]:
    first_ord_by_key, edges = {}, []
    for row in read_parquet_records(data_dir, "jobs_raw"):
        key = tuple(
            None if row[c] is None or row[c].strip() == "nan" else row[c].strip()
            for c in schemas.LISTING_KEY
        )
        edges += [
            (row["src_ord"], first_ord_by_key.setdefault(match_key, row["src_ord"]))
            for match_key in filter(None, (key, row["url"]))
        ]
    clusters = reference_connected_components(edges)
    cluster_sizes = Counter(clusters.values())
    return [
        (src_ord, cluster_id, cluster_sizes[cluster_id])
        for src_ord, cluster_id in clusters.items()
    ]


def test_repost_clusters_match_reference_connected_components(spark, any_data):
    assert_same_rows(
        queries.repost_clusters(spark, any_data), expected_clusters(any_data)
    )


def test_repost_clusters_with_hot_keys_and_large_graph(spark, awkward, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    clusters_df = cluster_reposts(
        TableFolder(spark, awkward).read("jobs_raw"), rows_per_lane=2, edges_per_slice=5
    )
    assert_same_rows(clusters_df, expected_clusters(awkward))


def test_repost_chain_and_hub_require_many_contraction_steps(
    spark, tmp_path, as_on_a_cluster, monkeypatch
):
    chain = [
        {"job_title": f"title {n // 2}", "url": f"url {(n + 1) // 2}"}
        for n in range(6000)
    ]
    hub = [
        {"job_title": f"spoke {n % 900}", "url": "hub" if n < 900 else f"own {n}"}
        for n in range(1800)
    ]
    listings = [{"src_ord": src_ord, **row} for src_ord, row in enumerate(chain + hub)]
    data_dir = datasets.write(tmp_path, {"jobs_raw": listings})
    materialize_calls = []
    original_materialize = graphs.materialize
    monkeypatch.setattr(
        graphs,
        "materialize",
        lambda df, purpose: materialize_calls.append(purpose)
        or original_materialize(df, purpose),
    )
    clusters_df = cluster_reposts(
        TableFolder(spark, data_dir).read("jobs_raw"), edges_per_slice=1
    )
    assert_same_rows(clusters_df, expected_clusters(data_dir))
    assert materialize_calls.count("moves") >= 8


def test_generated_listings_match_weights_and_are_deterministic_per_seed(
    spark, configure
):
    generated_df = generate_postings(spark, 4000, seed=1)
    jobs_pdf = cleaning.enrich_listings(generated_df).toPandas()
    category_shares = jobs_pdf.job_category.value_counts(normalize=True).to_dict()
    weights = {
        "Data Analyst": 0.4,
        "Data Scientist": 0.2,
        "Data Engineer": 0.15,
        "BI Analyst": 0.15,
        "Business Analyst": 0.1,
    }
    assert category_shares == pytest.approx(weights, abs=0.03)
    assert jobs_pdf.salary_avg.notna().mean() == pytest.approx(0.6, abs=0.03)
    assert (jobs_pdf.date_posted.min(), jobs_pdf.date_posted.max()) == (
        date(2026, 3, 1),
        date(2026, 3, 31),
    )
    assert_same_rows(
        feeds.parse_salary_text(generated_df).drop("salary_parse_error"), generated_df
    )

    rows = tuples(generated_df)
    configure({"spark.sql.leafNodeDefaultParallelism": "3"})
    assert (
        tuples(generate_postings(spark, 4000, seed=1))
        == rows
        != tuples(generate_postings(spark, 4000, seed=2))
    )

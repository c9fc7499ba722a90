"""Tests for keyword matching and skill table extraction."""

import random
import re

import pytest
from pyspark.sql import functions as F

from hirelens import schemas
from hirelens.operators import tagging
from hirelens.operators.matching import KeywordMatcher
from hirelens.sources.dictionary import build_skill_dictionary
from tests.support import assert_same_rows, create_df, build_numbered_records, tuples


def create_postings_df(spark, descriptions):
    return create_df(
        spark,
        schemas.POSTINGS,
        build_numbered_records("src_ord", "description", descriptions),
    )


@pytest.mark.parametrize("whole_word", [False, True])
def test_default_and_whole_word_matching_with_default_dictionary(spark, whole_word):
    cases = [
        ("SQL and Python, more SQL", ["python", "sql"], ["python", "sql"]),
        ("PostgreSQL", ["postgresql", "postgres"], ["postgresql"]),
        ("GitHub Actions", ["github", "github actions"], ["github", "github actions"]),
        (
            "excellent, scalable, significant trust",
            ["scala", "rust", "nifi", "excel"],
            [],
        ),
        ("C++ and more", [], ["c++"]),
        ("C++17", ["c++"], []),
        ("go-to person", ["go"], ["go"]),
        ("égo", [], []),
        ("x" * 60_000 + " dbt", ["dbt"], ["dbt"]),
        (None, [], []),
    ]
    matched_df = tagging.match_skills(
        create_postings_df(spark, [case[0] for case in cases]),
        build_skill_dictionary(spark),
        whole_word=whole_word,
    )
    assert tuples(matched_df, "skill_names") == [
        (case[2 if whole_word else 1],) for case in cases
    ]


@pytest.mark.parametrize("keywords_per_pass", [15, 1000])
def test_matcher_agrees_with_regex_on_random_text(
    spark, as_on_a_cluster, keywords_per_pass
):
    rng = random.Random(5)

    def random_text(max_length: int) -> str:
        return "".join(rng.choices("aaabB+._ É9é🧭İΣデ", k=rng.randint(1, max_length)))

    keywords = list(
        dict.fromkeys([random_text(5) for _ in range(60)] + ["aa", "aaaa", "    "])
    )
    texts = [random_text(40) for _ in range(300)] + ["", "      ", None]

    def find_regex_hits(text: str) -> list[tuple]:
        results = []
        for keyword in keywords if text.strip() else ():
            escaped = re.escape(keyword)
            patterns = (
                escaped if len(keyword) > 3 else rf"\b{escaped}\b",
                rf"(?<!\w){escaped}(?!\w)",
            )
            results.append(
                (
                    keyword,
                    *[bool(re.search(pattern, text.lower())) for pattern in patterns],
                )
            )
        return [hit for hit in results if any(hit[1:])]

    matcher = KeywordMatcher(
        build_skill_dictionary(spark, {"First": keywords, "Again": keywords[::2]}),
        keywords_per_pass,
    )
    actual = (
        matcher.search(
            create_postings_df(spark, texts), "src_ord", hits=F.col("description")
        )
        .orderBy("src_ord")
        .collect()
    )
    assert {hit.skill_category for row in actual for hit in row.hits or ()} == {"First"}
    assert [
        row.hits
        and [(hit.skill_name, hit.by_default, hit.whole_word) for hit in row.hits]
        for row in actual
    ] == [None if text is None else find_regex_hits(text) for text in texts]


def test_skill_ids_are_assigned_by_first_job_then_dictionary_order(spark):
    texts = [
        ("Analyst", "Excel, SQL"),
        (None, "Python, SQL"),
        ("Head of Data", "Quality matters"),
        ("Cook", None),
    ]
    jobs = [
        {"job_id": n, "job_title": title, "description": text}
        for n, (title, text) in enumerate(texts, 1)
    ]
    star = tagging.extract_skill_tables(
        create_df(spark, schemas.CLEANED_JOBS, jobs), build_skill_dictionary(spark)
    )
    assert_same_rows(
        star.skills.drop("skill_category"),
        [(1, "sql"), (2, "excel"), (3, "python"), (4, "data quality")],
    )
    assert_same_rows(star.pairs, [(1, 1), (1, 2), (2, 1), (2, 3), (3, 4)])


@pytest.mark.parametrize("keywords", [{}, {"Tools": ["", "git"]}])
def test_no_matches_returns_empty_tables_with_expected_schemas(spark, keywords):
    jobs = create_df(spark, schemas.CLEANED_JOBS, [{"job_id": 1, "job_title": "Cook"}])
    star = tagging.extract_skill_tables(jobs, build_skill_dictionary(spark, keywords))
    assert (
        star.skills.isEmpty()
        and star.skills.schema.simpleString() == schemas.DIM_SKILLS.simpleString()
    )
    assert (
        star.pairs.isEmpty()
        and star.pairs.schema.simpleString() == schemas.JOB_SKILLS.simpleString()
    )


def test_truncation_can_remove_and_introduce_matches(spark):
    dictionary = build_skill_dictionary(spark, {"Tools": ["git", "github", "dbt"]})
    audit_df = tagging.truncation_skill_loss(
        create_postings_df(spark, ["🧭 GitHub", "git", None]), dictionary, length=5
    )
    assert_same_rows(
        audit_df,
        [("git", 1, 2, 0, 0.0), ("github", 1, 0, 1, 1.0), ("dbt", 0, 0, 0, None)],
    )

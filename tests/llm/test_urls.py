"""Tests for host rules against hand-written cases, and for rule mining against brute-force itemset counts."""

import random
import re
from collections import Counter
from itertools import combinations

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from hirelens.llm import queries
from hirelens.llm.urls import (
    MINED_RULES_SCHEMA,
    RuleMiningConfig,
    classify_urls,
    mine_rules,
    tokenize_url,
)
from hirelens.runtime import create_local_df
from tests.llm.corpora import VOCABULARY
from tests.support import (
    assert_same_rows,
    get_physical_plan,
    read_parquet_records,
    tuples,
)

HOST_RULES_SCHEMA = "host string, path string, verdict string"
# All URLs here are made up.
URL_CASES = [
    ("http://a.net/x", "a.net", "/x", "net/", "block"),
    (
        "HTTPS://WWW.Example.NET/en/1?a=/b#c",
        "www.example.net",
        "/en/1",
        "example.net/en/",
        "allow",
    ),
    ("http://example.net/EN/", "example.net", "/EN/", "net/", "block"),
    ("http://badexample.net/en/", "badexample.net", "/en/", "net/", "block"),
    ("http://example.com/de/", "example.com", "/de/", "example.com/de/", "block"),
    ("http://example.com/de", "example.com", "/de", None, "allow"),
    ("x://org/fr/a://b", "org", "/fr/a://b", "org/fr/", "allow"),
    ("http://a.net?q=/", "a.net", "", None, "allow"),
    ("http://É.NET:80/\n", "É.net:80", "/\n", None, "allow"),
    ("http://a.net/" + "x/" * 50_000, "a.net", "/" + "x/" * 50_000, "net/", "block"),
    ("a.net/x", "", "", None, "allow"),
    ("", "", "", None, "allow"),
    (None, "", "", None, "allow"),
]


@pytest.fixture
def host_rules(spark):
    return create_local_df(spark, queries.HOST_RULES, HOST_RULES_SCHEMA)


def generate_labelled_urls(rng: random.Random, count: int) -> list[tuple[str, bool]]:
    """Generate URLs labelled bad if the host is "casino", or if the host is "free" and the path contains "pills"."""
    rows = []
    for i in range(count):
        host = rng.choice(("casino", "free", "news", "shop", "wiki"))
        path = "/".join(rng.sample(("pills", "a", "b", "c"), 2))
        rows.append(
            (
                f"https://{host}.test/{path}/{i}",
                host == "casino" or host == "free" and "pills" in path,
            )
        )
    return rows


@pytest.mark.parametrize("cases", [URL_CASES * 2, []], ids=["repeated", "empty"])
def test_longest_matching_rule_takes_precedence(
    spark, host_rules, as_on_a_cluster, cases
):
    schema = "page_id long, url string, host string, page string"
    pages_df = create_local_df(
        spark, [(None, case[0], "x", "y") for case in cases], schema
    )
    mined_rules_df = mine_rules(pages_df.selectExpr("*", "boolean(NULL) AS bad"))
    assert_same_rows(
        classify_urls(pages_df, host_rules, mined_rules_df),
        [(None, *case[1:], None) for case in cases],
    )


def test_block_takes_precedence_on_tie(spark):
    rules_df = create_local_df(
        spark, [("a.test", "/", "allow"), ("A.test", "/", "block")], HOST_RULES_SCHEMA
    )
    pages_df = create_local_df(
        spark, [(1, "http://a.test/")], "page_id long, url string"
    )
    assert tuples(
        classify_urls(
            pages_df, rules_df, create_local_df(spark, [], MINED_RULES_SCHEMA)
        ),
        "verdict",
    ) == [("block",)]


def test_mined_rules_match_brute_force(spark, as_on_a_cluster):
    rng = random.Random(1)
    rows = [
        (url, is_bad != (rng.random() < 0.1))
        for url, is_bad in generate_labelled_urls(rng, 400)
    ]
    # These URLs have too many tokens to enumerate every subset.
    rows += [
        (f"http://long.test/{'/'.join(VOCABULARY[:40])}?{i}", True) for i in range(8)
    ]
    labelled_df = create_local_df(spark, rows, "url string, bad boolean")
    total_counts, bad_counts = Counter(), Counter()
    for tokens, is_bad in tuples(labelled_df.select(tokenize_url("url"), "bad")):
        itemsets = [
            itemset
            for size in (1, 2, 3)
            for itemset in combinations(sorted(tokens), size)
        ]
        total_counts.update(itemsets)
        bad_counts.update(itemsets * is_bad)
    strong_rules = {
        itemset
        for itemset, count in bad_counts.items()
        if count >= 8 and count / total_counts[itemset] >= 0.8
    }
    minimal_rules = [
        rule
        for rule in strong_rules
        if not any(
            strong_rules & set(combinations(rule, size)) for size in range(1, len(rule))
        )
    ]
    assert_same_rows(
        mine_rules(
            labelled_df.union(labelled_df), RuleMiningConfig(min_confidence=0.8)
        ).drop("anchor"),
        [
            (list(rule), bad_counts[rule], bad_counts[rule] / total_counts[rule])
            for rule in minimal_rules
        ],
    )


def test_mined_rules_classify_unseen_urls_unless_host_rule_matches(spark, host_rules):
    rng = random.Random(2)
    labelled_df = create_local_df(
        spark, generate_labelled_urls(rng, 500), "url string, bad boolean"
    )
    mined_rules_df = mine_rules(labelled_df, RuleMiningConfig(min_confidence=0.95))
    assert sorted(tuples(mined_rules_df, "tokens")) == [
        (["host:casino"],),
        (["host:free", "path:pills"],),
    ]
    unseen_urls = [*generate_labelled_urls(rng, 200), ("http://casino.org/fr/", False)]
    pages_df = create_local_df(
        spark, enumerate(url for url, _ in unseen_urls), "page_id long, url string"
    )
    verdicts_df = classify_urls(pages_df, host_rules, mined_rules_df).select(
        "page_id", "verdict"
    )
    assert_same_rows(
        verdicts_df,
        [
            (page_id, "block" if is_bad else "allow")
            for page_id, (_, is_bad) in enumerate(unseen_urls)
        ],
    )


@pytest.mark.parametrize("labelled_by", ["document", "url"])
def test_mines_rules_from_document_or_url_labels(spark, tmp_path, labelled_by):
    urls, is_bad = zip(*generate_labelled_urls(random.Random(3), 600))
    labelled_ids = range(0, len(is_bad), 2)
    labels = [
        {
            "doc_id": doc_id,
            "toxic": int(is_bad[doc_id] and labelled_by == "document"),
            "quality": 1,
        }
        for doc_id in labelled_ids
    ]
    pq.write_table(
        pa.table({"page_id": range(len(is_bad)), "url": urls}),
        tmp_path / "pages.parquet",
    )
    pq.write_table(pa.Table.from_pylist(labels), tmp_path / "labels.parquet")
    url_labels_df = create_local_df(
        spark, [(urls[i], is_bad[i]) for i in labelled_ids], "url string, bad boolean"
    )
    classified_df = queries.url_rules(
        spark, str(tmp_path), url_labels_df if labelled_by == "url" else None
    )
    assert_same_rows(
        classified_df.selectExpr("page_id", "verdict = 'block'"), enumerate(is_bad)
    )


def test_classifies_every_page_without_python_udfs_or_cross_joins(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    classified_df = queries.url_rules(spark, data_dir)
    assert_same_rows(
        classified_df.select("page_id"),
        [(row["page_id"],) for row in read_parquet_records(data_dir, "pages")],
    )
    assert not re.search(
        "Python|Arrow|Cartesian|NestedLoop", get_physical_plan(classified_df)
    )

"""Tests for secret detection against Python regex and entropy references. All keys and passwords are fake."""

import math
import random
import re
import string
from collections import Counter

from pyspark.sql import functions as F

from hirelens.llm import queries
from hirelens.llm.secret_scan import max_window_entropy, with_secrets
from hirelens.llm.spans import SPANS_SCHEMA, format_spans, redact
from hirelens.runtime import create_local_df
from tests.llm.corpora import sha256_hex, documents
from tests.support import (
    assert_same_rows,
    get_physical_plan,
    read_parquet_records,
    tuples,
)

REFERENCE_RULES = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": ("AKIA[A-Z0-9]+", 0, 20),
    "hex": ("[0-9a-f]+", 0, 24),
}
# Synthetic test value, not a real credential.
FAKE_SECRET = "q7Xz2LmP9vKd4RtY8wBn3HsJ"


def plain_spans(text: str) -> str:
    matches = [
        (match.start(), rule_index, f"{kind}:{match.start()}:{match.end()}")
        for rule_index, (kind, (pattern, group, min_length)) in enumerate(
            REFERENCE_RULES.items()
        )
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    ]
    return ",".join(span for *_, span in sorted(matches))


def collect_entropy_matches(spark, texts: list[str]) -> list[list[tuple[str, str]]]:
    rows = (
        with_secrets(documents(spark, texts), patterns=()).orderBy("doc_id").collect()
    )
    return [
        [(span.kind, row.text[span.start : span.end]) for span in row.secrets]
        for row in rows
    ]


def test_pattern_spans_match_python_regex_reference(spark):
    rng = random.Random(1)
    fragments = [
        "Token",
        "secret",
        "API_KEY",
        "to\u212aen",
        ": ",
        "AKIA",
        "ABCD1234",
        "0a1b2c3d4e5f",
        *'=" \n😀x',
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(60))) for _ in range(400)]
    texts += ["secret: token: abcdefgh", "token=abcdef " * 20_000]
    result_df = with_secrets(documents(spark, texts), classes=()).select(
        "doc_id", format_spans("secrets")
    )
    assert_same_rows(result_df, enumerate(map(plain_spans, texts)))


def test_incremental_window_entropy_matches_brute_force(spark):
    rng = random.Random(2)
    runs = [
        "".join(rng.choices("abcdef"[: rng.randrange(1, 7)], k=rng.randrange(8, 90)))
        for _ in range(80)
    ]

    def entropy(window: str) -> float:
        return -sum(
            count / 8 * math.log2(count / 8) for count in Counter(window).values()
        )

    max_entropy_df = create_local_df(spark, zip(runs), "run string").select(
        "run", max_window_entropy(F.col("run"), "abcdef", 8)
    )
    assert_same_rows(
        max_entropy_df,
        [
            (run, max(entropy(run[i : i + 8]) for i in range(len(run) - 7)))
            for run in runs
        ],
    )


def test_detects_random_keys_by_character_class_even_with_padding(spark):
    upper_hex = "9F2C47B1E08D3A65C19E7B40D5A3"
    padded = "A" * 20_000 + FAKE_SECRET
    assert collect_entropy_matches(
        spark, [f"é {FAKE_SECRET}.", f"({upper_hex})", padded, "a1" * 30]
    ) == [
        [("entropy_mixed", FAKE_SECRET)],
        [("entropy_hex", upper_hex)],
        [("entropy_mixed", padded)],
        [],
    ]
    rng = random.Random(3)
    keys = [
        "".join(rng.choices(string.ascii_letters + string.digits, k=32))
        for _ in range(300)
    ]
    assert sum(map(len, collect_entropy_matches(spark, keys))) >= 297


def test_allowlist_suppresses_false_positives(spark):
    benign_texts = [
        "Thequickbrownfoxjumpsoverlazydogs",
        "AbstractSingletonProxyFactoryBean2",
        "docs/2026/quick-views_of-the-big-job",
        "7c9e6679-7425-40de-944b-e07fc1f90ae7",
        f"{FAKE_SECRET}EXAMPLE",
        "3141592653589793238462643383279502",
        "commit 9f2c47b1e08d3a65c19e7b40d5a3f6c8",
        f"data:image/png;base64,{FAKE_SECRET}",
    ]
    assert collect_entropy_matches(spark, benign_texts) == [[]] * len(benign_texts)


def test_redact_merges_overlapping_spans(spark):
    overlapping_spans = [
        ("late", 6, 8),
        ("wide", 1, 4),
        ("inner", 2, 3),
        ("tail", 3, 5),
    ]
    rows = [("a😀cdefgh", overlapping_spans), ("plain", []), (None, [])]
    redacted_df = create_local_df(
        spark, rows, f"text string, spans {SPANS_SCHEMA}"
    ).select(redact("text", "spans"))
    assert tuples(redacted_df) == [("a[wide]f[late]",), ("plain",), (None,)]


def test_report_counts_and_hashes_pattern_spans_without_python_udfs(spark, medium):
    report_df = queries.secret_spans(spark, medium)
    expected = {
        row["doc_id"]: plain_spans(row["text"])
        for row in read_parquet_records(medium, "documents")
    }
    assert_same_rows(
        report_df.drop("spans"),
        [
            (doc_id, *map(spans.count, REFERENCE_RULES), sha256_hex(spans))
            for doc_id, spans in expected.items()
        ],
    )
    assert not re.search("Python|Arrow", get_physical_plan(report_df))


def test_detects_no_secrets_in_edge_case_rows(hard_docs):
    assert_same_rows(with_secrets(hard_docs), [(*row, []) for row in tuples(hard_docs)])

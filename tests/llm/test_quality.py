"""Tests for text quality signals and boilerplate line removal, checked against a pure Python reference."""

import hashlib
import random
import re
from collections import Counter

from hypothesis import given
from hypothesis import strategies as st

from hirelens.llm import queries
from hirelens.llm.quality import (
    BoilerplateThresholds,
    strip_frequent_lines,
    text_signals,
    with_quality_signals,
)
from tests.llm.corpora import documents, generate_text, split_words
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    get_physical_plan,
    read_parquet_records,
    tuples,
)


def reference_quality_signals(text: str | None) -> tuple:
    words = split_words(text)
    lines = (text or "").split("\n")
    trigram_counts = Counter(zip(words, words[1:], words[2:]))
    repeated_positions = {
        i + offset
        for i in range(len(words))
        if trigram_counts[tuple(words[i : i + 3])] > 1
        for offset in range(3)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(char in "#*$%&|<>" for char in text or ""),
        sum(
            bool(split_words(line)) and line in lines[:i]
            for i, line in enumerate(lines)
        ),
        len(repeated_positions),
        len(words) < 50 or 100 * len(repeated_positions) > 50 * len(words),
    )


def collect_cleaned_docs(docs_df, **thresholds) -> list:
    return (
        strip_frequent_lines(docs_df, limits=BoilerplateThresholds(**thresholds))
        .orderBy("doc_id")
        .collect()
    )


@given(
    st.lists(
        st.sampled_from(
            ["a ", "b ", "é#", "\n", "\r\n", "\u00a0", "\x1c", "😀 ", "\x0b"]
        )
    ).map("".join)
)
def test_text_signals_match_reference(text):
    assert text_signals(text) == reference_quality_signals(text)


def test_line_frequency_keeps_valid_documents(spark, medium):
    rows = queries.line_frequency(spark, medium).collect()
    expected = [
        (row["doc_id"], *reference_quality_signals(row["text"]))
        for row in read_parquet_records(medium, "documents")
    ]
    assert_same_rows([row[:7] for row in rows], expected)
    assert not any(row.kept and row.base_failed for row in rows) and any(
        row.removed_lines for row in rows
    )
    assert sum(row.kept for row in rows) > 0.98 * sum(
        not row.base_failed for row in rows
    )


def test_line_frequency_matches_sql(spark, medium):
    assert_matches_sql(
        queries.line_frequency(spark, medium), queries.LINE_FREQUENCY_SQL, medium
    )


def test_line_frequency_returns_md5_of_cleaned_text(spark, tmp_path):
    rng = random.Random(4)
    bodies = [f"{generate_text(rng, 30)}\n\n{generate_text(rng, 30)}" for _ in range(6)]
    texts = [f"Home\n{body}\nPage {i}" for i, body in enumerate(bodies)]
    documents(spark, [*texts, "Home", None], ("one",)).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    digests = [hashlib.md5(body.encode()).hexdigest() for body in [*bodies, ""]]
    result_df = queries.line_frequency(spark, str(tmp_path)).select(
        "doc_id", "clean_md5"
    )
    assert_same_rows(result_df, list(enumerate([*digests, None])))


def test_depleted_flag_does_not_shuffle_text_column(spark, small, as_on_a_cluster):
    flags_df = strip_frequent_lines(queries.read(spark, small, "documents")).select(
        "doc_id", "depleted"
    )
    exchange_inputs = re.findall(r"\) Exchange\nInput.*", get_physical_plan(flags_df))
    assert exchange_inputs and not any(
        "text#" in columns for columns in exchange_inputs
    )


def test_removes_boilerplate_only_from_hosts_where_it_is_frequent(
    spark, as_on_a_cluster
):
    rng = random.Random(1)
    bodies = [f"{generate_text(rng, 30)}\n\n{generate_text(rng, 30)}" for _ in range(9)]
    footers = [
        f"{rng.choice(('Page', 'PAGE', '- page'))} {i} of the café!" for i in range(9)
    ]
    texts = [f"{footer}\n{body}\n{footer}" for body, footer in zip(bodies, footers)]
    # The null host has five documents, one above the threshold; the other host has four.
    rows = collect_cleaned_docs(documents(spark, texts, (None, "other")))
    assert [row.clean_text for row in rows] == [
        (bodies, texts)[i % 2][i] for i in range(9)
    ]
    assert [row.removed_lines for row in rows] == [2, 0] * 4 + [2]
    assert [row.removed_chars for row in rows] == [
        len(text) - len(row.clean_text) for text, row in zip(texts, rows)
    ]
    assert not any(row.depleted for row in rows)


def test_flags_mostly_boilerplate_documents_but_not_exact_duplicates(spark):
    rng = random.Random(2)
    boilerplate = generate_text(rng, 100)
    duplicate_text = generate_text(rng, 100)
    texts = [
        f"{boilerplate}\n{generate_text(rng, length)}"
        for length in (0, 40, 200, 200, 200)
    ] + [duplicate_text] * 20
    assert [
        row.depleted for row in collect_cleaned_docs(documents(spark, texts, ("one",)))
    ] == [True] * 2 + [False] * 23


def test_threshold_scales_with_host_size_up_to_max_docs(spark, as_on_a_cluster):
    rng = random.Random(3)
    texts = [
        f"{generate_text(rng, 20)}\neverywhere"
        + "\nin ten" * (n < 10)
        + "\nin eleven" * (n < 11)
        for n in range(1000)
    ]
    docs_df = documents(spark, texts, ("one",))
    assert collect_cleaned_docs(docs_df)[0].clean_text.split("\n")[1:] == ["in ten"]
    assert collect_cleaned_docs(docs_df, max_docs=9)[0].clean_text.split("\n")[1:] == []


def test_preserves_text_of_edge_case_rows(hard_docs, hard_rows):
    result_df = strip_frequent_lines(with_quality_signals(hard_docs))
    assert_same_rows(
        result_df.drop(
            "signals", "clean_text", "removed_lines", "removed_chars", "depleted"
        ),
        hard_docs,
    )
    assert_same_rows(
        tuples(result_df, "clean_text", "depleted", "signals.*"),
        [
            (text, len(text or "") < 80, *reference_quality_signals(text))
            for _, text, *_ in hard_rows
        ],
    )

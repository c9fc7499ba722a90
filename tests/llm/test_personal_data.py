"""Tests for PII patterns, belief propagation and the tagger. All names, addresses and numbers are synthetic."""

import random
import re
from dataclasses import replace
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hirelens.llm import personal_data, queries, skip_chain
from hirelens.llm.personal_data import (
    PATTERN_KINDS,
    pattern_spans,
    train_tagger,
    with_personal_data,
)
from hirelens.llm.personal_examples import planted_examples
from hirelens.llm.skip_chain import Field, TokenGraph
from hirelens.llm.spans import redact
from tests.llm.corpora import sha256_hex, documents, generate_text
from tests.support import assert_same_rows, read_parquet_records, tuples

FRAGMENTS = [*"a@.-_ +(1é٣", "b.c", "25", "256", "0000", "1.2", "4111 1111 ", "1111"]
WORD_PARTS = [*"aoOZ7_-'’ ,.\n\téßİǅΣ欧٣\u0301\xa0😀", "word", "Orla", " ", ", ", ". "]


def reference_pii_spans(text: str) -> list[tuple]:
    def extract_digits(value: str) -> list[int]:
        return [int(character) for character in value if character.isdigit()]

    def is_luhn_valid(value: str) -> bool:
        return (
            sum(
                sum(extract_digits(str(digit * (1 + i % 2))))
                for i, digit in enumerate(extract_digits(value)[::-1])
            )
            % 10
            == 0
        )

    rules = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        (
            "ip",
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        (
            "card",
            r"[0-9]([\x20-]?[0-9])+",
            lambda value: 16 <= len(extract_digits(value)) <= 19
            and is_luhn_valid(value),
        ),
        (
            "phone",
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda value: 8 <= len(extract_digits(value)) <= 15,
        ),
    ]
    return [
        (kind, *match.span())
        for kind, regex, is_valid in rules
        for match in re.finditer(regex, text)
        if is_valid(match[0])
    ]


def reference_belief_propagation(
    crf: Field, chain_edges: list[tuple], skip_edges: list[tuple]
) -> np.ndarray:
    """Run log-space belief propagation over every edge, one at a time. Token ``n`` has only feature ``n``."""
    unary_scores = crf.feature_weights.T
    incoming = np.zeros((2, *unary_scores.shape))
    messages = ({}, {})
    for _, edge_type in product(range(skip_chain.SWEEPS), (0, 1)):
        beliefs = unary_scores + incoming.sum(axis=0)
        potentials = np.exp(crf.edge_weights[edge_type])
        prev_messages = messages[edge_type]
        incoming[edge_type], new_messages = 0, {}
        for a, b in (chain_edges, skip_edges)[edge_type]:
            for source, target, transition in (
                (b, a, potentials),
                (a, b, potentials.T),
            ):
                message = np.log(
                    transition
                    @ np.exp(beliefs[source] - prev_messages.get((target, source), 0))
                )
                new_messages[source, target] = (
                    np.maximum(message - message[0], 0) if edge_type else message
                )
                incoming[edge_type, target] = (np.maximum if edge_type else np.add)(
                    incoming[edge_type, target], new_messages[source, target]
                )
        prev_messages.update(new_messages)
        for hub, leaf in skip_edges if edge_type else ():
            other_messages = [
                new_messages[b, a] * (b != leaf) for a, b in skip_edges if a == hub
            ]
            prev_messages[leaf, hub] = incoming[edge_type, hub] - np.max(
                other_messages, axis=0
            )
    beliefs = np.exp(unary_scores + incoming.sum(axis=0)).T
    return beliefs / beliefs.sum(axis=0)


def extract_entities(tagger, text: str) -> list[tuple[str, str]]:
    return [(kind, text[start:end]) for kind, start, end in tagger.tag([text])[0]]


@pytest.fixture(scope="module")
def tagger(spark, medium):
    return train_tagger(queries.read(spark, medium, "documents"))


@settings(max_examples=1000)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join))
def test_pattern_spans_match_reference_regexes(text):
    assert pattern_spans(text) == reference_pii_spans(text)


def test_validates_each_format_without_retrying_rejected_matches():
    text = "a@b.c_d@e.f 1.2.3.255, 256.1.2.3.4, 4111-1111-1111-1111, 4111111111111112, +1 (555) 010-9999, +1 2345"
    assert [text[start:end] for _, start, end in pattern_spans(text)] == [
        "a@b.c",
        "_d@e.f",
        "1.2.3.255",
        "4111-1111-1111-1111",
        "+1 (555) 010-9999",
    ]


def test_scans_long_character_runs_without_backtracking():
    text = f"{'a' * 500_000} {'7' * 500_000} @ {'0' * 5000}1.2.3.4"
    assert pattern_spans(text) == [("ip", len(text) - 5007, len(text))]


@pytest.mark.parametrize(
    "skips, tolerance",
    [([(0, 3)], 1e-9), ([(0, 3), (1, 4)], 0.02)],
    ids=["tree", "loop"],
)
def test_beliefs_match_exact_marginals(skips, tolerance):
    rng = np.random.default_rng(1)
    edges = ([(0, 1), (1, 2), (3, 4)], skips)
    crf = Field(rng.normal(size=(3, 5)), rng.normal(scale=0.6, size=(2, 3, 3)))
    marginals = np.zeros((3, 5))
    for labels in product(range(3), repeat=5):
        edge_score = sum(
            weights[labels[a], labels[b]]
            for weights, edge_list in zip(crf.edge_weights, edges)
            for a, b in edge_list
        )
        marginals[labels, range(5)] += np.exp(
            crf.feature_weights[labels, range(5)].sum() + edge_score
        )
    beliefs, _ = crf.propagate(
        TokenGraph(
            np.arange(5)[None], tuple(np.array(edge_list).T for edge_list in edges)
        )
    )
    assert beliefs == pytest.approx(marginals / marginals.sum(axis=0), abs=tolerance)


@pytest.mark.parametrize("lead_of_label_0", [0, 3, 6])
def test_beliefs_match_reference_belief_propagation(lead_of_label_0):
    rng = np.random.default_rng(3)
    chain_edges = [(n, n + 1) for n in range(59) if n % 7]
    skip_edges = [(n % 9, n) for n in range(20, 60)]
    weights = rng.normal(scale=2, size=(3, 60)) + [[lead_of_label_0], [0], [0]]
    crf = Field(weights, rng.normal(size=(2, 3, 3)) + np.diag([1, 3, 3]))
    beliefs, _ = crf.propagate(
        TokenGraph(
            np.arange(60)[None],
            (np.array(chain_edges).T, np.array(skip_edges).T),
            pooled=(1,),
        )
    )
    assert beliefs == pytest.approx(
        reference_belief_propagation(crf, chain_edges, skip_edges), abs=1e-9
    )


@settings(max_examples=500, deadline=None)
@given(st.lists(st.sampled_from(WORD_PARTS), max_size=25).map("".join))
def test_tokens_and_features_match_per_word_regex_reference(text):
    parts = re.split(f"({personal_data.TOKEN})", text)
    words, word_indices, gaps, gap_indices = personal_data._tokenize_with_gaps(text)
    assert (
        words.take(word_indices).to_pylist() == parts[1::2]
        and [gaps[i] for i in gap_indices] == parts[::2]
    )
    cases, _, form_hashes = (
        feature[word_indices].tolist()
        for feature in personal_data._extract_word_features(words)
    )
    assert cases == list(map(personal_data._case, parts[1::2]))
    assert (
        form_hashes
        == personal_data._hash_strings(
            token.casefold().replace("-", "") for token in parts[1::2]
        ).tolist()
    )


def test_plain_words_bypass_per_word_case_check_and_skip_edge_messages(
    tagger, monkeypatch
):
    checked_words = []
    pool_sizes = []
    original_case = personal_data._case
    original_strongest = skip_chain._strongest
    monkeypatch.setattr(
        personal_data,
        "_case",
        lambda word: checked_words.append(word) or original_case(word),
    )
    monkeypatch.setattr(
        skip_chain,
        "_strongest",
        lambda *args: pool_sizes.append(len(args[1])) or original_strongest(*args),
    )
    text = f"{generate_text(random.Random(2), 5000).lower()}.\nMy name is Orla Vexley."
    assert extract_entities(tagger, text) == [("name", "Orla Vexley")]
    assert checked_words == ["My", "Orla", "Vexley"]
    assert max(pool_sizes) < 0.1 * (len(text.split()) - len(set(text.split())))


def test_detects_distant_mentions_only_via_skip_edges(tagger):
    filler = generate_text(random.Random(2), 5000)
    uncued_text = (
        f"and so Vexley went {filler} with VEXLEY to Quarnby and from Quarnby on"
    )
    assert extract_entities(tagger, uncued_text) == []
    cued_text = f"{uncued_text}.\nMy name is Orla Vexley."
    assert extract_entities(tagger, cued_text) == [
        ("name", "Vexley"),
        ("name", "VEXLEY"),
        ("name", "Orla Vexley"),
    ]
    linear_chain_crf = replace(
        tagger.field, edge_weights=tagger.field.edge_weights * [[[1]], [[0]]]
    )
    assert extract_entities(replace(tagger, field=linear_chain_crf), cued_text) == [
        ("name", "Orla Vexley")
    ]


@pytest.mark.parametrize(
    "sentence, kind, value",
    [
        ("my name is {}", "name", "orla vexley"),
        ("dear {}, the parcel is late", "name", "ilo brandvik"),
        ("My name is {}.", "name", "אורלה וקסלי"),
        ("Name: {}", "name", "ओरला वेक्सली"),
        ("Dear {}, the parcel is late", "name", "欧拉"),
        ("Adresse: {}", "address", "12 rue de la Quarnby"),
        ("she lives at {}.", "address", "12 harrow lane"),
    ],
)
def test_detects_uncapitalised_entities_after_context_cue(
    tagger, sentence, kind, value
):
    assert extract_entities(tagger, sentence.format(value)) == [(kind, value)]


def test_detects_lowercase_mention_without_suppressing_others(tagger):
    uncued_text = f"and so Vexley went {generate_text(random.Random(2), 5000)} with vexley to Quarnby and from Vexley on"
    assert extract_entities(tagger, uncued_text) == []
    entities = extract_entities(tagger, f"{uncued_text}.\nMy name is Orla Vexley.")
    assert entities == [
        ("name", mention) for mention in ("Vexley", "vexley", "Vexley", "Orla Vexley")
    ]


@pytest.mark.parametrize("mention", ["Vexley", "vexley"])
def test_repeated_mentions_are_tagged_if_and_only_if_one_has_a_cue(tagger, mention):
    uncued_text = " ".join([f"it was with {mention} and the"] * 300)
    assert extract_entities(tagger, uncued_text) == []
    entities = extract_entities(tagger, f"My name is Orla Vexley.\n{uncued_text}")
    assert entities == [("name", "Orla Vexley")] + [("name", mention)] * 300


def test_redacts_pii_with_placeholders(spark, tagger):
    template = "ask {} at {}.\nAddress: {}\nSSN: {}\nOrder 55512345 has shipped."
    text = template.format(
        "Ilo Brandvik", "ilo.brandvik@example.org", "12 Harrow Lane", "000-12-3456"
    )
    redacted_df = with_personal_data(documents(spark, [text]), tagger).select(
        redact("text", "personal_data")
    )
    assert tuples(redacted_df) == [
        (template.format("[name]", "[email]", "[address]", "[number]"),)
    ]


def test_spans_are_ordered_by_kind_and_then_by_start(tagger):
    text = "SSN: 000-12-3456\nMy name is Orla Vexley.\nAddress: 12 Harrow Lane\nDear Ilo Brandvik, see 10.0.0.1"
    assert extract_entities(tagger, text) == [
        ("ip", "10.0.0.1"),
        ("name", "Orla Vexley"),
        ("name", "Ilo Brandvik"),
        ("address", "12 Harrow Lane"),
        ("number", "000-12-3456"),
    ]


def test_repeated_word_is_not_tagged_as_name(tagger):
    assert extract_entities(tagger, "so " + "Vexley " * 300) == []


def test_detects_mistyped_card_number_by_token_shape(tagger):
    assert extract_entities(tagger, "paid with 4111111111111112 in 2026") == [
        ("number", "4111111111111112")
    ]


def test_precision_and_recall_on_held_out_synthetic_spans(tagger, small):
    lines = [
        line
        for row in read_parquet_records(small, "documents")
        for line in row["text"].splitlines()
    ]
    texts, labelled_spans = zip(*planted_examples(lines, 300, seed=99))
    expected, predicted = (
        {
            (i, *span)
            for i, doc_spans in enumerate(spans)
            for span in doc_spans
            if span[0] not in PATTERN_KINDS
        }
        for spans in (labelled_spans, tagger.tag(texts))
    )
    assert len(expected & predicted) > 0.9 * len(expected) and len(
        expected & predicted
    ) > 0.9 * len(predicted)
    assert tagger.tag(texts[:20]) == [tagger.tag([text])[0] for text in texts[:20]]


@pytest.mark.parametrize(
    "excerpt_chars, length", [(40, 40), (700, 700), (5000, 1000), (None, 1000)]
)
def test_training_uses_configured_excerpt_length(
    spark, monkeypatch, excerpt_chars, length
):
    text = generate_text(random.Random(8), 400)[:1000]
    excerpts = []
    monkeypatch.setattr(
        personal_data,
        "planted_examples",
        lambda lines, *args: excerpts.extend(lines) or planted_examples(lines, *args),
    )
    train_tagger(documents(spark, [text]), examples=5, excerpt_chars=excerpt_chars)
    assert list(map(len, excerpts)) == [length] and excerpts[0] in text


def test_report_hashes_pattern_spans_and_rarely_tags_plain_text(spark, medium):
    expected = {
        row["doc_id"]: ",".join(
            ":".join(map(str, span)) for span in reference_pii_spans(row["text"])
        )
        for row in read_parquet_records(medium, "documents")
    }
    rows = queries.personal_data_spans(spark, medium).collect()
    assert_same_rows(
        [row[:-1] for row in rows],
        [
            (doc_id, *map(spans.count, PATTERN_KINDS), sha256_hex(spans))
            for doc_id, spans in expected.items()
        ],
    )
    assert all(row.spans.startswith(expected[row.doc_id]) for row in rows)
    assert sum(
        "name" in row.spans or "address" in row.spans for row in rows
    ) < 0.005 * len(rows)
    long_number_doc_ids = {
        row["doc_id"]
        for row in read_parquet_records(medium, "documents")
        if re.search(r"\d{16}", row["text"])
    }
    assert (
        set()
        < {row.doc_id for row in rows if "number" in row.spans}
        <= long_number_doc_ids
    )


def test_edge_case_rows_have_no_pii_spans(hard_docs):
    tagged_df = with_personal_data(hard_docs, train_tagger(hard_docs))
    assert_same_rows(tagged_df, [(*row, []) for row in tuples(hard_docs)])


def test_spans_stay_aligned_with_duplicate_ids_and_empty_texts(spark, tagger):
    pii_text = "My name is Orla Vexley."
    spans = [{"kind": "name", "start": 11, "end": 22}]
    rows = [
        (1, None),
        (1, pii_text),
        (1, pii_text),
        (None, ""),
        (2, " , . \n"),
        (None, pii_text),
        (3, "the"),
    ]
    docs_df = spark.createDataFrame(rows, "doc_id long, text string")
    for input_df in (docs_df, docs_df.coalesce(1)):
        assert_same_rows(
            with_personal_data(input_df, tagger),
            [(*row, spans if row[1] == pii_text else []) for row in rows],
        )

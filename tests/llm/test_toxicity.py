"""Tests for the maximal segment scan against a brute-force reference, and for the toxicity model on unseen texts."""

import random
import zlib

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from hirelens.llm import queries
from hirelens.llm.toxicity import (
    Gumbel,
    drop_toxic,
    find_maximal_segments,
    train,
    with_toxicity,
)
from hirelens.runtime import create_local_df
from tests.llm.corpora import documents, generate_text
from tests.support import assert_same_rows, read_parquet_records, tuples

# Made-up insults for the tests.
INSULTS = ("grubwit", "snarfle", "dolthead", "mudbrain", "clodpate", "yobbish")
LABELS_SCHEMA = "doc_id long, toxic int"


def reference_max_segments(scores: list[int], start: int, end: int) -> list[tuple]:
    """Find the highest-scoring positive segment, preferring the shortest on ties, then recurse on both sides."""
    candidates = [
        (sum(scores[a:b]), a - b, a, b)
        for a in range(start, end)
        for b in range(a + 1, end + 1)
    ]
    score, _, a, b = max(candidates, default=(0, 0, 0, 0))
    return (
        [
            *reference_max_segments(scores, start, a),
            (a, b, score),
            *reference_max_segments(scores, b, end),
        ]
        if score > 0
        else []
    )


def generate_toxic_text(rng: random.Random) -> str:
    return " ".join(
        f"{generate_text(rng, 25)} {insult}" for insult in rng.sample(INSULTS, 3)
    )


@pytest.fixture(scope="module")
def training(spark):
    rng = random.Random(5)
    texts = [
        generate_toxic_text(rng) if i % 5 == 0 else generate_text(rng, 80)
        for i in range(400)
    ]
    return documents(spark, texts), create_local_df(
        spark, [(n, int(n % 5 == 0)) for n in range(400)], LABELS_SCHEMA
    )


@pytest.fixture(scope="module")
def model(training):
    return train(*training)


@given(st.lists(st.integers(-5, 5), max_size=25))
def test_maximal_segments_match_reference(scores):
    assert find_maximal_segments(np.array(scores, float)) == reference_max_segments(
        scores, 0, len(scores)
    )


def test_gumbel_fit_recovers_parameters():
    rng = np.random.default_rng(1)
    lengths = rng.integers(50, 5000, 20_000)
    max_scores = np.maximum(rng.gumbel(np.log(0.002 * lengths) / 0.6, 1 / 0.6), 0)
    fitted = Gumbel.fit(lengths, max_scores)
    assert (fitted.rate, fitted.decay) == pytest.approx((0.002, 0.6), rel=0.08)


def test_classifies_unseen_texts(spark, model):
    rng = random.Random(6)
    texts = [generate_toxic_text(rng) for _ in range(50)] + [
        generate_text(rng, 10 * n) for n in range(50)
    ]
    assert sorted(tuples(drop_toxic(documents(spark, texts), model), "doc_id")) == [
        (n,) for n in range(50, 100)
    ]


def test_locates_all_toxic_passages_in_long_text(spark, model):
    rng = random.Random(7)
    passage = "GRUBWIT, you snarfle and dolthead"
    text = f"İ😀 {generate_text(rng, 30_000)} {passage}! {generate_text(rng, 30_000)} {passage}"
    (toxicity,) = (
        with_toxicity(documents(spark, [text]), model).select("toxicity.*").collect()
    )
    assert toxicity.score > 0.5
    assert [text[span.start : span.end] for span in toxicity.passages] == [
        passage,
        passage,
    ]


def test_repeated_insult_extends_passage_and_increases_score(model):
    rng, log_odds = random.Random(8), []
    for repeats in (2, 10, 40):
        text = "grubwit" + "".join(
            f" {generate_text(rng, 10)} grubwit" for _ in range(repeats)
        )
        _, passages = model.judge(text)
        assert [passage[:2] for passage in passages] == [(0, len(text))]
        log_odds.append(passages[0][2])
    assert log_odds[0] < log_odds[1] < log_odds[2] / 2


def test_training_is_invariant_to_partitioning_and_duplicates(training, model):
    docs_df, labels_df = training
    assert (
        train(docs_df.union(docs_df).repartition(7), labels_df.union(labels_df))
        == model
    )


def test_outperforms_majority_baseline_on_held_out_documents(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    rows_by_id = {
        row.doc_id: row for row in queries.toxic_segments(spark, data_dir).collect()
    }
    assert all(
        row.held_out == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        for doc_id, row in rows_by_id.items()
    )
    labels = [
        label
        for label in read_parquet_records(data_dir, "labels")
        if rows_by_id[label["doc_id"]].held_out
    ]
    positive_rates = [
        np.mean(
            [
                rows_by_id[label["doc_id"]].predicted
                for label in labels
                if label["toxic"] == toxic
            ]
        )
        for toxic in (0, 1)
    ]
    assert positive_rates[0] < 0.02 and positive_rates[1] > 0.9


@pytest.mark.parametrize(
    "labels", [[], [(0, 0), (1, None), (None, 1)], [(0, 1), (0, 0), (20, 0), (3, 0)]]
)
def test_uninformative_labels_drop_no_edge_case_rows(spark, hard_docs, labels):
    fitted_model = train(hard_docs, create_local_df(spark, labels, LABELS_SCHEMA))
    assert all(
        0 <= score < 0.5
        for (score,) in tuples(with_toxicity(hard_docs, fitted_model), "toxicity.score")
    )
    assert_same_rows(drop_toxic(hard_docs, fitted_model), hard_docs)

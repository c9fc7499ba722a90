"""Tests that spaced-seed matching finds exactly the same overlaps as a brute-force comparison of all alignments."""

import random
import re
from itertools import combinations

import pytest

from hirelens.llm.decontamination import (
    OverlapConfig,
    decontaminate,
    find_overlaps,
    flag_contamination,
)
from hirelens.runtime import create_local_df
from tests.llm.corpora import documents, generate_text
from tests.support import assert_same_rows, get_physical_plan, tuples


def create_benchmark_df(spark, texts):
    return create_local_df(spark, enumerate(texts), "item_id long, text string")


def reference_match_positions(text: str, item: str) -> set[int]:
    doc_words, item_words = (
        re.findall(r"[^\W_]+", value.lower()) for value in (text, item)
    )
    positions = set()
    for shift in (
        range(-len(item_words), len(doc_words)) if len(item_words) >= 5 else ()
    ):
        matches = [
            pos
            for pos, word in enumerate(item_words, shift)
            if 0 <= pos < len(doc_words) and doc_words[pos] == word
        ]
        for start in matches:
            if len(
                window := [pos for pos in matches if start <= pos < start + 13]
            ) >= min(11, len(item_words)):
                positions.update(window)
    return positions


@pytest.mark.parametrize("max_broadcast_seeds", [0, 100_000])
def test_overlaps_match_brute_force_reference(
    spark, as_on_a_cluster, max_broadcast_seeds
):
    rng = random.Random(3)
    items = [generate_text(rng, length) for length in (3, 5, 8, 11, 12, 13, 30, 90)]
    texts = []
    for item in items * 12:
        substitution_rate = rng.choice((0, 0.1, 0.2, 0.4))
        noisy_words = [
            word.upper() + "," if rng.random() > substitution_rate else "other"
            for word in item.split()
        ]
        parts = [
            generate_text(rng, rng.choice((0, 3, 40))),
            *noisy_words[rng.choice((0, 0, 2)) :],
        ]
        parts.append(generate_text(rng, rng.choice((0, 9))))
        texts.append(" ".join(parts * rng.choice((1, 2))))
    expected = [
        (doc_id, item_id, len(positions), min(positions), max(positions))
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(items)
        if (positions := reference_match_positions(text, item))
    ]
    overlaps_df = find_overlaps(
        documents(spark, texts),
        create_benchmark_df(spark, items),
        max_broadcast_seeds=max_broadcast_seeds,
    )
    assert 30 < len(expected) < len(texts)
    assert_same_rows(overlaps_df.withColumn("key", overlaps_df.key.doc_id), expected)


def test_tolerates_two_substitutions_but_not_three(spark):
    words = [f"w{i}" for i in range(13)]
    substitutions = [*combinations(range(13), 2), *combinations(range(13), 3)]
    texts = [
        " ".join("x" if pos in replaced else word for pos, word in enumerate(words))
        for replaced in substitutions
    ]
    flagged_df = flag_contamination(
        documents(spark, texts), create_benchmark_df(spark, [" ".join(words)] * 3)
    )
    assert_same_rows(
        flagged_df,
        [
            (i, True, 3, 0, 11) if len(replaced) == 2 else (i, False, 0, None, 0)
            for i, replaced in enumerate(substitutions)
        ],
    )
    assert not re.search(
        "Python|Arrow|Cartesian|NestedLoop", get_physical_plan(flagged_df)
    )


def test_shared_passage_matches_every_item_containing_it(spark, as_on_a_cluster):
    prompt = " ".join(f"w{i}" for i in range(80))
    texts = [f"{prompt} one two", f"{prompt} three four", f"{prompt} three four"]
    docs_df = documents(spark, texts[1:2])
    benchmark_df = create_benchmark_df(spark, texts)
    assert_same_rows(
        find_overlaps(docs_df, benchmark_df).drop("key"),
        [(0, 80, 0, 79), (1, 82, 0, 81), (2, 82, 0, 81)],
    )
    assert tuples(flag_contamination(docs_df, benchmark_df)) == [(0, True, 3, 1, 82)]


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="miss an overlap"):
        OverlapConfig(masks=("1111111",))


def test_finds_overlap_at_end_of_long_document(spark):
    rng = random.Random(4)
    item = generate_text(rng, 20)
    overlaps_df = find_overlaps(
        documents(spark, [f"{generate_text(rng, 200_000)} {item}"]),
        create_benchmark_df(spark, [item]),
    )
    assert tuples(overlaps_df, "first_word", "last_word") == [(200_000, 200_019)]


def test_drops_only_contaminated_rows_when_ids_are_duplicated(
    spark, hard_docs, hard_rows
):
    leaked_texts = [row[1] for row in hard_rows[-4:-2]]
    benchmark_df = create_benchmark_df(spark, [*leaked_texts, None, "", "one"])
    assert_same_rows(
        decontaminate(hard_docs, benchmark_df),
        [row for row in tuples(hard_docs) if row[1] not in leaked_texts],
    )
    assert_same_rows(
        flag_contamination(hard_docs, create_benchmark_df(spark, [])),
        [(row[0], False, 0, None, 0) for row in hard_rows],
    )

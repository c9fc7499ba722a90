"""Tests for SimHash fingerprints and near-duplicate groups, checked against brute-force references."""

import random
import re
from itertools import combinations

import pytest
import xxhash

from hirelens.llm import queries
from hirelens.llm.simhash import (
    find_near_duplicate_edges,
    drop_near_duplicates,
    find_near_duplicate_groups,
    simhash,
)
from hirelens.runtime import create_local_df
from tests.brute_force import reference_connected_components
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, generate_text, split_words
from tests.support import assert_same_rows, read_parquet_records, tuples


def reference_simhash(text: str | None) -> int:
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    shingles = (
        [" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(shingle_hash >> bit & 1 for shingle_hash in hashes) > len(hashes)
    )


def distance(left: int, right: int) -> int:
    return ((left ^ right) % 2**64).bit_count()


def reference_clusters(fingerprints: dict[int, int]) -> dict[int, int]:
    similar_pairs = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if distance(fingerprints[a], fingerprints[b]) <= 3
    ]
    return reference_connected_components(
        [*similar_pairs, *zip(fingerprints, fingerprints)]
    )


def collect_close_links(
    spark, fingerprints: set[int], *args
) -> tuple[list[int], list[tuple]]:
    signed_fingerprints = [value - (value >> 63 << 64) for value in fingerprints]
    return signed_fingerprints, tuples(
        find_near_duplicate_edges(
            create_local_df(spark, zip(signed_fingerprints), "fingerprint long"), *args
        )
    )


@pytest.mark.parametrize(
    "text",
    [*EDGE_CASE_TEXTS[1:], "a b c d", "w " * 70_000],
    ids=lambda text: ascii(text[:12]),
)
def test_simhash_matches_reference(text):
    assert simhash(text) % 2**64 == reference_simhash(text)


def test_groups_match_all_pairs_comparison(spark, medium):
    fingerprints = {
        row["doc_id"]: reference_simhash(row["text"])
        for row in read_parquet_records(medium, "documents")
    }
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", group_id)
        for doc_id, group_id in reference_clusters(fingerprints).items()
    ]
    assert_same_rows(queries.simhash_groups(spark, medium), expected)


@pytest.mark.parametrize(
    "max_distance, max_home_size", [(0, 256), (1, 1), (3, 256), (3, 1), (5, 4)]
)
def test_edges_yield_same_components_as_all_pairs_within_max_distance(
    spark, max_distance, max_home_size
):
    rng, fingerprints = random.Random(8), set()
    for _ in range(40):
        centre, flippable_bits = rng.getrandbits(64), rng.choice(
            (range(64), range(32), range(48, 64))
        )
        fingerprints |= {
            centre
            ^ sum(1 << bit for bit in rng.sample(flippable_bits, rng.randrange(6)))
            for _ in range(12)
        }
    signed_fingerprints, edges = collect_close_links(
        spark, fingerprints, max_distance, max_home_size
    )
    similar_pairs = [
        pair
        for pair in combinations(signed_fingerprints, 2)
        if distance(*pair) <= max_distance
    ]
    assert reference_connected_components(edges) == reference_connected_components(
        similar_pairs
    )


def test_dense_group_is_connected_without_emitting_all_pairs(spark):
    _, edges = collect_close_links(spark, {(1 << 63) + value for value in range(1024)})
    num_similar_pairs = 1024 * (10 + 45 + 120) // 2
    assert (
        len(set(reference_connected_components(edges).values())) == 1
        and len(reference_connected_components(edges)) == 1024
    )
    assert len(edges) < num_similar_pairs / 5


def test_many_exact_and_near_duplicates_form_one_group(spark, as_on_a_cluster):
    rng = random.Random(9)
    original = generate_text(rng, 600)
    texts = (
        [original] * 700
        + [f"{original} {generate_text(rng, 2)}" for _ in range(100)]
        + [generate_text(rng, 30)]
    )
    rows = tuples(
        find_near_duplicate_groups(documents(spark, texts)),
        "key.doc_id",
        "fingerprint",
        "leader",
    )
    group_ids = {doc_id: representative["doc_id"] for doc_id, _, representative in rows}
    assert group_ids == reference_clusters(
        {doc_id: fingerprint for doc_id, fingerprint, _ in rows}
    )
    assert list(group_ids.values()).count(0) > 790 and group_ids[800] == 800


def test_deduplicates_edge_case_rows_to_one_per_group(hard_docs):
    first_row_by_fingerprint = {}
    for row in sorted(tuples(hard_docs), key=lambda row: (row[0] is None, row[0] or 0)):
        first_row_by_fingerprint.setdefault(reference_simhash(row[1]), row)
    assert_same_rows(drop_near_duplicates(hard_docs), first_row_by_fingerprint.values())

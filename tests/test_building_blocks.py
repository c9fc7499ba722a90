"""Tests for row numbering, quantiles, sampling, skew handling and graph operators against in-memory references."""

import random
from collections import Counter
from decimal import Decimal
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from hirelens.functions.numbers import percent
from hirelens.operators.bounded import (
    broadcast_if_small,
    broadcast_in_parts,
    is_auto_broadcastable,
)
from hirelens.operators.graphs import connected_components, pagerank
from hirelens.operators.membership import apply_bloom_filter, flag_members
from hirelens.operators.numbering import number_rows, compute_running_totals
from hirelens.operators.quantiles import QUARTILES, exact_quantiles, value_counts
from hirelens.operators.sampling import sample_exact
from hirelens.operators.skew import salted_left_join, with_group_totals
from hirelens.runtime import create_local_df
from tests.brute_force import reference_connected_components, reference_pagerank
from tests.support import assert_same_rows, tuples


@pytest.mark.parametrize("count", [0, 1, 3000])
def test_row_numbers_are_contiguous_across_partitions(spark, as_on_a_cluster, count):
    keys = random.Random(1).sample(range(-(2**61), 2**61), count)
    numbered_df = number_rows(
        create_local_df(spark, zip(keys), "key long").repartition(5), ["key"], "n"
    )
    assert tuples(numbered_df) == list(enumerate(sorted(keys), 1))
    assert count < 100 or numbered_df.rdd.getNumPartitions() > 1


def test_running_totals_accumulate_across_partitions(spark, as_on_a_cluster):
    weights = random.Random(1).choices(range(50), k=500)
    cumulative_df, totals = compute_running_totals(
        create_local_df(spark, enumerate(weights), "n long, w long"), ["n"], "w"
    )
    assert totals == {"w": sum(weights)}
    assert_same_rows(
        cumulative_df.select("n", "w_before"),
        [(n, sum(weights[:n])) for n in range(500)],
    )


def test_percent_supports_half_even_and_half_up_rounding(spark):
    ratios = [
        (numerator, denominator)
        for denominator in (7, 16, 80, 400, 2000)
        for numerator in range(denominator + 1)
    ]
    df = create_local_df(spark, ratios, "part long, whole long")
    per_mille_values = [
        Fraction(1000 * numerator, denominator) for numerator, denominator in ratios
    ]
    assert tuples(
        df.select(
            percent("part", "whole", 1), percent("part", "whole", 1, half_up=True)
        )
    ) == [
        (round(value) / 10, int(value + Fraction(1, 2)) / 10)
        for value in per_mille_values
    ]


def test_exact_quantiles_match_numpy(spark, as_on_a_cluster):
    rng = np.random.default_rng(2)
    groups = {
        "spread": rng.lognormal(11, 1, 3001),
        "one band": 50_000 + rng.random(500),
        "ties": rng.choice([0.0, 5.0, 5.0, 7.5], 400),
        "signs": np.array([-1e300, -2.5, -1e-9, 0.0, 1e-9, 1e300]),
        "single": np.array([3.0]),
        None: np.array([1.0, 1e6]),
    }
    probabilities = {"least": 0, "tenth": 0.1, **QUARTILES, "greatest": 1}
    rows = [
        (name, value) for name, sample in groups.items() for value in [*sample, None]
    ]
    counts_df = value_counts(
        create_local_df(spark, rows, "name string, pay double"), ["name"], "pay"
    )
    assert_same_rows(
        exact_quantiles(counts_df, ["name"], probabilities).drop("mean"),
        [
            (
                name,
                len(sample),
                *np.quantile(sample, list(probabilities.values())).tolist(),
            )
            for name, sample in groups.items()
        ],
    )


def test_quantiles_preserve_decimal_precision(spark):
    amounts = [(Decimal("999999999999999.998"),), (Decimal("999999999999999.999"),)]
    counts_df = value_counts(
        create_local_df(spark, amounts, "pay decimal(18,3)"), [], "pay"
    )
    assert tuples(exact_quantiles(counts_df, [], QUARTILES), "q1") == [
        (Decimal("999999999999999.99825"),)
    ]


@pytest.mark.parametrize("population, size", [(0, 5), (3, 5), (50_000, 2000)])
def test_sample_has_exact_size_and_is_invariant_to_partitioning(
    spark, population, size
):
    df = spark.range(population)
    sample = tuples(sample_exact(df, size, ["id"]))
    assert len(set(sample)) == len(sample) == min(size, population)
    assert_same_rows(
        sample_exact(
            df.repartition(3).sortWithinPartitions(F.desc("id")), size, ["id"]
        ),
        sample,
    )


def test_samples_are_uniform_and_differ_by_seed(spark):
    first_sample, second_sample = (
        {
            row.id
            for row in sample_exact(spark.range(50_000), 2000, ["id"], seed).collect()
        }
        for seed in (1, 2)
    )
    assert all(
        140 < count < 260
        for count in Counter(row_id // 5000 for row_id in first_sample).values()
    )
    assert len(first_sample & second_sample) < 150


def test_group_totals_are_correct_for_hot_and_regular_keys(spark, as_on_a_cluster):
    keys = [7 if i % 3 == 0 else i % 40 for i in range(600)]
    df = create_local_df(spark, enumerate(keys), "id long, key long")
    totals_df = with_group_totals(
        df, "key", "id", {"first": F.min("id"), "size": F.count("*")}, rows_per_lane=20
    )
    assert_same_rows(
        totals_df.select("id", "first", "size"),
        [(row_id, keys.index(key), keys.count(key)) for row_id, key in enumerate(keys)],
    )


@pytest.mark.parametrize("rows_per_lane", [1, 10, 1000])
def test_salted_join_matches_regular_left_join(spark, as_on_a_cluster, rows_per_lane):
    left_df = create_local_df(
        spark,
        enumerate(["hot", "hot", "cold", "alone", None, None]),
        "left_id long, key string",
    )
    right_df = create_local_df(
        spark,
        enumerate(["hot"] * 50 + ["cold", "other", None] * 2),
        "right_id long, key string",
    )
    joined_df = salted_left_join(
        left_df, right_df, "key", "left_id", "right_id", rows_per_lane
    )
    assert_same_rows(joined_df, left_df.join(right_df, "key", "left"))


def test_flag_members_ignores_duplicates_and_nulls(spark):
    df = create_local_df(spark, [("a",), ("b",), (None,)], "name string")
    lookup_df = create_local_df(spark, [("a",), ("a",), (None,)], "name string")
    assert_same_rows(
        flag_members(df, lookup_df, "name", "known"),
        [("a", True), ("b", False), (None, False)],
    )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    df = spark.range(100_000).select("id", F.xxhash64("id").alias("hash"))
    matched_ids = {
        row_id
        for row_id, _ in tuples(apply_bloom_filter(df, df.where("id < 20000"), "hash"))
    }
    assert matched_ids >= set(range(20_000)) and len(matched_ids) < 20_010


def test_is_auto_broadcastable_respects_configured_threshold(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "1k"})
    assert [
        is_auto_broadcastable(spark.range(count)) for count in (100, 1000, 10**18)
    ] == [True, False, False]


def test_broadcast_helpers_respect_row_limit(spark):
    df = spark.range(10)
    assert broadcast_if_small(df, 9) is df
    assert_same_rows(broadcast_if_small(df, 10), df)
    chunks = [
        chunk.value["id"].to_pylist() for chunk in broadcast_in_parts(df, "id", 4)
    ]
    assert chunks == [[0, 1, 2, 3], [4, 5, 6, 7], [8, 9]]


@pytest.mark.parametrize("edges_per_slice", [20, 10_000])
def test_connected_components_handles_long_chains_and_hubs(
    spark, as_on_a_cluster, edges_per_slice
):
    rng = random.Random(4)
    edges = [(n, n + 1) for n in range(300)] + [(-1, -n) for n in range(1, 200)]
    edges += [
        (rng.randrange(1000, 1400), rng.randrange(1000, 1400)) for _ in range(180)
    ]
    actual = dict(
        tuples(
            connected_components(
                create_local_df(spark, edges, "a long, b long"), edges_per_slice
            )
        )
    )
    expected = reference_connected_components((a, b) for a, b in edges if a != b)
    assert {node: expected[component] for node, component in actual.items()} == expected
    assert len(set(actual.values())) == len(set(expected.values()))


def test_pagerank_matches_reference(spark):
    edges = [(a, b, 1 + (a * b) % 3) for a in range(12) for b in range(a)]
    ranks_df = pagerank(create_local_df(spark, edges, "a long, b long, weight long"))
    assert_same_rows(
        ranks_df, reference_pagerank({(a, b): weight for a, b, weight in edges})
    )


@pytest.mark.parametrize("size", [0, 4])
def test_pagerank_does_not_collect_small_graph_to_driver(spark, monkeypatch, size):
    edges_df = create_local_df(
        spark,
        [(a, b, 2) for a in range(size) for b in range(a)],
        "a long, b long, weight long",
    )
    with monkeypatch.context() as patcher:
        for method in ("toArrow", "toPandas"):
            patcher.setattr(
                type(edges_df),
                method,
                lambda df: pytest.fail("The graph was collected"),
            )
        ranks_df = pagerank(edges_df)
    assert_same_rows(ranks_df, [(node, 3, 6, 0.25) for node in range(size)])

"""Tests for source mixing: budget allocation, recursive shard quota splitting and the output rows."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from hirelens.llm import queries
from hirelens.llm.documents import COPIES_PER_STEP
from hirelens.llm.mixing import allocate_budget, plan_mix, shard_quotas
from tests.llm.corpora import documents, generate_text, split_words
from tests.support import assert_same_rows, read_parquet_records, tuples


@pytest.mark.parametrize(
    "sizes, weights, budget, targets",
    [
        ([100, 100], [3, 1], 200, [150, 50]),
        # Redistributing the first source's excess also pushes the second over its cap.
        ([10, 60, 1000], [3, 2, 1], 300, [20, 120, 160]),
        ([10, 0, 50], [1, 5, 0], 500, [20, 0, 0]),
        ([], [], 0, []),
    ],
)
def test_redistributes_excess_budget_from_capped_sources(
    sizes, weights, budget, targets
):
    assert allocate_budget(
        np.array(sizes), np.array(weights, float), budget, 2
    ).tolist() == pytest.approx(targets)


@pytest.mark.parametrize("shards", [1, 7, 64, 3000])
def test_quotas_split_exactly_into_balanced_shards(shards):
    quotas = np.array([1500, 0, 1, 499])
    offsets, counts = map(
        np.array,
        zip(*(shard_quotas(quotas, shard, shards, 5) for shard in range(shards))),
    )
    assert (counts.sum(axis=0) == quotas).all() and (
        offsets == counts.cumsum(axis=0) - counts
    ).all()
    assert np.ptp(counts.sum(axis=1)) <= 1


def test_shard_quota_distribution_matches_global_shuffle():
    samples = [
        shard_quotas(np.array([300, 700]), 3, 5, seed)[1][0] for seed in range(3000)
    ]
    assert np.mean(samples) == pytest.approx(200 * 0.3, rel=0.01)
    assert np.var(samples) == pytest.approx(200 * 0.3 * 0.7 * 800 / 999, rel=0.1)


def test_each_source_meets_target_within_half_a_document(spark, medium):
    usage_pdf = queries.source_mix(spark, medium).toPandas()
    sizes = {
        row["doc_id"]: len(split_words(row["text"]))
        for row in read_parquet_records(medium, "documents")
    }
    assert dict(zip(usage_pdf.doc_id, usage_pdf["size"])) == sizes
    assert usage_pdf.groupby("source").target.first().sum() == pytest.approx(
        1.5 * sum(sizes.values())
    )
    for _, source_pdf in usage_pdf.groupby("source"):
        epochs = source_pdf.taken / source_pdf["size"]
        assert set(epochs) <= {0, 1, 2} and epochs.max() - epochs.min() <= 1
        assert set(source_pdf.source_size) == {source_pdf["size"].sum()}
        assert (
            abs(source_pdf.taken.sum() - source_pdf.target.iloc[0])
            <= source_pdf["size"].max() / 2
        )


def test_samples_long_documents_proportionally_and_meets_target(spark):
    sources = tuple(f"source {i}" for i in range(60))
    docs_df = documents(
        spark, ["w " * 1000] * len(sources) + ["w " * 10] * 300 * len(sources), sources
    )
    usage_pdf = (
        plan_mix(docs_df, dict.fromkeys(sources, 1), share=0.4).usage().toPandas()
    )
    assert (usage_pdf.groupby("source").taken.sum() == 1600).mean() >= 0.95
    assert (usage_pdf.taken[usage_pdf["size"] == 1000] > 0).mean() == pytest.approx(
        0.4, abs=0.15
    )


def test_usage_lists_every_copy_of_heavily_duplicated_rows(spark):
    copy_counts = [COPIES_PER_STEP, 2 * COPIES_PER_STEP + 1]
    docs_df = spark.range(sum(copy_counts)).selectExpr(
        f"int(id >= {copy_counts[0]}) AS doc_id", "'w' AS text", "'a' AS source"
    )
    assert_same_rows(
        plan_mix(docs_df, {"a": 1}).usage().groupBy("doc_id").count(),
        enumerate(copy_counts),
    )


def test_assigns_source_weights_in_code_point_order_with_nulls_last(spark):
    docs_df = documents(
        spark, ["w " * 100, "w " * 5, "w " * 100, "w " * 100], (None, "é", "b", "Z")
    )
    targets = dict(
        tuples(queries.plan_default_mix(docs_df).usage(), "source", "target")
    )
    assert targets == pytest.approx(
        {"Z": 447.5 * 3 / 7, "b": 447.5 / 7, "é": 10, None: 447.5 * 3 / 7}
    )


def test_every_shard_is_a_shuffled_sample_of_the_mix(spark, as_on_a_cluster):
    rng = random.Random(2)
    docs_df = documents(
        spark,
        [generate_text(rng, 10) for _ in range(1200)],
        ("hot", "hot", "rare", "unweighted"),
    )

    def collect_mix(df, seed):
        mix = plan_mix(
            df, {"hot": 1, "rare": 1}, min_shards=4, block_words=20, seed=seed
        )
        return tuples(mix.rows(df).select(F.spark_partition_id(), "source", "doc_id"))

    rows = collect_mix(docs_df, 1)
    assert Counter(source for _, source, _ in rows) == {"hot": 600, "rare": 600}
    assert Counter(shard for shard, *_ in rows) == dict.fromkeys(range(4), 300)
    assert all(110 < count < 190 for count in Counter(row[:2] for row in rows).values())
    assert sum(row[1] != next_row[1] for row, next_row in zip(rows, rows[1:])) > 500
    assert collect_mix(docs_df.repartition(5), 1) == rows != collect_mix(docs_df, 2)


def test_mix_accounts_for_all_edge_case_rows(hard_docs, hard_rows):
    mix = plan_mix(hard_docs, {"a": 1, "b": 1, None: 1}, share=2)
    sizes = [(row[0], len(split_words(row[1]))) for row in hard_rows]
    assert_same_rows(
        mix.usage().select("doc_id", "size", "taken"),
        [(*id_and_size, 2 * id_and_size[1]) for id_and_size in sizes],
    )
    assert_same_rows(
        mix.rows(hard_docs),
        [row for row in tuples(hard_docs) if split_words(row[1])] * 2,
    )

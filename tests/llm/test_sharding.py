"""Tests for Hilbert curve indexing, shard invariants and file pruning."""

import zlib
from collections import Counter, defaultdict
from itertools import product

import numpy as np
import pytest

from hirelens.llm import queries
from hirelens.llm.sharding import hilbert_index, read_shards, write_shards
from tests.support import assert_same_rows, read_parquet_records, tuples


def assert_contiguous_positions(assignments: list[tuple[int, int]]) -> None:
    slots_by_shard = defaultdict(list)
    for shard, slot in assignments:
        slots_by_shard[shard].append(slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


@pytest.mark.parametrize("dimensions, bits", [(1, 4), (2, 1), (2, 4), (3, 3), (4, 2)])
def test_hilbert_curve_visits_every_cell_once_in_unit_steps(dimensions, bits):
    cells = np.array(list(product(range(1 << bits), repeat=dimensions)))
    index = hilbert_index(cells, bits)
    assert sorted(index) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(index)], axis=0)).sum(axis=1) == 1).all()


def test_shards_are_balanced_by_bytes_and_contain_all_documents(spark, medium):
    rows = queries.hilbert_shards(spark, medium).collect()
    texts = {
        row["doc_id"]: row["text"].encode()
        for row in read_parquet_records(medium, "documents")
    }
    assert_same_rows(
        [row[:3] for row in rows],
        [(doc_id, len(text) + 16, zlib.crc32(text)) for doc_id, text in texts.items()],
    )
    shard_sizes = np.bincount([row.shard for row in rows], [row.size for row in rows])
    assert len(shard_sizes) == 40 and np.abs(
        shard_sizes - shard_sizes.mean()
    ).max() <= max(row.size for row in rows)
    assert_contiguous_positions([(row.shard, row.slot) for row in rows])


def test_skewed_cell_is_split_evenly_regardless_of_partitioning_and_file_size(
    spark, tmp_path, as_on_a_cluster
):
    docs_df = spark.range(1003).selectExpr(
        "id AS doc_id", "'same' AS text", "if(id % 2 = 0, 0, id) AS x", "'k' AS y"
    )
    write_shards(docs_df, f"{tmp_path}/whole", 7, ["x", "y"], "rows")
    manifest_df = write_shards(
        docs_df.repartition(3),
        f"{tmp_path}/cut",
        7,
        ["x", "y"],
        "rows",
        max_file_bytes=1000,
    )
    assignments = tuples(read_shards(spark, f"{tmp_path}/cut"), "shard", "slot")
    assert set(Counter(shard for shard, _ in assignments).values()) == {143, 144}
    assert max(row.rows for row in manifest_df.collect()) <= 50
    assert_contiguous_positions(assignments)
    assert_same_rows(
        read_shards(spark, f"{tmp_path}/cut"), read_shards(spark, f"{tmp_path}/whole")
    )


def test_filter_on_either_dimension_prunes_most_files(spark, tmp_path):
    docs_df = spark.range(4096).selectExpr(
        "id AS doc_id",
        "'' AS text",
        "pow(id % 64, 3) AS score",
        "date_add(DATE '2026-01-01', int(id div 64)) AS day",
    )
    write_shards(docs_df, str(tmp_path), 64, ["score", "day"])
    for column, bounds in (("score", (0, 7**3)), ("day", ("2026-01-09", "2026-01-16"))):
        filtered_df = read_shards(spark, str(tmp_path), {column: bounds})
        assert len(filtered_df.inputFiles()) == 8
        assert_same_rows(
            filtered_df.select("doc_id"),
            docs_df.filter(docs_df[column].between(*bounds)).select("doc_id"),
        )
    assert read_shards(spark, str(tmp_path), {"score": (-2, -1)}).isEmpty()


def test_edge_case_rows_round_trip(spark, hard_docs, tmp_path):
    write_shards(
        hard_docs.selectExpr("*", "'old' AS shard"),
        str(tmp_path),
        50,
        ["lang", "n_chars", "position"],
    )
    stored_df = read_shards(spark, str(tmp_path))
    assert_same_rows(stored_df.drop("shard", "slot"), hard_docs)
    assert_contiguous_positions(tuples(stored_df, "shard", "slot"))

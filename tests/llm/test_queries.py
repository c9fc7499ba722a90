"""Tests that every corpus query returns one row per input row on edge-case and empty tables."""

import pyarrow.parquet as pq
import pytest

from hirelens.llm import queries
from tests.support import assert_same_rows, tuples

QUERIES = [
    queries.hilbert_shards,
    queries.source_mix,
    queries.benchmark_overlap,
    queries.toxic_segments,
    queries.simhash_groups,
    queries.line_frequency,
    queries.arrow_token_files,
    queries.url_rules,
    queries.secret_spans,
    queries.personal_data_spans,
]


@pytest.fixture
def hard_folder(hard_docs, tmp_path) -> str:
    """Write all four input tables from the same edge-case rows (possibly empty) and return their directory."""
    tables = {
        "documents": hard_docs,
        "labels": hard_docs.drop("toxic").selectExpr(
            "*", "int(n_chars % 2) AS toxic", "int(doc_id % 2) AS quality"
        ),
        "benchmark": hard_docs.filter("text IS NULL OR n_chars < 1000").withColumn(
            "item_id", hard_docs.doc_id
        ),
        "pages": hard_docs.selectExpr(
            "*", "doc_id AS page_id", "'http://' || text AS url"
        ),
    }
    for name, df in tables.items():
        pq.write_table(df.toArrow(), tmp_path / f"{name}.parquet")
    return str(tmp_path)


@pytest.mark.parametrize("query", QUERIES)
def test_returns_one_row_per_input_row(spark, hard_folder, hard_rows, query):
    assert_same_rows(
        [row[:1] for row in tuples(query(spark, hard_folder))],
        [row[:1] for row in hard_rows],
    )

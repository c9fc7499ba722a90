"""Shared helpers for corpus operators: document keys, word counts and Python UDFs over text."""

from collections.abc import Callable, Iterator
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

# Words are delimited by ASCII whitespace, consistent with ``bytes.split()`` on UTF-8 text.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
COPIES_PER_STEP = 1 << 16


def document_key() -> Column:
    """Build the join ``key``, a struct of id and text hash. It is never null, so rows with a null id or text still join."""
    return F.struct(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64("text").alias("text_hash"),
    ).alias("key")


def with_document_key(docs: DataFrame) -> DataFrame:
    """Return each row's ``key`` and the original row nested in a ``doc`` struct to avoid column name collisions."""
    return docs.select(document_key(), F.struct("*").alias("doc"))


def exclude_documents(docs: DataFrame, excluded_df: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` whose ``key`` is not in ``excluded_df``."""
    return (
        with_document_key(docs)
        .join(excluded_df.select("key"), "key", "left_anti")
        .select("doc.*")
    )


def word_count(text: Column | str) -> Column:
    """Return the number of words in ``text``, or 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def replicate_rows(df: DataFrame, count_col: str) -> DataFrame:
    """Repeat each row ``count_col`` times and drop that column. This is the inverse of a grouped count.

    Rows are exploded in two steps, so even billions of copies do not require a large array.
    """
    chunks_df = df.withColumn(
        count_col, F.explode(F.sequence(count_col, F.lit(1), F.lit(-COPIES_PER_STEP)))
    )
    return chunks_df.withColumn(
        count_col,
        F.explode(F.sequence(F.lit(1), F.least(count_col, F.lit(COPIES_PER_STEP)))),
    ).drop(count_col)


def apply_text_udf(
    func: Callable[[str], Any], result_type: str, text: Column | str
) -> Column:
    """Apply ``func`` to each text through an Arrow UDF, passing null as an empty string."""
    spark_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(spark_type)

    def apply(texts: pa.Array) -> pa.Array:
        return pa.array([func(value.as_py() or "") for value in texts], arrow_type)

    return F.arrow_udf(apply, spark_type)(text)


def slice_by_bytes(texts: pa.Array, max_bytes: int) -> Iterator[slice]:
    """Split ``texts`` into contiguous slices, each at most ``max_bytes`` plus the size of its first text."""
    end_offsets = np.cumsum(
        pc.binary_length(texts).fill_null(0).to_numpy(), dtype=np.int64
    )
    start_indices = np.flatnonzero(
        np.diff(end_offsets // max_bytes, prepend=-1)
    ).tolist()
    return map(slice, start_indices, [*start_indices[1:], len(texts)])

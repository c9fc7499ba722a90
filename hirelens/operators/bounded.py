"""Size-checked broadcast helpers, with fallbacks for inputs that exceed the limit."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelens.operators.numbering import number_rows
from hirelens.runtime import estimate_size_bytes

MAX_BROADCAST_ROWS = 100_000
MAX_BROADCAST_BYTES = 32 << 20


def collect_if_small(df: DataFrame, max_rows: int) -> pa.Table | None:
    """Collect ``df`` as an Arrow table, or return None if it has more than ``max_rows`` rows."""
    head = df.limit(max_rows + 1).toArrow()
    return head.combine_chunks() if head.num_rows <= max_rows else None


def is_auto_broadcastable(df: DataFrame) -> bool:
    """Return whether ``df`` is within Spark's auto-broadcast join threshold. Does not trigger a job."""
    return (
        estimate_size_bytes(df)
        <= df._jdf.sparkSession().sessionState().conf().autoBroadcastJoinThreshold()
    )


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast if it fits ``max_rows`` and the byte limit; otherwise leave it to be shuffled.

    Intended for aggregates. The planner cannot tell that they are small, and would shuffle the large
    side on a skewed key before finding out. Stored tables need no hint, as their size is known.
    """
    table = collect_if_small(df, max_rows)
    if table is None or table.nbytes > MAX_BROADCAST_BYTES:
        return df
    return F.broadcast(df.sparkSession.createDataFrame(table, df.schema))


def broadcast_in_parts(df: DataFrame, key: str, max_rows: int) -> Iterator[Broadcast]:
    """Broadcast ``df`` as Arrow tables of at most ``max_rows`` rows each, split by the unique ``key``.

    Yields a single chunk if the whole table fits. Callers make one pass per chunk, so no task holds
    more than one in memory.
    """
    sc = df.sparkSession.sparkContext
    if (table := collect_if_small(df, max_rows)) is not None:
        yield sc.broadcast(table)
        return
    numbered = number_rows(df, [key], "_row")
    for start in range(1, numbered.count() + 1, max_rows):
        chunk = numbered.filter(
            F.col("_row").between(start, start + max_rows - 1)
        ).drop("_row")
        yield sc.broadcast(chunk.toArrow().combine_chunks())

"""Row numbers, running totals and ranks."""

from collections.abc import Sequence
from itertools import accumulate

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hirelens.runtime import checkpoint, create_local_df, materialize

# monotonically_increasing_id() stores the row offset in this many low bits and the partition id in the upper bits.
PARTITION_OFFSET_BITS = 33


def number_rows(rows: DataFrame, order: Sequence[Column | str], name: str) -> DataFrame:
    """Prepend a column ``name`` with consecutive row numbers 1..N in ``order``, which must be unique.

    An unpartitioned window would sort the whole table in one task. Instead, the rows are range-sorted across
    the cluster and numbered within each partition, and only the partition sizes are collected to derive the
    global numbers. The sort is checkpointed first: its range boundaries are sampled, so recomputing it
    after an executor loss could move rows between partitions and leave gaps. The result is sorted by ``order``.
    """
    sorted_df = checkpoint(
        rows.orderBy(*order).withColumn("_slot", F.monotonically_increasing_id())
    )
    partition_id = F.shiftright("_slot", PARTITION_OFFSET_BITS).cast("int")
    partition_sizes = dict(sorted_df.groupBy(partition_id).count().collect())
    partition_starts = accumulate(
        (partition_sizes.get(i, 0) for i in range(max(partition_sizes, default=0))),
        initial=1,
    )
    offsets = np.array(
        [
            start - (i << PARTITION_OFFSET_BITS)
            for i, start in enumerate(partition_starts)
        ],
        np.int64,
    )
    return sorted_df.select(
        (F.col("_slot") + F.lit(offsets)[partition_id]).alias(name), "*"
    ).drop("_slot")


def compute_running_totals(
    rows: DataFrame, order: Sequence[str], *weights: str
) -> tuple[DataFrame, dict[str, int]]:
    """Return ``rows`` with an exclusive running total ``<weight>_before`` for each weight, and the grand totals.

    Rows are range-partitioned by ``order``, which must be unique, and summed within each partition. Only the
    partition sums are collected. The partitions are materialized first: their boundaries are sampled, so
    recomputing them could move rows.
    """
    partitioned = materialize(
        rows.repartitionByRange(*order).withColumn("range", F.spark_partition_id()),
        "ranges",
    )
    totals, offsets = dict.fromkeys(weights, 0), []
    for partition_id, *sums in sorted(
        partitioned.groupBy("range").sum(*weights).collect()
    ):
        offsets.append((partition_id, list(totals.values())))
        totals = {name: totals[name] + value for name, value in zip(weights, sums)}

    window = (
        Window.partitionBy("range")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    running_totals = {
        f"{name}_before": F.col("offsets")[i] + F.sum(name).over(window) - F.col(name)
        for i, name in enumerate(weights)
    }
    offsets_df = F.broadcast(
        create_local_df(rows.sparkSession, offsets, "range int, offsets array<long>")
    )
    return (
        partitioned.join(offsets_df, "range")
        .withColumns(running_totals)
        .drop("range", "offsets"),
        totals,
    )


def top_k(rows: DataFrame, k: int, *order: Column | str) -> DataFrame:
    """Return the first ``k`` rows in ``order``, with a 1-based ``rank`` as the first column.

    Each task keeps only its local top ``k``, and the window runs over just the final ``k`` rows.
    """
    rank = F.row_number().over(Window.orderBy(*order))
    return rows.orderBy(*order).limit(k).select(rank.alias("rank"), "*")


def top_k_per_group(
    rows: DataFrame, group: str, k: int, *order: Column | str
) -> DataFrame:
    """Return the first ``k`` rows of each group in ``order``, with a 1-based ``rank``.

    Spark also applies the limit before the shuffle, so a skewed group shuffles at most ``k`` rows per task.
    """
    rank = F.row_number().over(Window.partitionBy(group).orderBy(*order))
    return rows.withColumn("rank", rank).filter(F.col("rank") <= k)

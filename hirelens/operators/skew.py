"""Skew-resistant joins and windows, for when one key holds a large share of the rows.

A count per key detects the hot keys first, and their rows are salted into buckets that go to different tasks.
If there are no hot keys, a plain join or window is used.
"""

from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hirelens.operators.bounded import is_auto_broadcastable

# Minimum salt bucket size, regardless of table size.
ROWS_PER_SALT_BUCKET = 500
# A key is hot if it exceeds one salt bucket, whose size is the average rows per task divided by this value. This
# caps the number of hot keys at this many per shuffle partition, so they can always be broadcast.
SALT_BUCKETS_PER_TASK = 8
# Enough hash slots that non-hot keys fill each slot to only a small fraction of the salt bucket size.
HASH_SLOTS_PER_SALT_BUCKET = 4


class SaltingPlan(NamedTuple):
    """The ``hot`` keys of a join, if any, and the number of ``rows`` per salt bucket."""

    hot: DataFrame | None = None
    rows: int = ROWS_PER_SALT_BUCKET


def with_group_totals(
    df: DataFrame,
    key: str,
    row_id: str,
    aggs: dict[str, Column],
    rows_per_lane: int = ROWS_PER_SALT_BUCKET,
) -> DataFrame:
    """Add to each row the aggregates ``aggs``, computed over all rows that share its non-null ``key``.

    Non-hot keys use a window. A hot key would overload one task, so its aggregates are precomputed
    and broadcast, and its rows are salted across window partitions.
    """
    agg_struct = F.struct(*[agg.alias(name) for name, agg in aggs.items()])
    rows_per_lane = _compute_salt_bucket_size([df], rows_per_lane)
    key_stats = df.groupBy(key).agg(
        F.count("*").alias("_size"), agg_struct.alias("_known")
    )
    if (
        hot_keys := _broadcast_hot_keys(
            key_stats.filter(F.col("_size") > rows_per_lane)
        )
    ) is None:
        return df.withColumns(
            {name: agg.over(Window.partitionBy(key)) for name, agg in aggs.items()}
        )
    salted_window = Window.partitionBy(key, "_lane")
    agg_cols = {
        name: F.when(F.isnull("_size"), agg.over(salted_window)).otherwise(
            F.col("_known")[name]
        )
        for name, agg in aggs.items()
    }
    salted = df.join(hot_keys, key, "left").withColumn(
        "_lane", _row_salt(row_id, _salt_bucket_count("_size", rows_per_lane))
    )
    return salted.withColumns(agg_cols).drop("_size", "_known", "_lane")


def split_by_hot_keys(df: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows whose non-null ``key`` is rare enough for a plain window, and rows with hot keys.

    Rows are counted by hash slot, so no keys are shuffled. The few keys that collide with a hot key count as hot.
    """
    slot = _row_salt(
        key, F.lit(HASH_SLOTS_PER_SALT_BUCKET * _target_salt_bucket_count(df))
    )
    slot_counts = df.groupBy(slot.alias("_hot_slot")).count()
    if (
        hot_slots := _broadcast_hot_keys(
            slot_counts.filter(
                F.col("count") > _compute_salt_bucket_size([df], ROWS_PER_SALT_BUCKET)
            )
        )
    ) is None:
        return df, df.limit(0)
    is_hot = slot == F.col("_hot_slot")
    return df.join(hot_slots, is_hot, "left_anti"), df.join(
        hot_slots, is_hot, "left_semi"
    )


def salted_left_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    left_id: str | None = None,
    right_id: str | None = None,
    rows_per_lane: int = ROWS_PER_SALT_BUCKET,
    lanes: SaltingPlan | None = None,
) -> DataFrame:
    """Left join on ``key``, salting hot keys. Pass a unique, non-null id column for each side where keys can repeat.

    Each row of a hot key gets one salt for its own side and is replicated for every salt of the other, so any
    two matching rows join exactly once. Adaptive query execution alone is not enough: it never splits the right
    side of a left join, nor a join that follows an aggregate.

    Passing a plan from :func:`plan_batch_salting` as ``lanes`` requires both ids and skips the hot key scan.
    """
    sides = (("_left", left, left_id), ("_right", right, right_id))
    non_unique_sides = {side: df for side, df, row_id in sides if row_id}
    # A broadcast join does not shuffle the left side, so there is no skew to handle.
    if not non_unique_sides or is_auto_broadcastable(right):
        return left.join(right, key, "left")
    hot_keys, rows_per_lane = lanes or _plan_salting(
        non_unique_sides, key, rows_per_lane
    )
    if hot_keys is None:
        return (
            _left_join_salting_nulls(left, right, key, left_id)
            if lanes
            else left.join(right, key, "left")
        )

    def add_salt(
        df: DataFrame, row_id: str | None, this_side: str, other_side: str
    ) -> DataFrame:
        # Treat null as a key here, so that left rows with a null key do not all land in one task.
        with_counts = df.join(
            hot_keys, F.col(key).eqNullSafe(F.col("_hot_key")), "left"
        )
        num_replicas = F.when(F.isnull(key), 1).otherwise(
            _salt_bucket_count(other_side, rows_per_lane)
        )
        return with_counts.select(
            *df.columns,
            _row_salt(
                row_id or key, _salt_bucket_count(this_side, rows_per_lane)
            ).alias(this_side),
            F.explode(F.sequence(F.lit(0), num_replicas - 1)).alias(other_side),
            (num_replicas > 1).alias(f"{this_side}_repeats"),
        )

    left = add_salt(left, left_id, "_left", "_right")
    right = add_salt(right, right_id, "_right", "_left")
    joined = left.join(right, [key, "_left", "_right"], "left")
    if right_id:
        # A replicated left row always has matches, so drop the unmatched copies produced by empty salt buckets.
        joined = joined.filter(~F.col("_left_repeats") | F.isnotnull(right_id))
    return joined.drop("_left", "_right", "_left_repeats", "_right_repeats")


def get_group_size_stats(df: DataFrame, key: str) -> tuple[int, int]:
    """Return the maximum row count per ``key`` and the total row count."""
    max_group_size, total_rows = (
        df.groupBy(key).count().agg(F.max("count"), F.sum("count")).first()
    )
    return max_group_size or 0, total_rows or 0


def plan_batch_salting(
    batch_keys: DataFrame, right: DataFrame, key: str, max_right_group_size: int
) -> SaltingPlan:
    """Plan the salting for joining one of many batches to ``right``.

    ``batch_keys`` holds the key of each batch row. ``right`` has at most ``max_right_group_size`` rows per key and
    is scanned only if a key may be hot. Null keys alone need no salt buckets, as the join already spreads their rows.
    """
    max_group_size, total_rows = get_group_size_stats(batch_keys.dropna(), key)
    if max(max_group_size, max_right_group_size) <= max(
        ROWS_PER_SALT_BUCKET, total_rows // _target_salt_bucket_count(batch_keys)
    ):
        return SaltingPlan()
    plan = _plan_salting(
        {"_left": batch_keys, "_right": right}, key, ROWS_PER_SALT_BUCKET
    )
    return SaltingPlan() if plan.hot is None or plan.hot.dropna().isEmpty() else plan


def _plan_salting(
    sides: dict[str, DataFrame], key: str, min_bucket_size: int
) -> SaltingPlan:
    bucket_size = _compute_salt_bucket_size(list(sides.values()), min_bucket_size)
    return SaltingPlan(_find_hot_join_keys(sides, key, bucket_size), bucket_size)


def _left_join_salting_nulls(
    left: DataFrame, right: DataFrame, key: str, left_id: str
) -> DataFrame:
    """Left join on ``key``, shuffling left rows with a null key by their id and leaving them unmatched."""
    join_key = F.coalesce(key, F.col(left_id).try_cast(left.schema[key].dataType))
    join_condition = (join_key == F.col("_right_key")) & F.isnotnull(key)
    return left.join(
        right.withColumnRenamed(key, "_right_key"), join_condition, "left"
    ).drop("_right_key")


def _target_salt_bucket_count(df: DataFrame) -> int:
    return SALT_BUCKETS_PER_TASK * int(
        df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )


def _compute_salt_bucket_size(tables: list[DataFrame], min_bucket_size: int) -> int:
    """Return the number of rows per salt bucket when ``tables`` are shuffled together."""
    return max(
        min_bucket_size,
        sum(df.count() for df in tables) // _target_salt_bucket_count(tables[0]),
    )


def _find_hot_join_keys(
    sides: dict[str, DataFrame], key: str, rows_per_lane: int
) -> DataFrame | None:
    """Return each ``_hot_key`` with its row count on the sides where it is hot. A side bucketed by key is not shuffled."""
    key_counts = [
        df.groupBy(F.col(key).alias("_hot_key")).count().withColumn("side", F.lit(side))
        for side, df in sides.items()
    ]
    hot_keys = reduce(DataFrame.union, key_counts).filter(
        F.col("count") > rows_per_lane
    )
    side_counts = [
        F.expr(f"max(if(side = '{side}', count, 0)) AS {side}")
        for side in ("_left", "_right")
    ]
    return _broadcast_hot_keys(hot_keys.groupBy("_hot_key").agg(*side_counts))


def _broadcast_hot_keys(hot_keys: DataFrame) -> DataFrame | None:
    """Collect ``hot_keys`` into a broadcast DataFrame, or return None if it is empty."""
    arrow_table = hot_keys.toArrow()
    return (
        F.broadcast(hot_keys.sparkSession.createDataFrame(arrow_table, hot_keys.schema))
        if arrow_table.num_rows
        else None
    )


def _salt_bucket_count(count_col: str, rows_per_lane: int) -> Column:
    """Return the number of salt buckets for a key with ``count_col`` rows, or 1 if the count is null."""
    return F.expr(f"greatest(ceil({count_col} / {rows_per_lane}), 1)")


def _row_salt(row_id: str, lanes: Column) -> Column:
    """Return a row's salt in ``[0, lanes)``. Hashing the row id keeps it deterministic across task retries."""
    return F.pmod(F.xxhash64(row_id), lanes)

"""Exact quantiles for groups of any size.

Spark's ``percentile`` and ``median`` hold all distinct values of a group in one task's memory. Here
duplicate values are first aggregated into counts, the counts are summed into narrow histogram buckets, and
only the buckets that contain a quantile position are sorted. Salaries have few decimal places, so the number
of distinct values in a bucket is bounded by its width rather than by the row count.
"""

from collections.abc import Iterable, Mapping, Sequence
from decimal import Decimal
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Log-scale buckets per factor of e: each is 0.4% wide, and all storable salaries fit in 18,000 of them.
BUCKETS_PER_OCTAVE = 256

MEDIAN = {"median": 0.5}
QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}


def value_counts(
    df: DataFrame,
    group_cols: Sequence[str],
    value: Column | str,
    weight: str | None = None,
) -> DataFrame:
    """Return each group's distinct non-null values as ``value``, with their row count or summed ``weight``."""
    value = F.col(value) if isinstance(value, str) else value
    grouped = df.filter(value.isNotNull()).groupBy(*group_cols, value.alias("value"))
    return grouped.agg((F.sum(weight) if weight else F.count("*")).alias("weight"))


def cube_cells(group_cols: Sequence[str], struct_col: str) -> Column:
    """Return the cube cells that ``struct_col`` belongs to: one per subset of ``group_cols``, with the rest null."""
    choices = [
        (f"{struct_col}.{name} AS {name}", f"NULL AS {name}") for name in group_cols
    ]
    return F.array(
        *[F.expr(f"struct({', '.join(fields)})") for fields in product(*choices)]
    )


def exact_quantiles(
    counts: DataFrame,
    group_cols: Sequence[str],
    quantiles: Mapping[str, float],
    cube: bool = False,
) -> DataFrame:
    """Compute the ``size``, ``mean`` and named quantiles of each group in the output of :func:`value_counts`.

    Quantile p is the value at position p * (size - 1) of the sorted values, interpolated linearly.
    Decimal values give exact decimal quantiles. With ``cube``, there are also subtotal rows for each
    subset of ``group_cols``, with null in the rolled-up columns. Only the buckets are exploded to compute them.
    """
    # A non-nullable bucket column gets no inferred null filter, so every branch below reuses one shuffle of the counts.
    bucketed = counts.selectExpr(
        f"struct({', '.join(group_cols) or 0}) AS _group",
        f"coalesce(int(signum(value) * floor(log1p(abs(value)) * {BUCKETS_PER_OCTAVE})), 0) AS band",
        "value",
        "weight",
    )
    bucket_aggs = F.sum("weight").alias("band_size"), F.expr(
        "sum(value * weight)"
    ).alias("band_total")
    buckets = bucketed.groupBy("_group", "band").agg(*bucket_aggs)
    positions = {
        name: f"({Decimal(str(p)):f}BD * (size - 1))" for name, p in quantiles.items()
    }
    if cube:
        exploded = buckets.withColumn(
            "_cell", F.explode(cube_cells(group_cols, "_group"))
        )
        cell_buckets = exploded.groupBy("_cell", "band").agg(
            F.sum("band_size").alias("band_size"),
            F.sum("band_total").alias("band_total"),
        )
        cell_groups = exploded.select("_cell", "_group", "band")
        target_buckets = _select_quantile_buckets(
            cell_buckets, positions.values()
        ).join(cell_groups, ["_cell", "band"])
    else:
        target_buckets = _select_quantile_buckets(
            buckets.withColumn("_cell", F.col("_group")), positions.values()
        )

    partition_cols = "_cell, band" if cube else "_group, band"
    candidates = bucketed.join(target_buckets, ["_group", "band"]).selectExpr(
        "*",
        f"band_start + sum(weight) OVER (PARTITION BY {partition_cols} ORDER BY value) - 1 AS last",
    )
    quantile_aggs = [
        F.expr(_interpolation_expr(pos)).alias(name) for name, pos in positions.items()
    ]
    stats = candidates.groupBy("_cell", "size").agg(
        F.expr("max(total) / size AS mean"), *quantile_aggs
    )
    return stats.select(
        *[f"_cell.{name}" for name in group_cols], "size", "mean", *quantiles
    )


def _select_quantile_buckets(buckets: DataFrame, positions: Iterable[str]) -> DataFrame:
    """Return the buckets of each cell that contain a value at the floor or ceiling of any of the ``positions``."""
    with_offsets = buckets.selectExpr(
        "*",
        "sum(band_size) OVER (PARTITION BY _cell) AS size",
        "double(sum(band_total) OVER (PARTITION BY _cell)) AS total",
        "sum(band_size) OVER (PARTITION BY _cell ORDER BY band) - band_size AS band_start",
    )
    return with_offsets.filter(
        " OR ".join(
            f"({pos} > band_start - 1 AND {pos} < band_start + band_size)"
            for pos in positions
        )
    )


def _interpolation_expr(position: str) -> str:
    """Build the SQL expression that interpolates linearly between the values on either side of ``position``."""
    lower, upper = (
        f"min(value) FILTER (WHERE last >= {round_fn}({position}))"
        for round_fn in ("floor", "ceil")
    )
    fraction = f"CAST({position} % 1 AS DECIMAL(7, 6))"
    return f"{lower} * (1 - {fraction}) + {upper} * {fraction}"


def median_subquery(df: DataFrame, value: Column | str) -> Column:
    """Return the exact median of a column's non-null values as a scalar subquery."""
    return (
        exact_quantiles(value_counts(df, [], value), [], MEDIAN)
        .select("median")
        .scalar()
    )

"""Hilbert curve sharding, so that a filter on any of several metadata columns can skip most files."""

from collections.abc import Mapping, Sequence
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hirelens.operators.numbering import compute_running_totals
from hirelens.sources import files

RECORD_OVERHEAD_BYTES = 16
MAX_FILE_BYTES = 256 << 20
# A row's position holds the Hilbert index in its high bits. The low bits are a hash that spreads out skewed cells.
POSITION_BITS = 63
MAX_CURVE_BITS = 32
BALANCE_MODES = ("bytes", "rows")


def record_size() -> Column:
    """Return a document's size in bytes: its UTF-8 text length plus a fixed overhead."""
    return (
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
        + RECORD_OVERHEAD_BYTES
    )


def write_shards(
    docs: DataFrame,
    path: str,
    num_shards: int,
    dimensions: Sequence[str],
    balance_by: str = "bytes",
    bits: int = 8,
    max_file_bytes: int = MAX_FILE_BYTES,
) -> DataFrame:
    """Write all rows to the new directory ``path`` with a ``shard`` and a consecutive ``slot``; return the manifest.

    Each of the ``dimensions`` (columns of any orderable type) is quantized into ``2 ** bits`` cells of roughly equal
    row count, with nulls in the first. Rows are sorted by the Hilbert index of their cells, and each shard is a
    contiguous range of that order. ``balance_by`` selects whether shards have equal ``bytes`` (to within one
    document) or equal ``rows`` (to within one row). Ties on the curve are broken by a hash, so a skewed cell can
    span many shards. Only rows with identical id, text and cells are guaranteed to stay together.

    Large shards are split into files of about ``max_file_bytes``, each written by its own task. Boundaries are
    computed on a narrow projection, so the texts are shuffled only once. The manifest has one row per ``file``,
    with its ``shard``, ``rows``, and the minimum (``least``) and maximum (``greatest``) of each dimension.
    """
    if balance_by not in BALANCE_MODES:
        raise ValueError(f"Unknown law {balance_by!r}; choose one of {BALANCE_MODES}")
    if num_shards < 1 or not 0 < bits * len(dimensions) <= MAX_CURVE_BITS:
        raise ValueError(
            f"Ask for at least one shard, and for 1 to {MAX_CURVE_BITS} bits over all dimensions"
        )
    position = _curve_position(docs, dimensions, bits).alias("position")
    boundaries = _plan_file_boundaries(
        docs.select(position, record_size().alias("bytes")),
        num_shards,
        balance_by,
        max_file_bytes,
    )

    assigned = docs.select(position, F.struct("*").alias("doc")).withColumn(
        "run", _lookup_file_assignment(boundaries, "position")
    )
    assigned = assigned.select("position", "doc", "run.*").repartitionById(
        max(boundaries.num_rows, 1), "file_no"
    )
    slot = (
        F.col("first_slot")
        + F.row_number().over(Window.partitionBy("file_no").orderBy("position"))
        - 1
    )
    sharded_doc = (
        F.col("doc").withField("shard", F.col("shard")).withField("slot", F.col("slot"))
    )
    assigned.withColumn("slot", slot).withColumn("doc", sharded_doc).select(
        "doc.*"
    ).write.parquet(files.join(path, "rows"))
    return _write_manifest(docs.sparkSession, path, dimensions)


def read_shards(
    spark: SparkSession, path: str, ranges: Mapping[str, tuple[Any, Any]] | None = None
) -> DataFrame:
    """Read the sharded rows, optionally filtered by ``ranges``, which maps dimensions to inclusive (min, max) bounds.

    Files whose min/max statistics do not overlap the ranges are skipped. Nulls never match a range.
    """
    df = spark.read.parquet(files.join(path, "rows"))
    if not ranges:
        return df
    manifest = spark.read.parquet(files.join(path, "manifest"))
    predicate = F.lit(True)
    for name, (low, high) in ranges.items():
        manifest = manifest.filter(
            (F.col("least")[name] <= high) & (F.col("greatest")[name] >= low)
        )
        predicate &= F.col(name).between(low, high)
    file_paths = [
        files.join(path, "rows", name) for (name,) in manifest.select("file").collect()
    ]
    return (
        spark.read.schema(df.schema).parquet(*file_paths).filter(predicate)
        if file_paths
        else df.limit(0)
    )


def hilbert_index(cells: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert index of each row of ``cells``, whose coordinates have ``bits`` bits (Skilling, 2004)."""
    axes = cells.T.astype(np.int64)
    for level in range(bits - 1, 0, -1):
        low_mask = (1 << level) - 1
        for axis in axes:
            upper_half = (axis >> level & 1).astype(bool)
            swap_mask = np.where(upper_half, 0, (axes[0] ^ axis) & low_mask)
            axis ^= swap_mask
            axes[0] ^= np.where(upper_half, low_mask, swap_mask)
    # Interleaved level by level, the bits now form the Gray code of the index.
    index = np.zeros(len(cells), np.int64)
    for level in reversed(range(bits)):
        for axis in axes:
            index = index << 1 | (index ^ axis >> level) & 1
    return index


def _curve_position(docs: DataFrame, dimensions: Sequence[str], bits: int) -> Column:
    def compute_hilbert_index(cells: pa.Array) -> pa.Array:
        return pa.array(
            hilbert_index(cells.flatten().to_numpy().reshape(-1, len(dimensions)), bits)
        )

    index = F.arrow_udf(compute_hilbert_index, "long")(
        F.array(*_quantize_dimensions(docs, dimensions, bits))
    )
    hash_bits = POSITION_BITS - bits * len(dimensions)
    return F.shiftleft(index, hash_bits) + F.shiftrightunsigned(
        F.xxhash64("doc_id", "text"), 64 - hash_bits
    )


def _quantize_dimensions(
    docs: DataFrame, dimensions: Sequence[str], bits: int
) -> list[Column]:
    """Return each dimension's cell index, from the exact midrank of its value. Collects at most one value per cell."""
    value_cols = [f"value_{axis}" for axis in range(len(dimensions))]
    per_axis = (
        docs.select(*dimensions)
        .toDF(*value_cols)
        .withColumn("axis", F.explode(F.lit(list(range(len(value_cols))))))
    )
    axis_values = [
        F.when(F.col("axis") == axis, F.col(name)).alias(name)
        for axis, name in enumerate(value_cols)
    ]
    ranked, totals = compute_running_totals(
        per_axis.groupBy("axis", *axis_values).count(), ["axis", *value_cols], "count"
    )
    num_rows = max(totals["count"] // len(value_cols), 1)
    cell = F.expr(
        f"(2 * (count_before - axis * {num_rows}L) + count) * {1 << bits} div {2 * num_rows}"
    ).alias("cell")
    lower_bounds = (
        ranked.groupBy("axis", cell)
        .agg(*[F.min(name).alias(name) for name in value_cols])
        .collect()
    )
    return [
        _find_cell_index(
            F.col(dimension),
            sorted(
                (row.cell, row[name]) for row in lower_bounds if row[name] is not None
            ),
        )
        for dimension, name in zip(dimensions, value_cols)
    ]


def _find_cell_index(value: Column, lower_bounds: list[tuple[int, Any]]) -> Column:
    """Binary search for the last cell whose lower bound is at most ``value``. Return 0 if there is none."""
    if not lower_bounds:
        return F.lit(0)
    cells, bounds = zip(*lower_bounds)
    bounds = F.lit(list(bounds))
    steps = F.lit([1 << power for power in reversed(range(len(cells).bit_length()))])
    insertion_point = F.aggregate(
        steps,
        F.lit(0),
        lambda idx, step: F.when(
            F.get(bounds, idx + step - 1) <= value, idx + step
        ).otherwise(idx),
    )
    return F.lit(np.array([0, *cells], np.int32))[insertion_point]


def _plan_file_boundaries(
    sizes: DataFrame, num_shards: int, balance_by: str, max_file_bytes: int
) -> pa.Table:
    """Return one row per file, in curve order, with its start ``position``, ``shard`` and ``first_slot``."""
    per_position = sizes.groupBy("position").agg(
        F.sum("bytes").alias("bytes"), F.count("*").alias("rows")
    )
    ranked, totals = compute_running_totals(per_position, ["position"], *BALANCE_MODES)
    doubled_midpoint = f"CAST(2 * {balance_by}_before + {balance_by} AS DECIMAL(20))"
    per_file = ranked.groupBy(
        F.expr(
            f"int({doubled_midpoint} * {num_shards} div {2 * max(totals[balance_by], 1)})"
        ).alias("shard"),
        F.expr(f"bytes_before div {max_file_bytes}").alias("stretch"),
    )
    boundaries = per_file.agg(
        F.min("position").alias("position"), F.min("rows_before").alias("rank")
    ).toArrow()
    position, shard, rank = (
        boundaries.sort_by("position")[name].to_numpy()
        for name in ("position", "shard", "rank")
    )
    return pa.table(
        {
            "position": position,
            "shard": shard,
            "first_slot": rank - rank[np.searchsorted(shard, shard)],
        }
    )


def _lookup_file_assignment(boundaries: pa.Table, position_col: str) -> Column:
    starts, shards, slots = (column.to_numpy() for column in boundaries.columns)

    def assign_files(positions: pa.Array) -> pa.Array:
        idx = (
            np.searchsorted(starts, positions.to_numpy(), side="right").astype(np.int32)
            - 1
        )
        return pa.StructArray.from_arrays(
            [idx, shards[idx], slots[idx]], ["file_no", "shard", "first_slot"]
        )

    return F.arrow_udf(assign_files, "file_no int, shard int, first_slot long")(
        position_col
    )


def _write_manifest(
    spark: SparkSession, path: str, dimensions: Sequence[str]
) -> DataFrame:
    df = read_shards(spark, path)
    file_name = F.substring_index(F.input_file_name(), "/", -1).alias("file")
    min_max_stats = [
        F.struct(
            *[agg_fn(F.col("values")[name]).alias(name) for name in dimensions]
        ).alias(stat_name)
        for stat_name, agg_fn in (("least", F.min), ("greatest", F.max))
    ]
    per_file = df.select(
        file_name, "shard", F.struct(*dimensions).alias("values")
    ).groupBy("file", "shard")
    per_file.agg(F.count("*").alias("rows"), *min_max_stats).write.parquet(
        files.join(path, "manifest")
    )
    return spark.read.parquet(files.join(path, "manifest"))

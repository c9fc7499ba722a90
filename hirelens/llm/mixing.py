"""Mix sources to target weights using a multivariate hypergeometric splitting tree.

Each source is treated as a stream of words: its documents in seeded order, repeated every epoch. The stream is cut off
at the source's target and split into blocks, and the block count is the source's quota. A binary tree over the output
shards splits the quotas: at each node, one multivariate hypergeometric draw determines how many blocks of each source
go to the left child. This is equivalent to a global shuffle of all blocks and keeps the quotas exact. Draws
are seeded per node, so each shard computes its own path through the tree independently (Sanders et al., 2018).
"""

from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirelens.llm.documents import (
    document_key,
    with_document_key,
    replicate_rows,
    word_count,
)
from hirelens.operators.bounded import collect_if_small
from hirelens.operators.numbering import compute_running_totals
from hirelens.runtime import materialize

# Bounded because every tree node stores one count per source.
MAX_SOURCES = 1_000_000
# NumPy's sampler requires fewer than 10**9 items, so the block size is increased if a mix would exceed this limit.
MAX_BLOCKS = 900_000_000
MAX_SHARD_WORDS = 1 << 25

Weights = Mapping[str | None, float]


@dataclass(frozen=True)
class MixPlan:
    """A sampling plan. ``ledger`` has one row per distinct input row, and ``draws`` has one per sampled occurrence."""

    ledger: DataFrame
    draws: DataFrame
    shards: int

    def usage(self) -> DataFrame:
        """Return each input row's ``doc_id``, ``size``, words ``taken``, and ``source`` with its ``source_size`` and ``target``."""
        draw_counts_df = self.draws.groupBy("unit").agg(F.count("*").alias("times"))
        return replicate_rows(
            self.ledger.join(draw_counts_df, "unit", "left"), "copies"
        ).selectExpr(
            "unit.key.doc_id",
            "size",
            "source_size",
            "target",
            "size * coalesce(times, 0) AS taken",
            "unit.source",
        )

    def rows(self, docs: DataFrame) -> DataFrame:
        """Return the sampled rows of ``docs``, once per draw, with one randomly ordered partition per shard."""
        keyed_df = with_document_key(docs).select(
            F.struct("key", F.col("doc.source").alias("source")).alias("unit"), "doc"
        )
        sampled_df = keyed_df.join(self.draws, "unit").repartitionById(
            self.shards, "shard"
        )
        return sampled_df.sortWithinPartitions("turn").select("doc.*")


def plan_mix(
    docs: DataFrame,
    weights: Weights | Callable[[list[str | None]], Weights],
    share: float = 1.0,
    max_epochs: float = 2.0,
    min_shards: int = 16,
    block_words: int = 2048,
    seed: int = 42,
) -> MixPlan:
    """Plan a mix with a budget of ``share`` times the word count of ``docs``, allocated across sources by ``weights``.

    ``weights`` may be a callable, which receives the source names in code point order with null last. Sources
    without a weight are excluded. Each target is capped at ``max_epochs`` times the source's word count; see
    :func:`allocate_budget`.

    Documents are never split, so each source meets its target to within half a document, usually a short one.
    Within a source, sample counts differ by at most one. Documents with no words are never sampled, and
    rows with the same id, text and source are sampled together. The shard count is raised above ``min_shards`` if
    shards would otherwise be too large.
    """
    units_df = docs.groupBy(
        F.struct(document_key(), "source").alias("unit"),
        word_count("text").alias("size"),
    ).count()
    units_df = materialize(
        units_df.selectExpr("unit", "size", "count AS copies", "size * count AS words"),
        "units",
    )
    source_plan = _build_source_plan(units_df, weights, share, max_epochs)
    targets = source_plan["target"].to_numpy()

    source_plan_df = F.broadcast(docs.sparkSession.createDataFrame(source_plan))
    units_df = units_df.join(
        source_plan_df, F.col("unit.source").eqNullSafe(F.col("name"))
    ).drop("name")
    offsets_df, _ = compute_running_totals(
        units_df.withColumn("place", _stream_position(seed)),
        ["source_no", "place", "unit"],
        "words",
    )
    ledger_df = offsets_df.selectExpr(
        "unit",
        "copies",
        "size",
        "source_no",
        "source_size",
        "target",
        "words_before - start + words / 2 AS middle",
    )
    ledger_df = materialize(ledger_df, "ledger")

    block_words = max(block_words, int(targets.sum() / MAX_BLOCKS) + 1)
    shards = max(min_shards, int(targets.sum() / MAX_SHARD_WORDS) + 1)
    assign_blocks = partial(
        _assign_shard_blocks,
        np.ceil(targets / block_words).astype(np.int64),
        shards,
        seed,
    )
    blocks_df = docs.sparkSession.range(shards).mapInArrow(
        assign_blocks, "source_no long, block long, shard int"
    )
    # In each epoch, a document is assigned to the block that contains its middle word.
    samples_df = ledger_df.filter("size > 0 AND middle < target").selectExpr(
        "*", "explode(sequence(0, ceil((target - middle) / source_size) - 1)) AS epoch"
    )
    samples_df = samples_df.withColumn(
        "block", F.expr(f"floor((epoch * source_size + middle) / {block_words})")
    )
    # Force a sort-merge join: the planner estimates only one row per shard for blocks_df and would broadcast it.
    draws_df = samples_df.join(blocks_df.hint("merge"), ["source_no", "block"])
    return MixPlan(
        ledger_df,
        draws_df.selectExpr(
            "unit", "epoch", "shard", f"xxhash64({seed}, unit, epoch) AS turn"
        ),
        shards,
    )


def allocate_budget(
    sizes: np.ndarray, weights: np.ndarray, budget: float, max_epochs: float
) -> np.ndarray:
    """Allocate ``budget`` by weight, capping each source at ``max_epochs`` times its size and redistributing the excess."""
    caps = np.where(weights > 0, max_epochs * sizes, 0.0)
    is_capped = caps == 0
    while not is_capped.all():
        targets = np.where(
            is_capped,
            caps,
            (budget - caps[is_capped].sum()) * weights / weights[~is_capped].sum(),
        )
        if not (targets > caps).any():
            return targets
        is_capped |= targets > caps
    return caps


def shard_quotas(
    quotas: np.ndarray, shard: int, shards: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the per-source block counts assigned to all preceding shards and to ``shard`` itself."""
    total_blocks = int(quotas.sum())
    offsets = np.zeros_like(quotas)
    low, high = 0, shards
    while high - low > 1 and quotas.any():
        mid = (low + high) // 2
        left_capacity = total_blocks * mid // shards - total_blocks * low // shards
        left_quotas = np.random.default_rng(
            [seed, low, high]
        ).multivariate_hypergeometric(quotas, left_capacity)
        if shard < mid:
            quotas, high = left_quotas, mid
        else:
            offsets = offsets + left_quotas
            quotas = quotas - left_quotas
            low = mid
    return offsets, quotas


def _stream_position(seed: int) -> Column:
    """Return a document's sort key within its source's stream. The final, partial epoch is cut off near key 0.

    A uniform draw gives every document the same probability of a negative key: the fraction of that epoch in the target.
    Scaling by length preserves the sign but moves long documents away from the cutoff, so short ones fill the remainder.
    """
    uniform_draw = F.xxhash64(F.lit(seed), "unit") / 2.0**64 + 0.5
    return (uniform_draw - F.try_divide("target", "source_size") % 1) * F.col("words")


def _build_source_plan(
    units_df: DataFrame,
    weights: Weights | Callable[[list[str | None]], Weights],
    share: float,
    max_epochs: float,
) -> pa.Table:
    """Return one row per source, in stream order, with its size, global word offset (``start``) and target."""
    source_stats = collect_if_small(
        units_df.groupBy("unit.source").agg(F.sum("words").alias("size")), MAX_SOURCES
    )
    if source_stats is None:
        raise ValueError(
            f"A mix weighs at most {MAX_SOURCES} sources; group them first"
        )
    source_stats = source_stats.sort_by("source", null_placement="at_end")
    names = source_stats["source"].to_pylist()
    sizes = source_stats["size"].to_numpy()
    weights, budget = (
        weights(list(names)) if callable(weights) else weights
    ), share * sizes.sum()
    targets = allocate_budget(
        sizes,
        np.array([weights.get(name, 0) for name in names], float),
        budget,
        max_epochs,
    )
    return pa.table(
        {
            "name": source_stats["source"],
            "source_no": np.arange(len(names)),
            "source_size": sizes,
            "start": np.cumsum(sizes) - sizes,
            "target": targets,
        }
    )


def _assign_shard_blocks(
    quotas: np.ndarray, shards: int, seed: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the blocks for each shard. Shards receive disjoint ranges of each source's block permutation."""
    # A stride coprime with the quota visits every block exactly once.
    strides, shifts = np.random.default_rng(seed).integers(
        np.maximum(quotas, 1), size=(2, len(quotas))
    )
    while (not_coprime := np.gcd(strides, np.maximum(quotas, 1)) > 1).any():
        strides += not_coprime
    for batch in batches:
        for shard in batch["id"].to_pylist():
            offsets, counts = shard_quotas(quotas, shard, shards, seed)
            source_ids = np.repeat(np.arange(len(counts)), counts)
            positions = (
                np.arange(len(source_ids))
                + (offsets + counts - np.cumsum(counts))[source_ids]
            )
            block_ids = (positions * strides[source_ids] + shifts[source_ids]) % quotas[
                source_ids
            ]
            yield pa.record_batch(
                {
                    "source_no": source_ids,
                    "block": block_ids,
                    "shard": np.full(len(block_ids), shard, np.int32),
                }
            )

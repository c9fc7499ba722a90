"""Skill co-occurrence counts across jobs.

A basket is the array of one job's skill ids, so its length is bounded by the skill dimension. Skill
pairs are never exploded into rows. Each task converts a block of baskets into one job bitmap per
skill and counts co-occurrences by intersecting bitmaps, so only the partial counts are shuffled.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelens.runtime import register_pickle_by_value

register_pickle_by_value(__name__)

JOBS_PER_BLOCK = 200_000
# A block is split in half when its jobs x skills bitmap exceeds this many bits (64 MB).
MAX_BLOCK_BITS = 1 << 29


def filter_known_pairs(skills: DataFrame, pairs: DataFrame) -> DataFrame:
    """Return the ``pairs`` whose ``skill_id`` exists in ``skills``."""
    return pairs.join(skills, "skill_id", "left_semi")


def build_skill_baskets(pairs: DataFrame) -> DataFrame:
    """Group ``pairs`` by ``job_id`` and collect the skill ids into a sorted ``basket`` array."""
    return pairs.groupBy("job_id").agg(
        F.sort_array(F.collect_list("skill_id")).alias("basket")
    )


def count_cooccurrences(baskets: DataFrame) -> DataFrame:
    """Return the ``job_count`` for each pair of skill ids ``a`` < ``b`` that co-occur in a basket."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for skills, bitmaps in _iter_bitmap_blocks(batches):
            yield _count_pairs(skills, bitmaps)

    partial_counts = baskets.select("basket").mapInArrow(
        count_partition, "a long, b long, job_count long"
    )
    return partial_counts.groupBy("a", "b").agg(F.sum("job_count").alias("job_count"))


def _iter_bitmap_blocks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    block = []
    for batch in batches:
        block.append(batch.column(0))
        if sum(map(len, block)) >= JOBS_PER_BLOCK:
            yield from _build_bitmaps(pa.concat_arrays(block))
            block = []
    if block:
        yield from _build_bitmaps(pa.concat_arrays(block))


def _build_bitmaps(baskets: pa.ListArray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the sorted skill ids in ``baskets`` and a bitmap per skill, with one bit per basket."""
    skill_ids = baskets.flatten()
    skills = np.sort(pc.unique(skill_ids).to_numpy())
    if len(skills) * len(baskets) > MAX_BLOCK_BITS and len(baskets) > 64:
        yield from _build_bitmaps(baskets[: len(baskets) // 2])
        yield from _build_bitmaps(baskets[len(baskets) // 2 :])
        return
    num_words = -(-len(baskets) // 64)
    word, bit = np.divmod(pc.list_parent_indices(baskets).to_numpy(), 64)
    bitmaps = np.zeros(len(skills) * num_words, np.uint64)
    np.bitwise_or.at(
        bitmaps,
        np.searchsorted(skills, skill_ids.to_numpy()) * num_words + word,
        1 << bit.astype(np.uint64),
    )
    yield skills, bitmaps.reshape(len(skills), num_words)


def _count_pairs(skills: np.ndarray, bitmaps: np.ndarray) -> pa.RecordBatch:
    pair_counts = [np.empty((3, 0), np.int64)]
    for next_idx, (skill, bitmap) in enumerate(zip(skills, bitmaps), 1):
        word_idx = np.flatnonzero(bitmap)
        counts = np.bitwise_count(
            bitmaps[next_idx:].take(word_idx, axis=1) & bitmap[word_idx]
        ).sum(axis=1, dtype=np.int64)
        nonzero = np.flatnonzero(counts)
        pair_counts.append(
            np.stack(
                [
                    np.full(len(nonzero), skill),
                    skills[next_idx + nonzero],
                    counts[nonzero],
                ]
            )
        )
    return pa.record_batch(
        list(np.concatenate(pair_counts, axis=1)), ["a", "b", "job_count"]
    )

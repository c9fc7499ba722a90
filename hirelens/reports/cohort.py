"""Job market fit reports for a cohort of candidates.

Joining candidates to jobs on skill would approach a cross join, because a few skills appear in most
rows on both sides. Instead, the cohort is broadcast in size-checked chunks. Each task counts matches
for a batch of jobs in memory and emits only partial aggregates or its local top-k jobs.
"""

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelens.functions.numbers import percent
from hirelens.operators.baskets import filter_known_pairs, build_skill_baskets
from hirelens.operators.bounded import broadcast_if_small, broadcast_in_parts
from hirelens.operators.numbering import top_k_per_group
from hirelens.reports.fit import MIN_COVERAGE
from hirelens.runtime import register_pickle_by_value
from hirelens.schemas import StarSchema

register_pickle_by_value(__name__)

CANDIDATES_PER_PASS = 50_000
# Number of candidates scored at a time against a batch of jobs. Bounds memory usage per task.
CANDIDATES_PER_TILE = 256

# Takes a batch of jobs, the candidate IDs, and a jobs-by-candidates matrix of matched skill counts.
BatchSummarizer = Callable[[pa.RecordBatch, np.ndarray, np.ndarray], pa.RecordBatch]


def cohort_qualification_rate(
    star: StarSchema,
    cohort: DataFrame,
    min_coverage: float = MIN_COVERAGE,
    candidates_per_pass: int = CANDIDATES_PER_PASS,
) -> DataFrame:
    """Return the count and percentage of jobs each candidate qualifies for, per job category.

    Jobs with the same category and skills are grouped and scored once.
    """

    def count_by_category(
        jobs: pa.RecordBatch, candidates: np.ndarray, match_counts: np.ndarray
    ) -> pa.RecordBatch:
        basket_sizes = _get_basket_sizes(jobs)[:, None]
        qualifies = (match_counts / np.maximum(basket_sizes, 1) >= min_coverage) | (
            basket_sizes == 0
        )
        categories = pc.dictionary_encode(jobs["job_category"], null_encoding="encode")
        category_codes = categories.indices.to_numpy()
        # Floats make the matrix multiplication fast and represent these integer counts exactly.
        weights = (
            np.eye(len(categories.dictionary))[:, category_codes]
            * jobs["count"].to_numpy()
        )
        totals = weights.sum(axis=1).astype(np.int64)
        qualified_counts = weights @ qualifies
        category_idx, candidate_idx = np.indices(qualified_counts.shape).reshape(2, -1)
        return pa.record_batch(
            {
                "candidate_id": candidates[candidate_idx],
                "job_category": categories.dictionary.take(category_idx),
                "total": totals[category_idx],
                "qualifies": qualified_counts.ravel().astype(np.int64),
            }
        )

    baskets = build_skill_baskets(filter_known_pairs(star.skills, star.pairs))
    jobs = (
        star.jobs.join(baskets, "job_id", "left")
        .groupBy("job_category", "basket")
        .count()
    )
    schema = "candidate_id long, job_category string, total long, qualifies long"
    partial_counts = _score_candidates(
        jobs,
        _build_candidate_baskets(cohort, star.skills),
        count_by_category,
        schema,
        candidates_per_pass,
    )
    counts = partial_counts.groupBy("candidate_id", "job_category").agg(
        F.sum("total").alias("total"), F.sum("qualifies").alias("qualifies")
    )
    return counts.withColumn("fit_pct", percent("qualifies", "total", 1))


def cohort_best_jobs(
    star: StarSchema,
    cohort: DataFrame,
    k: int = 10,
    min_coverage: float = MIN_COVERAGE,
    candidates_per_pass: int = CANDIDATES_PER_PASS,
) -> DataFrame:
    """Return each candidate's top ``k`` jobs by skill coverage.

    Jobs with no skills or with coverage below ``min_coverage`` are excluded. Ties are broken by most
    matched skills, then by lowest job ID.
    """

    def select_top_jobs(
        jobs: pa.RecordBatch, candidates: np.ndarray, match_counts: np.ndarray
    ) -> pa.RecordBatch:
        job_ids = jobs["job_id"].to_numpy()
        basket_sizes = _get_basket_sizes(jobs)
        coverage = match_counts / basket_sizes[:, None]
        kth = max(len(job_ids) - k, 0)
        job_idx, candidate_idx = np.nonzero(
            coverage
            >= np.maximum(np.partition(coverage, kth, axis=0)[kth], min_coverage)
        )
        order = np.lexsort(
            (
                job_ids[job_idx],
                -match_counts[job_idx, candidate_idx],
                -coverage[job_idx, candidate_idx],
                candidate_idx,
            )
        )
        rank = np.arange(len(order)) - np.searchsorted(
            candidate_idx[order], candidate_idx[order]
        )
        job_idx = job_idx[order[rank < k]]
        candidate_idx = candidate_idx[order[rank < k]]
        return pa.record_batch(
            {
                "candidate_id": candidates[candidate_idx],
                "job_id": job_ids[job_idx],
                "skill_count": basket_sizes[job_idx],
                "matched_count": match_counts[job_idx, candidate_idx].astype(np.int64),
                "coverage": coverage[job_idx, candidate_idx],
            }
        )

    jobs = build_skill_baskets(filter_known_pairs(star.skills, star.pairs)).join(
        star.jobs.select("job_id"), "job_id"
    )
    schema = "candidate_id long, job_id long, skill_count long, matched_count long, coverage double"
    partial_top_jobs = _score_candidates(
        jobs,
        _build_candidate_baskets(cohort, star.skills),
        select_top_jobs,
        schema,
        candidates_per_pass,
    )
    top_jobs = top_k_per_group(
        partial_top_jobs,
        "candidate_id",
        k,
        F.desc("coverage"),
        F.desc("matched_count"),
        "job_id",
    )
    return star.jobs.join(broadcast_if_small(top_jobs), "job_id").select(
        "candidate_id",
        "rank",
        "job_id",
        "job_title",
        "company",
        "skill_count",
        "matched_count",
        "coverage",
    )


def _build_candidate_baskets(cohort: DataFrame, skills: DataFrame) -> DataFrame:
    """Return every ``candidate_id`` with a ``basket`` of skill IDs, matched on exact skill name."""
    candidate_skills = cohort.join(skills, "skill_name", "left")
    return candidate_skills.groupBy("candidate_id").agg(
        F.collect_set("skill_id").alias("basket")
    )


def _score_candidates(
    jobs: DataFrame,
    candidates: DataFrame,
    summarize: BatchSummarizer,
    schema: str,
    chunk_size: int,
) -> DataFrame:
    def score_chunk(chunk: Broadcast) -> DataFrame:
        def score_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for tile in chunk.value.to_batches(CANDIDATES_PER_TILE):
                    yield summarize(
                        batch,
                        tile["candidate_id"].to_numpy(),
                        _count_skill_matches(batch, tile),
                    )

        return jobs.mapInArrow(score_batches, schema)

    return reduce(
        DataFrame.union,
        map(score_chunk, broadcast_in_parts(candidates, "candidate_id", chunk_size)),
    )


def _count_skill_matches(
    jobs: pa.RecordBatch, candidates: pa.RecordBatch
) -> np.ndarray:
    """Return a jobs-by-candidates matrix of matched skill counts."""
    encoded_skills = pc.dictionary_encode(candidates["basket"].flatten())
    # The extra last row is an all-zero sentinel for skills that none of these candidates has.
    has_skill = np.zeros(
        (len(encoded_skills.dictionary) + 1, len(candidates)), np.uint8
    )
    has_skill[
        encoded_skills.indices.to_numpy(),
        pc.list_parent_indices(candidates["basket"]).to_numpy(),
    ] = 1
    job_skill_idx = pc.index_in(
        jobs["basket"].flatten(), encoded_skills.dictionary
    ).fill_null(len(encoded_skills.dictionary))
    return _sum_row_segments(
        has_skill[job_skill_idx.to_numpy()], _get_basket_sizes(jobs)
    )


def _get_basket_sizes(batch: pa.RecordBatch) -> np.ndarray:
    return (
        pc.list_value_length(batch["basket"]).fill_null(0).to_numpy().astype(np.int64)
    )


def _sum_row_segments(matrix: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the column sums of consecutive row segments with the given ``lengths``, which may be zero."""
    sums = np.zeros((len(lengths), matrix.shape[1]), np.int32)
    non_empty = lengths > 0
    sums[non_empty] = np.add.reduceat(
        matrix, (lengths.cumsum() - lengths)[non_empty], axis=0, dtype=np.int32
    )
    return sums

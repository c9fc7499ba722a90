"""Cluster jobs into role families by their required skills, ignoring titles.

Jobs are encoded as binary skill vectors and clustered with k-means. Identical vectors become one weighted point.
K-means on binary vectors is sensitive to initialization, so the best of several restarts is used.
"""

from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelens.models.features import fit_encoder
from hirelens.operators.baskets import build_skill_baskets
from hirelens.operators.bounded import broadcast_if_small
from hirelens.operators.sampling import DEFAULT_SEED
from hirelens.runtime import checkpoint, run_concurrently

NUM_RESTARTS = 4
MAX_ITERATIONS = 200
# A run has converged once no centroid moves further than this in one iteration.
CONVERGENCE_TOLERANCE = 0.02
JOBS_PER_TASK = 100_000


def cluster_jobs_by_skills(
    pairs: DataFrame,
    k: int = 8,
    seed: int = DEFAULT_SEED,
    max_passes: int = MAX_ITERATIONS,
) -> DataFrame:
    """Return ``skill_count``, a ``cluster_id`` below ``k`` and ``distance`` for each job that has skills.

    ``distance`` is the squared distance to the centroid of the job's final cluster, so it measures how typical
    the job is. Results are deterministic for the same pairs and seed, regardless of partitioning. Raises
    ``RuntimeError`` if no restart converges within ``max_passes`` iterations.
    """
    columns = (
        "job_id",
        "bigint(size(basket)) AS skill_count",
        "array_distinct(basket) AS basket",
    )
    baskets = checkpoint(build_skill_baskets(pairs).selectExpr(*columns))
    baskets = baskets.withColumn("tokens", F.col("basket").cast("array<string>"))
    if num_jobs := baskets.count():
        encoder = fit_encoder(baskets)
        model = _fit_best_kmeans(
            _build_weighted_points(baskets, encoder, num_jobs), k, seed, max_passes
        )
        assignments = model.transform(encoder.transform(baskets))
    else:
        assignments = baskets.withColumn("cluster_id", F.lit(0))

    job_skills = assignments.withColumn("skill_id", F.explode("basket"))
    with_centroids = job_skills.join(
        broadcast_if_small(_compute_centroids(assignments)), ["cluster_id", "skill_id"]
    )
    # For a binary vector x and centroid m, the squared distance is |m|^2 plus 1 - 2 * m_i for each skill i in x.
    distance = F.expr("greatest(max(norm) + sum(1 - 2 * share), 0) AS distance")
    return with_centroids.groupBy("job_id", "skill_count", "cluster_id").agg(distance)


def _build_weighted_points(
    baskets: DataFrame, encoder: CountVectorizerModel, num_jobs: int
) -> DataFrame:
    """Encode and count distinct baskets. Partitioning and order are deterministic, as k-means seeds by position."""
    basket_counts = (
        baskets.groupBy("tokens")
        .count()
        .repartition(-(-num_jobs // JOBS_PER_TASK), "tokens")
    )
    return checkpoint(
        encoder.transform(basket_counts.sortWithinPartitions("tokens")).select(
            "features", "count"
        )
    )


def _fit_best_kmeans(
    points: DataFrame, k: int, seed: int, max_passes: int
) -> KMeansModel:
    kmeans = partial(
        KMeans,
        k=k,
        weightCol="count",
        predictionCol="cluster_id",
        tol=CONVERGENCE_TOLERANCE,
    )
    fit_tasks = [
        partial(kmeans(maxIter=max_passes + 1, seed=seed + restart).fit, points)
        for restart in range(NUM_RESTARTS)
    ]
    converged = [
        model
        for model in run_concurrently(points.sparkSession, *fit_tasks)
        if model.summary.numIter <= max_passes
    ]
    if not converged:
        raise RuntimeError(
            f"The role families did not settle within {max_passes} passes"
        )
    return min(converged, key=lambda model: model.summary.trainingCost)


def _compute_centroids(assignments: DataFrame) -> DataFrame:
    """Return the ``share`` of each cluster's jobs that list each skill, and the centroid's squared ``norm``."""
    job_skills = assignments.select(
        "cluster_id", F.posexplode("basket").alias("place", "skill_id")
    )
    # Each job has exactly one skill at position 0, so those counts sum to the cluster size.
    counts = job_skills.groupBy("cluster_id", "skill_id").agg(
        F.count("*").alias("jobs"), F.expr("count_if(place = 0) AS firsts")
    )
    centroids = counts.selectExpr(
        "cluster_id",
        "skill_id",
        "jobs / sum(firsts) OVER (PARTITION BY cluster_id) AS share",
    )
    return centroids.selectExpr(
        "*", "sum(share * share) OVER (PARTITION BY cluster_id) AS norm"
    )

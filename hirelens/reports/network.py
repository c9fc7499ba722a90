"""Skill co-occurrence reports. Job-skill pairs with no match in the skill dimension are ignored."""

import math
from fractions import Fraction

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelens.functions.numbers import row_count_subquery
from hirelens.operators.baskets import (
    filter_known_pairs,
    count_cooccurrences,
    build_skill_baskets,
)
from hirelens.operators.bounded import broadcast_if_small
from hirelens.operators.graphs import pagerank
from hirelens.reports.demand import get_top_demanded_skills, count_jobs_per_skill
from hirelens.runtime import checkpoint, create_local_df


def skill_cooccurrence(
    skills: DataFrame, job_skills: DataFrame, k: int = 10
) -> DataFrame:
    """Return the symmetric co-occurrence matrix of the top ``k`` skills as job counts, with a zero diagonal."""
    top_skills = broadcast_if_small(get_top_demanded_skills(skills, job_skills, k))
    pair_counts = count_cooccurrences(
        build_skill_baskets(filter_known_pairs(top_skills, job_skills))
    )
    matrix_columns = top_skills.selectExpr(
        "collect_list(struct(skill_id AS other_id, skill_name AS skill_b))"
    ).scalar()
    matrix_cells = (
        top_skills.withColumn("columns", matrix_columns)
        .select("*", F.inline("columns"))
        .selectExpr(
            "skill_name AS skill_a",
            "skill_b",
            "least(skill_id, other_id) AS a",
            "greatest(skill_id, other_id) AS b",
        )
    )
    return matrix_cells.join(pair_counts, ["a", "b"], "left").select(
        "skill_a", "skill_b", F.zeroifnull("job_count").alias("job_count")
    )


def skill_pair_lift(skills: DataFrame, job_skills: DataFrame) -> DataFrame:
    """Compute the job count, confidence, Jaccard similarity and lift for each pair of co-occurring skills."""
    baskets = checkpoint(
        build_skill_baskets(filter_known_pairs(skills, job_skills)).select("basket")
    )
    skill_counts = count_jobs_per_skill(
        skills, baskets.select(F.explode(F.array_distinct("basket")).alias("skill_id"))
    )
    lookup = skill_counts.selectExpr(
        "skill_id", "struct(skill_name AS name, job_count AS jobs)"
    )
    pair_counts = (
        count_cooccurrences(baskets)
        .join(lookup.toDF("a", "one"), "a")
        .join(lookup.toDF("b", "other"), "b")
    )
    ordered_pairs = pair_counts.select(
        F.least("one", "other").alias("a"),
        F.greatest("one", "other").alias("b"),
        F.col("job_count").alias("both_count"),
        row_count_subquery(baskets).alias("all_jobs"),
    )
    return ordered_pairs.selectExpr(
        "a.name AS skill_a",
        "b.name AS skill_b",
        "both_count",
        "both_count / a.jobs AS share_of_a",
        "both_count / b.jobs AS share_of_b",
        "both_count / (a.jobs + b.jobs - both_count) AS jaccard",
        "double(both_count) * all_jobs / (double(a.jobs) * b.jobs) AS lift",
    )


def skill_centrality(skills: DataFrame, job_skills: DataFrame) -> DataFrame:
    """Compute each skill's PageRank in the co-occurrence graph, weighting edges by shared job count."""
    edges = count_cooccurrences(
        build_skill_baskets(filter_known_pairs(skills, job_skills))
    ).withColumnRenamed("job_count", "weight")
    return (
        pagerank(edges)
        .join(skills, F.expr("node = skill_id"))
        .selectExpr(
            "skill_name",
            "degree AS neighbour_count",
            "weight AS total_weight",
            "score AS centrality",
        )
    )


def frequent_skill_sets(
    skills: DataFrame,
    job_skills: DataFrame,
    min_support: float = 0.005,
    min_jobs: int = 10,
) -> DataFrame:
    """Find itemsets of two or more skills that occur in at least ``min_jobs`` and ``min_support`` of tagged jobs."""
    baskets = checkpoint(
        build_skill_baskets(filter_known_pairs(skills, job_skills)).select(
            F.array_distinct("basket").alias("items")
        )
    )
    num_jobs = baskets.count()
    min_count = max(math.ceil(Fraction(str(min_support)) * num_jobs), min_jobs, 1)
    if min_count > num_jobs:
        itemsets = create_local_df(
            job_skills.sparkSession, [], "members array<long>, job_count long"
        )
    else:
        # FP-growth uses ceil(minSupport * count), so subtract 0.5 to keep the threshold exact despite float error.
        model = FPGrowth(minSupport=(min_count - 0.5) / num_jobs).fit(baskets)
        itemsets = model.freqItemsets.toDF("members", "job_count").filter(
            "size(members) > 1"
        )

    itemset_skills = itemsets.withColumn("skill_id", F.explode("members")).join(
        skills, "skill_id"
    )
    itemset_label = F.array_join(F.sort_array(F.collect_list("skill_name")), "|")
    labelled = itemset_skills.groupBy("members", "job_count").agg(
        itemset_label.alias("skill_set")
    )
    support = F.try_divide("job_count", F.lit(num_jobs))
    return labelled.select(
        "skill_set",
        F.size("members").alias("set_size"),
        "job_count",
        support.alias("support"),
    )

"""Salary changes and skill gaps for transitions between job categories."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelens.functions.numbers import mean
from hirelens.runtime import checkpoint
from hirelens.schemas import StarSchema
from hirelens.vocabulary import OTHER


def career_moves(star: StarSchema, k: int = 5) -> DataFrame:
    """Return the mean salary change and top ``k`` ``skills_to_learn`` for each ordered pair of job categories.

    Skills are ranked by the increase in their share of jobs, with ties broken by name. Jobs are first aggregated to
    one profile per category, which keeps the cross product small. 'Other' is excluded as both source and target.
    """
    jobs = star.jobs.filter(F.col("job_category") != OTHER)
    baskets = star.pairs.groupBy("job_id").agg(
        F.collect_set("skill_id").alias("basket")
    )
    mentions = jobs.join(baskets, "job_id").select(
        "job_category", F.explode("basket").alias("skill_id")
    )
    demand = (
        mentions.groupBy("job_category", "skill_id")
        .count()
        .join(star.skills, "skill_id")
        .groupBy("job_category")
    )
    demand = demand.agg(
        F.expr(
            "map_from_entries(collect_set((struct(skill_id, skill_name), count))) AS skills"
        )
    )
    category_stats = jobs.groupBy("job_category").agg(
        F.count("*").alias("jobs"), mean("salary_avg").alias("salary")
    )
    profiles = checkpoint(
        category_stats.join(demand, "job_category", "left").select(
            F.struct("*").alias("old")
        )
    )

    transitions = profiles.withColumn(
        "all", profiles.select(F.collect_list("old")).scalar()
    )
    transitions = transitions.select("old", F.explode("all").alias("new")).filter(
        "old.job_category != new.job_category"
    )
    # Cross-multiply the shares instead of dividing, so that equal differences tie exactly.
    share_drop_expr = "nvl(old.skills[own.key], 0)::DECIMAL(18) * new.jobs - own.value::DECIMAL(18) * old.jobs"
    ranked_expr = f"sort_array(transform(map_entries(new.skills), own -> struct({share_drop_expr} AS fall, own.key.skill_name name)))"
    return transitions.selectExpr(
        "old.job_category AS from_category",
        "new.job_category AS to_category",
        "old.salary AS from_salary",
        "new.salary AS to_salary",
        "new.salary - old.salary AS pay_gain",
        "try_divide(100 * (new.salary - old.salary), old.salary) AS pay_gain_pct",
        f"coalesce(slice(filter({ranked_expr}, skill -> skill.fall < 0).name, 1, {k}), array()) AS skills_to_learn",
    )

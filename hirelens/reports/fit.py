"""Job market fit reports for a single candidate.

A profile is a DataFrame with a ``skill_name`` column. A skill is held if its name has an exact match in
the profile. Null, duplicate and unknown names are ignored.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hirelens.functions.numbers import percent
from hirelens.operators.bounded import broadcast_if_small
from hirelens.operators.membership import flag_members
from hirelens.operators.sampling import DEFAULT_SEED, sample_exact
from hirelens.reports.demand import top_skills
from hirelens.runtime import checkpoint, create_local_df
from hirelens.schemas import StarSchema

# Minimum fraction of a job's skills a candidate needs to qualify. Any candidate qualifies for a job with no skills.
MIN_COVERAGE = 0.4

# Report labels for held and missing skills.
HELD, GAP = "✅ You Have", "❌ Gap"


def flag_held_skills(skills: DataFrame, profile: DataFrame) -> DataFrame:
    """Add a boolean ``held`` column to any DataFrame with a ``skill_name`` column."""
    return flag_members(skills, profile, "skill_name", "held")


def _when_held(held_label: str, missing_label: str) -> Column:
    return F.when(F.col("held"), held_label).otherwise(missing_label)


def skill_fit(stats: DataFrame, profile: DataFrame) -> DataFrame:
    """Add ``you_have`` ('Yes' or 'No') and a ``status`` label to a DataFrame of skills."""
    labels = {"you_have": _when_held("Yes", "No"), "status": _when_held(HELD, GAP)}
    return flag_held_skills(stats, profile).withColumns(labels).drop("held")


def fit_score(demand: DataFrame, profile: DataFrame) -> DataFrame:
    """Return a single row with the unweighted percentage of skills in a demand report that the candidate has."""
    counts = flag_held_skills(demand, profile).agg(
        F.count("*").alias("demanded_skills"), F.count_if("held").alias("held_skills")
    )
    return counts.withColumn("fit_score", percent("held_skills", "demanded_skills"))


def top_owned_skills(demand: DataFrame, profile: DataFrame, k: int = 15) -> DataFrame:
    """Return the ``k`` most in-demand skills that the candidate has."""
    return top_skills(demand.join(profile, "skill_name", "left_semi"), k)


def skill_gap(demand: DataFrame, profile: DataFrame, k: int = 15) -> DataFrame:
    """Return the ``k`` most in-demand skills that the candidate is missing."""
    return top_skills(demand.join(profile, "skill_name", "left_anti"), k)


def top_skill_coverage(demand: DataFrame, profile: DataFrame, k: int = 25) -> DataFrame:
    """Return the ``k`` most in-demand skills, each with its ``status`` label."""
    return top_skills(skill_fit(demand, profile).drop("you_have"), k)


def job_fit(
    star: StarSchema, profile: DataFrame, min_coverage: float = MIN_COVERAGE
) -> DataFrame:
    """Return every job with its skill count, matched skill count, and whether the candidate ``qualifies``."""
    skills = broadcast_if_small(
        flag_held_skills(star.skills, profile).select("skill_id", "held")
    )
    counts = (
        star.pairs.join(skills, "skill_id")
        .groupBy("job_id")
        .agg(
            F.count("*").alias("skill_count"), F.count_if("held").alias("matched_count")
        )
    )
    jobs = star.jobs.select("job_id", "job_category").join(counts, "job_id", "left")
    qualifies = F.coalesce(
        F.try_divide("matched_count", "skill_count") >= min_coverage, F.lit(True)
    )
    return jobs.fillna(0, ["skill_count", "matched_count"]).withColumn(
        "qualifies", qualifies
    )


def qualification_rate(
    star: StarSchema, profile: DataFrame, min_coverage: float = MIN_COVERAGE
) -> DataFrame:
    """Return the count and percentage of jobs the candidate qualifies for, per job category."""
    counts = (
        job_fit(star, profile, min_coverage)
        .groupBy("job_category")
        .agg(F.count("*").alias("total"), F.count_if("qualifies").alias("qualifies"))
    )
    return counts.withColumn("fit_pct", percent("qualifies", "total", 1)).orderBy(
        F.desc("fit_pct"), "job_category"
    )


def sampled_qualification_rate(
    star: StarSchema, profile: DataFrame, size: int = 500, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Compute :func:`qualification_rate` on a random sample of jobs. Only the sampled jobs' pairs are shuffled."""
    sampled_jobs = broadcast_if_small(
        sample_exact(star.jobs.select("job_id", "job_category"), size, ["job_id"], seed)
    )
    return qualification_rate(
        StarSchema(
            sampled_jobs,
            star.skills,
            star.pairs.join(sampled_jobs, "job_id", "left_semi"),
        ),
        profile,
    )


def skill_learning_path(
    star: StarSchema,
    profile: DataFrame,
    steps: int = 10,
    min_coverage: float = MIN_COVERAGE,
) -> DataFrame:
    """Greedily select the skills to learn next.

    Each step picks the skill that qualifies the candidate for the most additional jobs, with ties broken by name.
    The star schema is read once and aggregated to the distinct skill gaps between the candidate and the jobs.
    Each step then runs one aggregation over that much smaller table and collects a single row to the driver.
    """
    # Number the skills in name order so that one integer serves as both key and tie-breaker.
    skill_no = F.row_number().over(Window.orderBy("skill_name", "skill_id"))
    skills = broadcast_if_small(
        flag_held_skills(star.skills, profile).withColumn("skill_no", skill_no)
    )
    gaps = checkpoint(_aggregate_skill_gaps(star._replace(skills=skills), min_coverage))
    qualified_count = star.jobs.count() - (gaps.agg(F.sum("jobs")).first()[0] or 0)

    path_rows, learned_skills = [], []
    for step in range(1, steps + 1):
        if (
            best_skill := _compute_marginal_gains(gaps, learned_skills)
            .orderBy(F.desc("gain"), "skill_no")
            .first()
        ) is None:
            break
        learned_skills.append(best_skill.skill_no)
        qualified_count += best_skill.gain
        path_rows.append((step, best_skill.skill_no, best_skill.gain, qualified_count))

    path_df = create_local_df(
        gaps.sparkSession,
        path_rows,
        "step int, skill_no int, jobs_gained long, jobs_qualified long",
    )
    return (
        path_df.join(skills, "skill_no")
        .select("step", "skill_name", "jobs_gained", "jobs_qualified")
        .orderBy("step")
    )


def _compute_marginal_gains(gaps: DataFrame, learned_skills: list[int]) -> DataFrame:
    """Return each remaining skill's ``gain`` in jobs qualified for, if it is learned after ``learned_skills``."""
    unlearned_predicate = (
        " AND ".join(f"skill != {skill_no}" for skill_no in learned_skills) or "true"
    )
    closable_gaps = (
        gaps.selectExpr(
            f"filter(lacking, skill -> {unlearned_predicate}) AS lacking",
            "spare",
            "jobs",
        )
        .selectExpr(
            "*",
            "explode(if(size(lacking) > spare, array_distinct(lacking), NULL)) AS skill_no",
        )
        .filter("size(array_remove(lacking, skill_no)) <= spare")
    )
    return closable_gaps.groupBy("skill_no").agg(F.sum("jobs").alias("gain"))


def _aggregate_skill_gaps(star: StarSchema, min_coverage: float) -> DataFrame:
    """Count the ``jobs`` the candidate does not qualify for, grouped by skill gap.

    ``lacking`` lists the missing skills, and ``spare`` is how many can be missing while still qualifying.
    """
    per_job = (
        star.pairs.join(star.skills, "skill_id")
        .join(star.jobs, "job_id", "left_semi")
        .groupBy("job_id")
        .agg(
            F.count("*").alias("skills"),
            F.expr("sort_array(collect_list(if(held, NULL, skill_no))) AS lacking"),
        )
    )
    required_count = F.ceil(F.col("skills") * F.lit(min_coverage).cast("decimal(10,9)"))
    unqualified_jobs = per_job.withColumn(
        "spare", F.col("skills") - required_count
    ).filter("size(lacking) > spare")
    # Add a zero-job placeholder for each missing skill, so it can still be selected when its gain is zero.
    placeholder_gaps = star.skills.filter("NOT held").selectExpr(
        "array(skill_no)", "0", "0"
    )
    gaps = unqualified_jobs.selectExpr("lacking", "spare", "1 AS jobs").union(
        placeholder_gaps
    )
    return gaps.groupBy("lacking", "spare").agg(F.sum("jobs").alias("jobs"))

"""Skill co-occurrence and network analysis queries."""

from pyspark.sql import DataFrame, SparkSession

from hirelens.queries.demand import SKILL_COUNTS_SQL
from hirelens.reports import network
from hirelens.sources.folders import TableFolder

SKILL_MENTIONS_SQL = """
SELECT job_id, skill_name, count(*) OVER (PARTITION BY skill_id) AS skill_jobs,
    count(DISTINCT job_id) OVER () AS all_jobs
FROM (SELECT DISTINCT * FROM job_skills) JOIN dim_skills USING (skill_id)
"""
SKILL_PAIR_LIFT_SQL = f"""
WITH mentions AS ({SKILL_MENTIONS_SQL})
SELECT a.skill_name AS skill_a, b.skill_name AS skill_b, count(*) AS both_count,
    both_count / a.skill_jobs AS share_of_a, both_count / b.skill_jobs AS share_of_b,
    both_count / (a.skill_jobs + b.skill_jobs - both_count) AS jaccard,
    both_count * a.all_jobs / (a.skill_jobs * b.skill_jobs) AS lift
FROM mentions a JOIN mentions b ON a.job_id = b.job_id AND a.skill_name < b.skill_name
GROUP BY a.skill_name, b.skill_name, a.skill_jobs, b.skill_jobs, a.all_jobs
"""


def skill_pair_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute lift (observed over expected co-occurrence) for each pair of skills that appear in the same job."""
    return network.skill_pair_lift(*TableFolder(spark, data_dir).skill_tables())


SKILL_COOCCURRENCE_SQL = f"""
WITH chosen AS (FROM ({SKILL_COUNTS_SQL}) ORDER BY job_count DESC, skill_name LIMIT 10)
SELECT g.*, coalesce(both_count, 0) AS job_count
FROM (SELECT skill_name AS skill_a, unnest((SELECT list(skill_name) FROM chosen)) AS skill_b FROM chosen) g
LEFT JOIN ({SKILL_PAIR_LIFT_SQL}) p
    ON p.skill_a = least(g.skill_a, g.skill_b) AND p.skill_b = greatest(g.skill_a, g.skill_b)
"""


def skill_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise co-occurrence counts for the top 10 skills by demand."""
    return network.skill_cooccurrence(*TableFolder(spark, data_dir).skill_tables())


FREQUENT_SKILL_SETS_SQL = f"""
WITH RECURSIVE mentions AS ({SKILL_MENTIONS_SQL}), sets AS (
    SELECT job_id, [skill_name] AS members, all_jobs FROM mentions
    UNION ALL
    SELECT s.job_id, list_append(s.members, m.skill_name), s.all_jobs
    FROM sets s JOIN mentions m ON s.job_id = m.job_id AND m.skill_name > s.members[-1]
    QUALIFY 200 * count(*) OVER (PARTITION BY s.members, m.skill_name) >= greatest(s.all_jobs, 2000)
)
SELECT array_to_string(members, '|') AS skill_set, len(members)::INT AS set_size, count(*) AS job_count,
    count(*) / all_jobs AS support
FROM sets WHERE len(members) > 1 GROUP BY members, all_jobs
"""


def frequent_skill_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets of two or more skills, with a minimum support of 0.5% of tagged jobs."""
    return network.frequent_skill_sets(*TableFolder(spark, data_dir).skill_tables())


def skill_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each skill's weighted PageRank in the skill co-occurrence graph."""
    return network.skill_centrality(*TableFolder(spark, data_dir).skill_tables())

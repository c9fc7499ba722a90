"""Primary and foreign key checks for the star schema. Parquet enforces neither, so jobs validate before loading."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelens.operators.membership import flag_members
from hirelens.schemas import StarSchema


class IntegrityError(Exception):
    """Raised when a load violates key constraints. ``violations`` maps each table to its invalid row count."""

    def __init__(self, violations: dict[str, int]):
        super().__init__(
            f"Nothing was loaded; rows with a null, repeated or unknown key: {violations}"
        )
        self.violations = violations


def enforce_integrity(star: StarSchema) -> None:
    """Raise :class:`IntegrityError` if any row violates a key constraint."""
    violations = dict(count_invalid_rows(star).collect())
    if any(violations.values()):
        raise IntegrityError(violations)


def flag_known_keys(pairs: DataFrame, star: StarSchema) -> DataFrame:
    """Add ``known_job`` and ``known_skill`` flags for whether each foreign key exists in its parent table."""
    with_skill_flag = flag_members(pairs, star.skills, "skill_id", "known_skill")
    return flag_members(with_skill_flag, star.jobs, "job_id", "known_job")


def count_rows_per_key(df: DataFrame, *key_cols: str) -> DataFrame:
    """Count the rows for each distinct key, including null keys, as ``copies``."""
    return df.groupBy(*key_cols).agg(F.count("*").alias("copies"))


def check_integrity(star: StarSchema) -> DataFrame:
    """Return the ``violations`` count for each of eight checks on null, duplicate and orphaned keys.

    A key that occurs three times counts as two duplicates. The other checks count every row.
    """
    has_null_key = "job_id IS NULL OR skill_id IS NULL"
    checks = (
        {
            "job_null_key": ("copies", "job_id IS NULL"),
            "job_repeated_key": ("copies - 1", "job_id IS NOT NULL"),
        },
        {
            "skill_null_key": ("copies", "skill_id IS NULL"),
            "skill_repeated_key": ("copies - 1", "skill_id IS NOT NULL"),
        },
        {
            "pair_null_key": ("copies", has_null_key),
            "pair_repeated_key": ("copies - 1", f"NOT ({has_null_key})"),
            "pair_unknown_job": ("copies", "job_id IS NOT NULL AND NOT known_job"),
            "pair_unknown_skill": (
                "copies",
                "skill_id IS NOT NULL AND NOT known_skill",
            ),
        },
    )
    return _count_violations(star, "check_name", checks)


def count_invalid_rows(star: StarSchema) -> DataFrame:
    """Return the ``violations`` per table (``object_name``), counting each row that fails any key check once."""
    is_invalid_pair = "copies > 1 OR NOT known_job OR NOT known_skill"
    checks = (
        {"fact_jobs": ("copies", "job_id IS NULL OR copies > 1")},
        {"dim_skills": ("copies", "skill_id IS NULL OR copies > 1")},
        {"job_skills": ("copies", is_invalid_pair)},
    )
    return _count_violations(star, "object_name", checks)


def _count_violations(
    star: StarSchema, label_col: str, checks: tuple[dict[str, tuple[str, str]], ...]
) -> DataFrame:
    """Run each table's checks, given as ``{name: (count expression, condition)}``, in one pass over its keys."""
    key_counts = (
        count_rows_per_key(star.jobs, "job_id"),
        count_rows_per_key(star.skills, "skill_id"),
        flag_known_keys(count_rows_per_key(star.pairs, "job_id", "skill_id"), star),
    )
    results = [
        df.selectExpr(
            *[
                f"coalesce(sum({count_expr}) FILTER (WHERE {condition}), 0) AS {name}"
                for name, (count_expr, condition) in table_checks.items()
            ]
        ).unpivot([], list(table_checks), label_col, "violations")
        for df, table_checks in zip(key_counts, checks)
    ]
    return reduce(DataFrame.union, results)

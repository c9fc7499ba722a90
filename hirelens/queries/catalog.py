"""Registry for looking up and running queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from hirelens.plans.outcome import Outcome
from hirelens.queries import (
    cleaning,
    demand,
    estimates,
    fit,
    ingest,
    market,
    network,
    pay,
    tagging,
    warehouse,
)
from hirelens.sources import files
from hirelens.sources.tables import write_table

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in (
        ingest,
        cleaning,
        tagging,
        warehouse,
        demand,
        market,
        pay,
        fit,
        network,
        estimates,
    )
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}


def run_query(
    spark: SparkSession, name: str, data_path: str, output_path: str | None = None
) -> Outcome:
    """Run a named query against a data folder or warehouse, and preview the result or write it as Parquet."""
    if name not in QUERIES:
        raise ValueError(f"Unknown query {name!r}; choose one of {', '.join(QUERIES)}")
    if output_path is None:
        result_df = QUERIES[name](spark, data_path)
        return Outcome(result_df, tables={name: result_df})
    files.require_disjoint_paths(spark, output_path, data_path)
    result_df = write_table(QUERIES[name](spark, data_path), output_path)
    return Outcome(result_df, {"rows_written": result_df.count()})

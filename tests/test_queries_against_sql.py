"""Compare each query with its reference SQL, where defined, on typical, edge-case and empty datasets."""

import inspect
from functools import partial

import pytest

from hirelens.queries.catalog import QUERIES
from hirelens.runtime import run_concurrently
from tests.support import assert_matches_sql

SQL = {
    name: getattr(inspect.getmodule(query), f"{name.upper()}_SQL", None)
    for name, query in QUERIES.items()
}


@pytest.fixture(scope="module")
def sessions(spark, small, medium, awkward, empty) -> dict:
    """Create one session per data directory so that concurrent queries do not share temporary views."""
    return {
        data_dir: spark.newSession() for data_dir in (small, medium, awkward, empty)
    }


@pytest.mark.parametrize("name", [name for name, sql in SQL.items() if sql])
def test_query_matches_reference_sql(spark, sessions, name):
    def check_dataset(data_dir: str) -> None:
        try:
            assert_matches_sql(
                QUERIES[name](sessions[data_dir], data_dir), SQL[name], data_dir
            )
        except Exception as exc:
            exc.add_note(f"on {data_dir}")
            raise

    run_concurrently(
        spark, *[partial(check_dataset, data_dir) for data_dir in sessions]
    )

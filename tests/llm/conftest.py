import os
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from hirelens.runtime import create_local_df
from tests.llm.corpora import (
    CONFLICTING_COLUMN_NAMES,
    DOCUMENTS_SCHEMA,
    build_edge_case_records,
)


@pytest.fixture(params=["odd", "empty"])
def hard_rows(request) -> list[tuple]:
    return build_edge_case_records() if request.param == "odd" else []


@pytest.fixture
def hard_docs(spark, hard_rows):
    """Return an edge-case or empty DataFrame with extra columns that collide with the operators' internal columns."""
    return create_local_df(spark, hard_rows, DOCUMENTS_SCHEMA).select(
        "*", *[F.lit(name).alias(name) for name in CONFLICTING_COLUMN_NAMES]
    )


@pytest.fixture(scope="session")
def tokenizer_dir() -> Path:
    return Path(os.environ["TOKENIZER_DIR"])

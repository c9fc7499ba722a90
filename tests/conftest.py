import os
from contextlib import chdir
from pathlib import Path

import pytest

from hirelens.session import build_session
from tests import datasets

TASK_ATTEMPTS = 2


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.driver.memory": "6g",
        # Test inputs are too small to benefit from the optimising JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.shuffle.partitions": "8",
        # Use a non-UTC zone so that tests fail if a date depends on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Auckland",
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "OFF",
    }
    # Start Spark outside the repository so that Python workers cannot import this package, as on a cluster.
    with chdir(tmp_path_factory.mktemp("spark")):
        return build_session(f"local[*,{TASK_ATTEMPTS}]", settings)


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def medium(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> str:
    return datasets.write(
        tmp_path_factory.mktemp("awkward"), datasets.build_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> str:
    return datasets.write(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(scope="session")
def five_jobs(tmp_path_factory) -> str:
    return datasets.write(
        tmp_path_factory.mktemp("five-jobs"), datasets.build_five_job_tables()
    )


@pytest.fixture(params=["medium", "awkward", "empty"])
def any_data(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def configure(spark):
    """Override Spark SQL settings for one test and restore them afterwards."""
    original_settings = {}

    def apply_settings(settings: dict[str, str]) -> None:
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield apply_settings
    for key, value in original_settings.items():
        spark.conf.unset(key) if value is None else spark.conf.set(key, value)


@pytest.fixture
def as_on_a_cluster(configure):
    """Exercise large-data code paths on small inputs: shuffle joins, many partitions and many Arrow batches."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
        }
    )

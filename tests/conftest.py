"""Shared pytest fixtures for the Spark session and test datasets."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import DataFrame, SparkSession

from tests.awkward import generate_edge_case_tables
from tests.tables import write_landing_tables
from tickerloom.operators.common.hot_groups import MAX_GROUP_ROWS_CONF
from tickerloom.session import build_session


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    """Create a local session. Its unusual time zone and small Arrow batches must not affect results."""
    session = build_session(
        "local[*,2]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.sql.execution.arrow.maxRecordsPerBatch": "50",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the path to the smallest generated dataset."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    """Return the path to a dataset large enough for statistical checks."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write small edge-case tables with ties, nulls, dangling foreign keys and unusual text."""
    return write_landing_tables(
        tmp_path_factory.mktemp("awkward"), files=3, **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write every landing table with no rows."""
    return write_landing_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request: pytest.FixtureRequest) -> str:
    """Parametrize a test over the sample and edge-case datasets."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def out_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Create a temporary directory for job output."""
    return str(tmp_path_factory.mktemp("out"))


@pytest.fixture
def recorded_plans(spark: SparkSession, monkeypatch: pytest.MonkeyPatch) -> list[str]:
    """Record the physical plan of each DataFrame a test checkpoints, writes or collects as Arrow."""
    plans, df_class = [], type(spark.range(0))

    def with_plan_recording(action: Callable) -> Callable:
        def wrapper(df: DataFrame) -> object:
            plans.append(df._jdf.queryExecution().executedPlan().toString())
            return action(df)

        return wrapper

    monkeypatch.setattr(
        df_class, "checkpoint", with_plan_recording(df_class.checkpoint)
    )
    monkeypatch.setattr(df_class, "toArrow", with_plan_recording(df_class.toArrow))
    monkeypatch.setattr(
        df_class, "write", property(with_plan_recording(df_class.write.fget))
    )
    return plans


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[str, object], None]]:
    """Yield a setter for session options, and restore the original values after the test."""
    original_conf = {}

    def set_option(name: str, value: object) -> None:
        original_conf.setdefault(name, spark.conf.get(name, None))
        spark.conf.set(name, str(value))

    yield set_option
    for name, value in original_conf.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture(params=["whole_groups", "sliced_groups"])
def any_group_size(request: pytest.FixtureRequest, configure: Callable) -> None:
    """Run a test with the default group size limit, then with all but small groups treated as hot."""
    if request.param == "sliced_groups":
        configure(MAX_GROUP_ROWS_CONF, 25)


@pytest.fixture
def eager_skew_splitting(configure: Callable) -> None:
    """Simulate large tables by disabling automatic broadcasts and lowering AQE skew join thresholds."""
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", 1)
    configure("spark.sql.adaptive.skewJoin.skewedPartitionFactor", 1)
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", 100)
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)

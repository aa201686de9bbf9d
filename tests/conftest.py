from __future__ import annotations

import pytest
from hypothesis import HealthCheck, Phase, settings
from pyspark.sql import SparkSession

from panelmend.operators.joins import BROADCAST_BYTES_SETTING
from panelmend.operators.skew import SLICE_ROWS_CONF_KEY
from panelmend.session import build_session
from tests import made_up

SESSION_SETTINGS = {"spark.sql.shuffle.partitions": "8", "spark.driver.memory": "4g"}

settings.register_profile(
    "spark",
    max_examples=4,
    deadline=None,
    database=None,
    derandomize=True,
    phases=[Phase.explicit, Phase.generate],
    suppress_health_check=list(HealthCheck),
)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = build_session("local[*]", SESSION_SETTINGS)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def skewed_spark(spark: SparkSession) -> SparkSession:
    """Return a session with a 12-row hot-key threshold and no broadcasts, so tiny inputs hit the large-data paths."""
    session = spark.newSession()
    session.conf.set(SLICE_ROWS_CONF_KEY, "3")
    session.conf.set(BROADCAST_BYTES_SETTING, "0")
    return session


@pytest.fixture(scope="session", params=["spark", "skewed_spark"])
def any_spark(request: pytest.FixtureRequest) -> SparkSession:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def odd_folder(tmp_path_factory: pytest.TempPathFactory) -> str:
    return made_up.write_tables(
        tmp_path_factory.mktemp("odd"), made_up.generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_folder(tmp_path_factory: pytest.TempPathFactory) -> str:
    return made_up.write_tables(
        tmp_path_factory.mktemp("empty"),
        dict.fromkeys(made_up.generate_edge_case_tables(), []),
    )

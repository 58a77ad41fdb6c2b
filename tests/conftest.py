from __future__ import annotations

import pytest

from tillhouse.operators.intervals import SHORT_HISTORY_LIMIT_CONF
from tillhouse.operators.skew import HOT_KEY_ROWS_CONF
from tillhouse.session import build_local_session
from tillhouse.sources.warehouse import Warehouse

# Tests are too short to benefit from the optimising JIT compiler.
FAST_STARTUP_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_local_session(
        4,
        {
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": FAST_STARTUP_JVM_OPTIONS,
            "spark.log.level": "OFF",
            # Results must not depend on the session time zone, so test with an unusual UTC offset.
            "spark.sql.session.timeZone": "Asia/Kathmandu",
        },
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def crowded_spark(spark):
    """Simulate large inputs: disable auto-broadcast and lower the hot-key and history thresholds."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set(HOT_KEY_ROWS_CONF, 5)
    session.conf.set(SHORT_HISTORY_LIMIT_CONF, 4)
    return session


@pytest.fixture(params=["spark", "crowded_spark"])
def any_spark(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))

import pytest

from wearcast.llm.blocks import FAN_OUT_BITS_SETTING
from wearcast.llm.frames import BROADCAST_BYTES_SETTING


@pytest.fixture(scope="session")
def small_corpus(data_root) -> str:
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="session")
def large_corpus(data_root) -> str:
    return f"{data_root}/sf0.1"


@pytest.fixture(params=["small", "huge"])
def either_plan(request, spark):
    """Run a test with both the default and the large-scale query plans (no broadcast joins, multi-stage shuffles)."""
    settings = {
        BROADCAST_BYTES_SETTING: "-1",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        FAN_OUT_BITS_SETTING: "2",
    }
    if request.param == "huge":
        for name, value in settings.items():
            spark.conf.set(name, value)
    yield
    for name in settings:
        spark.conf.unset(name)

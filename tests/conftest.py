import os

import pytest

from tests.rough_fleet import write_skewed_fleet
from wearcast.operators.slices import SLICE_ROWS_SETTING
from wearcast.session import builder


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        builder()
        .master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        .config("spark.ui.showConsoleProgress", "false")
        # Use a zone with daylight saving time to expose any dependence on the session time zone.
        .config("spark.sql.session.timeZone", "America/New_York")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def tiny_fleet(data_root) -> str:
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="session")
def small_fleet(data_root) -> str:
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="session")
def large_fleet(data_root) -> str:
    """Return the path of a dataset with enough repaired vehicles in every split to evaluate a model."""
    return f"{data_root}/sf0.1"


@pytest.fixture(scope="session")
def rough_fleet(small_fleet, tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("rough_fleet")
    write_skewed_fleet(small_fleet, data_dir)
    return str(data_dir)


@pytest.fixture
def slice_rows(spark):
    """Yield a setter for the rows per slice, so small tables exercise the slicing used for large ones."""
    yield lambda n_rows: spark.conf.set(SLICE_ROWS_SETTING, str(n_rows))
    spark.conf.unset(SLICE_ROWS_SETTING)

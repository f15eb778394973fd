import os

import pytest
from pyspark.sql import SparkSession

from barledger import Store
from tests.dirty_zone import build_dirty_zone
from tests.zone import LandingZoneBuilder


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("checkpoints")))
        # Use a time zone with DST to expose results that depend on the session time zone.
        .config("spark.sql.session.timeZone", "America/New_York")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_folder() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def dirty_folder(tmp_path_factory) -> str:
    return build_dirty_zone(tmp_path_factory.mktemp("dirty"), seed=1).land()


@pytest.fixture
def zone(tmp_path) -> LandingZoneBuilder:
    """A landing zone with two mapped instruments and no runs, extracts or history yet."""
    zone = LandingZoneBuilder(tmp_path / "landing")
    zone.symbol("AB", "jsonfeed", "A/B")
    zone.symbol("GOLD", "framefeed", "G=F", target=True)
    return zone


@pytest.fixture
def store(spark, tmp_path) -> Store:
    return Store(spark, str(tmp_path / "store"))

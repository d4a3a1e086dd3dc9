import pytest
from pyspark.sql import SparkSession

from hazardline.sources.tables import Sources
from hazardline.sources.workspace import Workspace
from tests.odd_plant import generate_edge_case_tables
from tests.support import get_data_folder, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "6g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("scratch")))
        # Daylight saving and a half-hour UTC offset expose any dependence on the session time zone.
        .config("spark.sql.session.timeZone", "America/St_Johns")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def workspace(spark, tmp_path):
    return Workspace(spark, str(tmp_path / "workspace"))


@pytest.fixture(scope="session")
def small(spark):
    """The smallest of the provided plant datasets."""
    return Sources(spark, get_data_folder("sf0.001"))


@pytest.fixture(scope="session")
def medium(spark):
    """A provided plant dataset with enough rows to train models."""
    return Sources(spark, get_data_folder("sf0.01"))


@pytest.fixture(scope="session")
def odd(spark, tmp_path_factory):
    """An edge-case dataset with ties, duplicates, nulls and boundary values."""
    return Sources(
        spark,
        write_tables(tmp_path_factory.mktemp("odd"), **generate_edge_case_tables()),
    )


@pytest.fixture(scope="session")
def empty(spark, tmp_path_factory):
    """A dataset in which only ``plant_zones`` has rows."""
    return Sources(
        spark,
        write_tables(
            tmp_path_factory.mktemp("empty"),
            plant_zones=generate_edge_case_tables()["plant_zones"],
        ),
    )

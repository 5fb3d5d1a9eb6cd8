import os
from contextlib import closing

import pytest
from pyspark.sql import SparkSession

from tests.awkward_exports import write_exports
from tests.support import Warehouse


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_dir = tmp_path_factory.mktemp("spark")
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.driver.memory", "4g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.sql.shuffle.partitions", "8")
        # Use a time zone with a DST transition in the test data to expose any reliance on UTC.
        .config("spark.sql.session.timeZone", "America/New_York")
        .config("spark.sql.warehouse.dir", str(spark_dir / "warehouse"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root():
    """The folder that holds sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture
def house(spark):
    """An empty source schema and an empty target schema."""
    with closing(Warehouse(spark)) as warehouse:
        yield warehouse


@pytest.fixture
def next_door(spark):
    """Yield a second test warehouse with its own empty source and target schemas."""
    with closing(Warehouse(spark)) as warehouse:
        yield warehouse


@pytest.fixture(scope="session")
def awkward_folder(spark, tmp_path_factory):
    return write_exports(tmp_path_factory.mktemp("awkward"), seed=1)


@pytest.fixture(scope="session", params=["given", "awkward"])
def export_folder(request, data_root):
    """Parametrize over the export folders: the provided dataset and the synthetic edge cases."""
    if request.param == "given":
        return f"{data_root}/sf0.01"
    return request.getfixturevalue("awkward_folder")

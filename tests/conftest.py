import os

import pytest

from pricewright import TableStore, build_session
from tests.messy import generate_messy_tables
from tests.support import create_session, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.driver.memory": "6g",
            # Write one shuffle file per task instead of one per task and partition.
            "spark.shuffle.sort.bypassMergeThreshold": "1",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def cluster_like(spark):
    """A session that plans tiny tables like large ones (no auto-broadcast or coalescing), in a DST time zone."""
    return create_session(
        spark,
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.shuffle.partitions": "5",
        },
    )


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample tables",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sample_folder(data_root):
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="session")
def messy_folder(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("messy"), generate_messy_tables(seed=1))


@pytest.fixture(scope="session")
def empty_folder(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def store(spark, messy_folder, tmp_path):
    """A new store with the messy tables as its input."""
    return TableStore(spark, str(tmp_path / "store"), messy_folder)


@pytest.fixture(scope="session")
def setups(spark, cluster_like, data_root, sample_folder, messy_folder, empty_folder):
    """The Spark session and input directory for each test dataset."""
    return {
        "sample": (spark, sample_folder),
        "odd": (spark, f"{data_root}/odd"),
        "messy": (cluster_like, messy_folder),
        "empty": (spark, empty_folder),
    }


@pytest.fixture(params=["sample", "messy", "empty"])
def setup(request, setups):
    return setups[request.param]

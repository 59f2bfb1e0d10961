import os
from pathlib import Path

import pytest

from kickstand.operators.heavy_keys import HOT_KEY_ROWS_SETTING
from kickstand.runtime import build_session
from tests.odd_data import write_edge_case_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        {
            # Retry failed tasks, as a cluster would.
            "spark.master": "local[*,2]",
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            # The edge-case tables span this time zone's spring-forward DST transition.
            "spark.sql.session.timeZone": "Europe/Berlin",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def small_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    folder = tmp_path_factory.mktemp("odd")
    write_edge_case_tables(folder)
    return str(folder)


@pytest.fixture(params=["small_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def set_conf(spark):
    """Override Spark session config for one test and restore it afterwards."""
    original_conf = {}

    def override_conf(name, value):
        original_conf.setdefault(name, spark.conf.get(name, None))
        spark.conf.set(name, value)

    yield override_conf
    for name, value in original_conf.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def slice_early(set_conf):
    """Lower the hot-key threshold so that small tables exercise the skew-handling plan."""
    set_conf(HOT_KEY_ROWS_SETTING, "25")


@pytest.fixture
def no_broadcasts(set_conf):
    """Disable automatic broadcast joins so that small tables get the same plan as large ones."""
    set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")

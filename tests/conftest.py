"""Spark session and dataset fixtures for end-to-end job tests.

``TEST_DATA_DIR`` is the directory containing ``sf0.001``, ``sf0.01`` and ``sf0.1``.
``TEST_DATASETS`` optionally overrides which datasets are tested, e.g. ``sf0.1,awkward``.
"""

import os

import pytest

from furrow.session import build_session, session_settings
from tests.support.awkward import write_awkward_dataset
from tests.support.tables import Tables

DATASETS = os.environ.get("TEST_DATASETS", "sf0.01,awkward").split(",")


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
        # Use a time zone with daylight saving; results must not depend on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sample(data_root):
    """Return a dataset of realistic exports, large enough to train models on."""
    return Tables(f"{data_root}/sf0.01")


@pytest.fixture(scope="session")
def awkward(data_root, tmp_path_factory):
    """Create a small synthetic dataset in which nearly every row is an edge case."""
    dataset_dir = tmp_path_factory.mktemp("awkward")
    write_awkward_dataset(dataset_dir, forms_from=f"{data_root}/sf0.001")
    return Tables(str(dataset_dir))


@pytest.fixture(scope="session", params=DATASETS)
def tables(request, data_root):
    """Parametrize a test over all configured datasets."""
    return _get_dataset(request, data_root, request.param)


@pytest.fixture(scope="session")
def last_tables(request, data_root):
    """Return only the last dataset, for variants of a slow job already tested on all datasets."""
    return _get_dataset(request, data_root, DATASETS[-1])


def _get_dataset(request, data_root, name):
    return (
        request.getfixturevalue(name)
        if name == "awkward"
        else Tables(f"{data_root}/{name}")
    )


@pytest.fixture
def many_partitions(spark):
    """Disable auto-broadcast joins and partition coalescing so small inputs run like large ones."""
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with session_settings(spark, settings):
        yield

import os
from pathlib import Path

import pytest

from perivox.operators import tiles
from perivox.session import job_session_builder
from perivox.settings import BROADCAST_BYTES, TASK_ROWS
from tests import datasets


@pytest.fixture(scope="session")
def spark():
    session = (
        job_session_builder("tests")
        .master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        # Use a fractional UTC offset (+05:30) to expose any dependence on the session time zone.
        .config("spark.sql.session.timeZone", "Asia/Kolkata")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def crowded(spark):
    """Force small inputs through the large-scale code paths: tiling, salting and shuffle joins."""
    limits = {
        TASK_ROWS: "16",
        BROADCAST_BYTES: "0",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    for key, value in limits.items():
        spark.conf.set(key, value)
    yield
    for key in limits:
        spark.conf.unset(key)


@pytest.fixture
def subdivided(crowded, monkeypatch):
    """Extend `crowded` with a lower broadcast sample limit, forcing tasks to subdivide tiles."""
    monkeypatch.setattr(tiles, "BROADCAST_SAMPLE_ROWS", 100)


@pytest.fixture(params=["plain", "crowded"])
def each_layout(request, spark):
    """Run a test once with the default configuration and once with the `crowded` fixture."""
    if request.param == "crowded":
        request.getfixturevalue("crowded")


@pytest.fixture(scope="session")
def small_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return datasets.write_tables(
        tmp_path_factory.mktemp("awkward"), **datasets.make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return datasets.write_tables(
        tmp_path_factory.mktemp("empty"), **datasets.make_model_tables()
    )

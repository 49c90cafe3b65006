import os

import pytest

from tallyproof.operators import lookup, ordered, skew
from tallyproof.session import build_session, temporary_settings
from tests.support.hostile import generate_adversarial_tables
from tests.support.tables import write_tables


def sample_folder(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(f"Set TEST_DATA_DIR to the folder that holds {name}", pytrace=False)
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[4]",
        {
            "spark.sql.shuffle.partitions": "4",
            "spark.ui.showConsoleProgress": "false",
            "spark.driver.memory": "4g",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def small_dir():
    """Directory with about 2,000 realistic timesheets and all related tables."""
    return sample_folder("sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    """Directory with about 23,000 realistic timesheets, enough to test estimates and models."""
    return sample_folder("sf0.01")


@pytest.fixture(scope="session")
def hostile_dir(tmp_path_factory):
    """Directory of small adversarial tables with nulls, boundary values, ties and hot keys."""
    return write_tables(
        tmp_path_factory.mktemp("hostile"), **generate_adversarial_tables(seed=7)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    """Directory in which every table exists but is empty."""
    return write_tables(tmp_path_factory.mktemp("empty"), valid_campuses=[])


@pytest.fixture
def make_data(tmp_path_factory):
    """Factory that writes a data directory from lists of rows keyed by table name."""
    return lambda **tables: write_tables(tmp_path_factory.mktemp("data"), **tables)


@pytest.fixture
def output_dir(tmp_path):
    return str(tmp_path / "output")


@pytest.fixture
def large_scale_plans(spark, monkeypatch):
    """Force large-table code paths on small data: no broadcasts or inlined lookups, skew handling, many slices."""
    monkeypatch.setattr(skew, "HOT_KEY_ROWS", 12)
    monkeypatch.setattr(skew, "PROBE_SHARE", 1.0)
    monkeypatch.setattr(ordered, "ONE_SLICE_ROWS", 0)
    monkeypatch.setattr(lookup, "MAX_INLINE_VALUES", 1)
    overrides = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with temporary_settings(spark, overrides):
        yield

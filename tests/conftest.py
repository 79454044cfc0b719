"""Shared pytest fixtures."""

import os
from pathlib import Path

import pytest

from tellermart import Mart, TableStore, build_session
from tellermart.operators import repeats
from tellermart.sources.store import Commit
from tests.support.awkward import generate_edge_case_tables
from tests.support.plans import get_physical_plan
from tests.support.rows import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.codegen.cache.maxEntries": "5000",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root():
    """Return the directory that contains the sample bank dataset at three scale factors."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("awkward"), generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(scope="session")
def awkward_mart(spark, awkward_dir):
    return Mart.open(spark, awkward_dir)


@pytest.fixture
def output_dir(tmp_path):
    return str(tmp_path / "output")


@pytest.fixture
def store(spark, output_dir):
    return TableStore(spark, output_dir)


@pytest.fixture
def configure(spark):
    """Yield a function that overrides session settings for the duration of the test."""
    original_settings = {}

    def override_settings(settings):
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield override_settings
    for key, value in original_settings.items():
        spark.conf.set(key, value)


@pytest.fixture
def small_tasks(monkeypatch):
    """Lower ``ROWS_PER_TASK`` so that a few hundred rows require multiple tasks."""
    monkeypatch.setattr(repeats, "ROWS_PER_TASK", 200)


@pytest.fixture
def written_plans(monkeypatch):
    """Capture the physical plan of the latest write to each table, keyed by table name."""
    plans, original_replace = {}, Commit.replace

    def replace_spy(commit, name, df, *args, **kwargs):
        plans[name] = get_physical_plan(df)
        return original_replace(commit, name, df, *args, **kwargs)

    monkeypatch.setattr(Commit, "replace", replace_spy)
    return plans

"""Shared fixtures. `TEST_DATA_DIR` points to the directory containing the sample datasets."""

from __future__ import annotations

import os
import shutil
from pathlib import Path

import pytest

from keelwatch import Landing, Settings, Store, run_load, start_session
from tests import small_fleet
from tests.landing_files import write_landing
from tests.messy_fleet import generate_messy_fleet


@pytest.fixture(scope="session")
def spark():
    session = start_session(
        {
            "spark.master": "local[*]",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.ui.explainMode": "simple",
            "spark.sql.ui.retainedExecutions": "5",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.driver.memory": "6g",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def settings():
    return Settings(small_fleet.NOW)


@pytest.fixture(scope="session")
def sample_folder():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def messy_folder(tmp_path_factory):
    return write_landing(
        tmp_path_factory.mktemp("messy"), generate_messy_fleet(3, runs_in_order=False)
    )


@pytest.fixture(scope="session")
def small_folder(tmp_path_factory):
    return write_landing(tmp_path_factory.mktemp("small"), small_fleet.ROWS)


@pytest.fixture(scope="session")
def small_store(spark, settings, small_folder, tmp_path_factory):
    """Shared store loaded with the small fleet dataset. Tests must not modify it."""
    store = Store(spark, tmp_path_factory.mktemp("small-store"))
    run_load(Landing.open(spark, small_folder), store, settings)
    return store


@pytest.fixture
def own_store(spark, small_store, tmp_path):
    """Per-test copy of `small_store` that is safe to modify."""
    return Store(spark, shutil.copytree(small_store.root.path, tmp_path / "own-store"))


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, tmp_path / "store")


@pytest.fixture
def land(spark, tmp_path_factory):
    """Factory that builds a `Landing` from rows keyed by feed name."""
    return lambda **rows: Landing.open(
        spark, write_landing(tmp_path_factory.mktemp("feeds"), rows)
    )

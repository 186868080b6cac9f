"""Shared fixtures: a Spark session, the generated sample tables and a small edge-case dataset."""

import os
from pathlib import Path

import pytest

from studyhall.operators import ordering
from studyhall.session import build_session
from tests import odd_school
from tests.helpers import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        # Without its native library, Hadoop starts a process for each local file that it writes.
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -Djdk.lang.Process.launchMechanism=vfork",
        "spark.ui.showConsoleProgress": "false",
        # Results must not depend on the time zone, so the tests use one that is far from UTC and observes DST.
        "spark.sql.session.timeZone": "Pacific/Auckland",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session", autouse=True)
def tiny_slices():
    """Lower the minimum slice size so that even tests with a few dozen rows exercise slice boundaries."""
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(ordering, "MIN_SLICE_ROWS", 8)
        yield


def _get_sample_folder(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            returncode=2,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def small_dir() -> str:
    return _get_sample_folder("sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return _get_sample_folder("sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("odd"), **odd_school.generate_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))

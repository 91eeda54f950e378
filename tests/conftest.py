import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession
from riskmill.runtime import tune_session
from tests.awkward_tables import (
    MODEL_TABLES,
    generate_edge_case_tables,
    generate_incomplete_tables,
    write_tables,
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "6g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.python.unix.domain.socket.enabled", "true")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    tune_session(session)
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the directory of a sample dataset large enough to train a model on."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("awkward"), generate_edge_case_tables())


@pytest.fixture(scope="session")
def patchy_dir(spark, tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("patchy"), generate_incomplete_tables())


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory) -> str:
    """Return a directory with populated model tables and empty data tables."""
    tables = generate_edge_case_tables()
    return write_tables(
        tmp_path_factory.mktemp("empty"), {name: tables[name] for name in MODEL_TABLES}
    )

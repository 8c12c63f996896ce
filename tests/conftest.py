import os
from datetime import date
from pathlib import Path

import pytest

from shelfcast.session import build_session
from shelfcast.sources.results import ResultFolder
from tests.making import make_edge_case_tables, write_inputs

pytest.register_assert_rewrite("tests.comparing")


@pytest.fixture(scope="session")
def spark():
    conf = {
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def out(spark, tmp_path):
    return ResultFolder(spark, str(tmp_path / "out"))


@pytest.fixture(scope="session")
def small_dir():
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.001"))


@pytest.fixture(scope="session")
def medium_dir():
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_inputs(
        tmp_path_factory.mktemp("awkward"),
        **make_edge_case_tables(first_day=date(2024, 3, 6))
    )


@pytest.fixture(scope="session")
def brief_dir(tmp_path_factory):
    """Inputs with three weeks of history, shorter than any lag or rolling window and all after the backtest cutoffs."""
    return write_inputs(
        tmp_path_factory.mktemp("brief"),
        **make_edge_case_tables(first_day=date(2025, 12, 17))
    )


@pytest.fixture(scope="session")
def unsold_dir(tmp_path_factory):
    """Inputs with products, inventory and a feed, but no sales history."""
    tables = make_edge_case_tables(first_day=date(2024, 3, 6)) | {
        "sales_transactions": []
    }
    return write_inputs(tmp_path_factory.mktemp("unsold"), **tables)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_inputs(tmp_path_factory.mktemp("empty"))

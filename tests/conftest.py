"""Shared fixtures: the Spark session and the sample and edge-case data directories."""

from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from tests.odd_tables import write_edge_case_tables
from tests.support import get_data_dir, create_local_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    session = create_local_session(tmp_path_factory.mktemp("spark"))
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def plain_tables() -> str:
    return get_data_dir("sf0.001")


@pytest.fixture(scope="session")
def odd_tables(plain_tables, tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("odd_tables")
    write_edge_case_tables(plain_tables, data_dir)
    return str(data_dir)

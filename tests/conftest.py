import os
from pathlib import Path

import pytest

from spendlens.session import local_session
from tests.compare import duck_rows, spark_rows


@pytest.fixture(scope="session")
def spark():
    session = local_session("spendlens-tests", cores="*", shuffle_partitions=8, driver_memory="6g")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.fail("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01 and sf0.1")
    return Path(root)


@pytest.fixture(scope="session")
def sf001(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def sf01(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(data_root) -> str:
    return str(data_root / "odd")


@pytest.fixture
def compare():
    """Assert a Spark result equals a DuckDB query over the same folder, ignoring row order."""

    def check(df, sql, source_dir, float_places=6):
        got = spark_rows(df, float_places)
        want = duck_rows(sql, source_dir, float_places)
        assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
        assert got == want

    return check

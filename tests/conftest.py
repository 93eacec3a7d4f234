import os

import pytest

from playcast.session import build_session
from tests.odd_tables import write_empty_tables, write_edge_case_tables


def _data_dir_for_scale(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder with sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def tiny_data() -> str:
    """Dataset with about 1,000 training plays."""
    return _data_dir_for_scale("sf0.001")


@pytest.fixture(scope="session")
def small_data() -> str:
    """Dataset with over 10,000 training plays, enough to train the models."""
    return _data_dir_for_scale("sf0.01")


@pytest.fixture(scope="session")
def large_data() -> str:
    """Dataset whose CSV exports also contain over 10,000 training plays."""
    return _data_dir_for_scale("sf0.1")


@pytest.fixture(scope="session")
def odd_data(tmp_path_factory) -> str:
    """Handcrafted dataset covering edge cases."""
    return write_edge_case_tables(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def no_data(tmp_path_factory, odd_data) -> str:
    """Dataset with no plays."""
    return write_empty_tables(tmp_path_factory.mktemp("empty"), like=odd_data)

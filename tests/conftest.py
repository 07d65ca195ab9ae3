import os

import pytest

from plumbline import housing
from plumbline.session import build_session
from tests.rough_tables import write_dirty_tables


@pytest.fixture(scope="session")
def spark():
    settings = {"spark.sql.shuffle.partitions": "8", "spark.driver.memory": "4g"}
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def small_dir():
    return f"{os.environ['TEST_DATA_DIR']}/sf0.001"


@pytest.fixture(scope="session")
def medium_dir():
    """Return the path of a dataset large enough for tree models to perform well."""
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def rough_dir(small_dir, tmp_path_factory):
    """Write multi-file copies of the small tables with infinities, skew and edge-case strings."""
    data_dir = tmp_path_factory.mktemp("rough")
    write_dirty_tables(small_dir, data_dir)
    return str(data_dir)


@pytest.fixture
def limit_tree_nodes(spark):
    """Yield a function that lowers the per-process tree node limit for the current test."""
    config_key = "spark.plumbline.maxTreeNodes"
    yield lambda max_nodes: spark.conf.set(config_key, max_nodes)
    spark.conf.unset(config_key)


@pytest.fixture
def short_boosting(monkeypatch):
    """Reduce the number of trees for tests that check how a job uses its boosted model."""
    monkeypatch.setitem(housing.BOOSTING_PARAMS, "n_estimators", 25)

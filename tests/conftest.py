import os
from pathlib import Path

import pytest

from hearthstat import session as limits
from hearthstat.ml.boosting import BoostingParams
from hearthstat.ml.network import NetworkParams
from hearthstat.plans import training
from hearthstat.session import build_session
from tests import made_up
from tests.comparing import settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    """Return the directory of the sample dataset, which has 13,000 certificates."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("Set TEST_DATA_DIR to the folder that holds sf0.01.", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    """Write small edge-case tables, skewed so that one certificate accounts for a third of the register."""
    return made_up.write_tables(
        tmp_path_factory.mktemp("awkward"), **made_up.generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    """Write a dataset in which only the lookup tables have rows."""
    return made_up.write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def tables(tmp_path_factory):
    """Return a factory that writes the given rows and the default lookup tables to a new input directory."""
    return lambda **rows_by_table: made_up.write_tables(
        tmp_path_factory.mktemp("tables"), **rows_by_table
    )


@pytest.fixture
def output(tmp_path):
    return tmp_path / "output"


@pytest.fixture
def small_models(monkeypatch):
    """Reduce tree and epoch counts for tests that need trained models but do not check model quality."""
    boosting = BoostingParams(5, 2, 0.3)
    network = NetworkParams((8, 4), max_epochs=2)
    regressors = training.RegressorConfig(
        boosting, network, 5, [boosting, boosting._replace(n_trees=3)], [network]
    )
    classifiers = training.ClassifierConfig(
        *(boosting._replace(logistic=True, subsample=ratio) for ratio in (1, 0.8)), 5, 1
    )
    monkeypatch.setattr(training, "STANDARD_REGRESSORS", regressors)
    monkeypatch.setattr(training, "STANDARD_CLASSIFIERS", classifiers)


@pytest.fixture
def as_if_huge(spark):
    """Lower the size limits so that small tables exercise the code paths for very large ones."""
    overrides = {
        limits.ROWS_PER_TASK: 100,
        limits.MAX_WINDOW_ROWS: 5,
        limits.MAX_BROADCAST_ROWS: 2,
        limits.MAX_INLINED_ROWS: 1,
        limits.EXAMPLES_PER_TASK: 600,
        limits.FILES_PER_PARTITION: 2,
    }
    with settings(spark, {limit.setting: value for limit, value in overrides.items()}):
        yield

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from rentyield import build_session
from rentyield.operators import lookup, nearest, quantiles
from tests.odd_tables import build_edge_case_tables
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    ui_retention_conf = {
        "spark.sql.ui.retainedExecutions": "20",
        "spark.ui.retainedStages": "100",
    }
    session = build_session(
        "local[*]", {"spark.sql.shuffle.partitions": "8", **ui_retention_conf}
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the directory of realistic sample tables, which are large enough to fit models on."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write small tables of edge-case rows and return their directory."""
    return write_tables(tmp_path_factory.mktemp("odd"), **build_edge_case_tables())


@pytest.fixture
def tight_limits(monkeypatch: pytest.MonkeyPatch) -> None:
    """Lower size thresholds so that small inputs exercise the large-input code paths."""
    monkeypatch.setattr(lookup, "MAX_BROADCAST_ROWS", 2)
    monkeypatch.setattr(lookup, "MAX_ROWS_PER_KEY", 10)
    monkeypatch.setattr(quantiles, "BUCKETS_PER_DOUBLING", 1)
    monkeypatch.setattr(quantiles, "BUCKETS_PER_SPLIT", 32)
    monkeypatch.setattr(nearest, "MAX_SITES_PER_CUBE", 40)
    monkeypatch.setattr(nearest, "MAX_VISITS_PER_GROUP", 20)

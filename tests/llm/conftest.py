import random

import pytest

from tallyard.llm.piece_model import load_model
from tallyard.operators import joins
from tallyard.session import default_settings


@pytest.fixture
def rng() -> random.Random:
    return random.Random(7)


@pytest.fixture(scope="session")
def sample_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def piece_model():
    return load_model()


@pytest.fixture
def as_on_a_cluster(spark, monkeypatch):
    """Simulate cluster scale: no broadcasts or partition coalescing, and a low salting threshold."""
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 50)
    monkeypatch.setattr(joins, "FILTER_WORDS", 8)
    settings = {
        joins.BROADCAST_LIMIT_SETTING: "0",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with default_settings(spark, settings):
        yield

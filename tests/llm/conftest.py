import os

import pytest

from tripmart.llm.queries import corpus_tokenization
from tripmart.llm.tokens import TokenizerConfig


@pytest.fixture(scope="session")
def samples() -> str:
    """Return the root directory of the sample datasets."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def tokenization() -> TokenizerConfig:
    return corpus_tokenization()


@pytest.fixture
def no_broadcasts(spark, monkeypatch):
    """Disable broadcast joins to exercise the join strategies used on a large corpus."""
    monkeypatch.setattr("tripmart.llm.tables.BROADCAST_ROWS", -1)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")

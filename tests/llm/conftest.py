from __future__ import annotations

import pytest
from pyspark.sql import SparkSession
from sentencepiece import SentencePieceProcessor

from panelmend.llm.piece_model import PieceModel
from panelmend.llm.queries import PIECE_MODEL, tokenizer_path
from panelmend.operators.joins import BROADCAST_BYTES_SETTING
from panelmend.operators.skew import SLICE_ROWS_CONF_KEY


@pytest.fixture(scope="session")
def large_spark(spark: SparkSession) -> SparkSession:
    """Return a session with broadcasts disabled and a 20-row hot-key threshold."""
    session = spark.newSession()
    session.conf.set(BROADCAST_BYTES_SETTING, "0")
    session.conf.set(SLICE_ROWS_CONF_KEY, "5")
    return session


@pytest.fixture(scope="session", params=["spark", "large_spark"])
def either_spark(request: pytest.FixtureRequest) -> SparkSession:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def piece_model() -> PieceModel:
    return PieceModel.load(tokenizer_path(PIECE_MODEL))


@pytest.fixture(scope="session")
def piece_library() -> SentencePieceProcessor:
    return SentencePieceProcessor(model_file=tokenizer_path(PIECE_MODEL))

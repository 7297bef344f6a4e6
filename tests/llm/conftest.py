import os
import pickle

import pytest


@pytest.fixture(autouse=True)
def few_partitions(configure):
    """Use several partitions and small Arrow batches so groups and texts span partition and batch boundaries."""
    configure(
        {
            "spark.sql.shuffle.partitions": "3",
            "spark.sql.execution.arrow.maxRecordsPerBatch": "97",
        }
    )


@pytest.fixture
def broadcast_sizes(spark, monkeypatch) -> list[int]:
    """Record the pickled size in bytes of each Python object broadcast during a test."""
    sizes = []
    original_broadcast = spark.sparkContext.broadcast

    def broadcast_spy(value):
        sizes.append(len(pickle.dumps(value)))
        return original_broadcast(value)

    monkeypatch.setattr(spark.sparkContext, "broadcast", broadcast_spy)
    return sizes


@pytest.fixture(scope="session")
def tokenizers() -> str:
    return os.environ.get("TOKENIZER_DIR") or pytest.skip("TOKENIZER_DIR is not set.")

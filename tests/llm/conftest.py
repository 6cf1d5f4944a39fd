import os

import pytest

from tests.helpers import settings


@pytest.fixture(scope="package", autouse=True)
def few_partitions(spark):
    """Use fewer partitions to reduce task overhead on the tiny test corpora."""
    with settings(
        spark,
        {
            "spark.sql.shuffle.partitions": "3",
            "spark.sql.leafNodeDefaultParallelism": "2",
        },
    ):
        yield


@pytest.fixture(scope="session")
def tokenizer_dir():
    """Return the directory containing the public tokenizer files."""
    if "TOKENIZER_DIR" not in os.environ:
        pytest.fail(
            "set TOKENIZER_DIR to the folder that holds byte_bpe_50k.json and the other tokenizer files"
        )
    return os.environ["TOKENIZER_DIR"]

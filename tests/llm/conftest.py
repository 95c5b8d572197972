import os

import pytest
from pyspark.sql import functions as F


@pytest.fixture(scope="session")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


@pytest.fixture(scope="session")
def texts(spark):
    """Build a table of documents from texts, with columns whose names clash with the operators' own."""

    def build(rows, first_id=0):
        rows = [(first_id + k, t, "en", 7, "x") for k, t in enumerate(rows)]
        return spark.createDataFrame(rows, "doc_id long, text string, lang string, size int, node string").withColumn(
            "n_chars", F.length("text").cast("long"))

    return build

import os
from pathlib import Path

import pytest
from tokenizers import Tokenizer

from hazardline.llm.queries import TOKENIZER
from hazardline.llm.tokenization import Encoder
from hazardline.session import session_settings
from tests.llm.corpora import documents, make_edge_case_rows, with_clashing_columns


@pytest.fixture(scope="session")
def odd_docs(spark):
    return with_clashing_columns(documents(spark, make_edge_case_rows()))


@pytest.fixture(scope="session")
def no_docs(spark):
    return documents(spark, [])


@pytest.fixture
def encoder():
    return Encoder.named(TOKENIZER)


@pytest.fixture(scope="session")
def library_ids():
    """A reference function that encodes a whole text to token ids directly with the tokenizer library."""
    tokenizer = Tokenizer.from_file(str(Path(os.environ["TOKENIZER_DIR"]) / TOKENIZER))
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


@pytest.fixture
def scattered(spark):
    """Use several partitions and small Arrow batches, so that groups cross their boundaries even in a small corpus."""
    settings = {
        "spark.sql.shuffle.partitions": "5",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "64",
    }
    with session_settings(spark, settings):
        yield

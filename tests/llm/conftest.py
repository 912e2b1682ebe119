"""Shared fixtures for the corpus operator tests."""

import pytest

from solerow.llm.catalog import tokenizer_file
from solerow.llm.tokenizing import TextEncoder
from tests.llm.corpora import EOS_TOKEN_ID


@pytest.fixture(scope="session")
def corpus(table):
    """Return a factory that builds documents from texts (numbered from 0) or (id, text) pairs."""

    def build(texts):
        rows = [
            text if isinstance(text, tuple) else (i, text)
            for i, text in enumerate(texts)
        ]
        return table(rows, "doc_id BIGINT, text STRING")

    return build


@pytest.fixture(scope="session")
def encoder(spark) -> TextEncoder:
    return TextEncoder(spark, tokenizer_file("byte_bpe_50k.json"), EOS_TOKEN_ID)

"""Fixtures for the corpus tests."""

import pytest
from tokenizers import Tokenizer

from ledgerloom.llm import frames
from ledgerloom.llm.encoding import TextEncoder
from tests.llm.corpora import assert_no_udf_or_cross_join


@pytest.fixture(scope="session")
def encoder() -> TextEncoder:
    return TextEncoder.from_file()


@pytest.fixture(scope="session")
def encode_whole(encoder):
    """Return a reference function that encodes a full text directly with ``tokenizers``."""
    tokenizer = Tokenizer.from_str(encoder.definition)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False)


@pytest.fixture
def built_in_functions_only(monkeypatch):
    """Fail the test if a materialized intermediate result uses a Python UDF or a cross join."""
    original_materialize = frames.materialize

    def check_and_materialize(df, purpose):
        assert_no_udf_or_cross_join(df)
        return original_materialize(df, purpose)

    monkeypatch.setattr(frames, "materialize", check_and_materialize)

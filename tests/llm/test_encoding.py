"""Tests for chunked vs. full-text tokenization and Elias-Fano coding. All texts are synthetic."""

import json
import os

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from ledgerloom.llm import elias_fano, encoding
from ledgerloom.llm.encoding import TextEncoder
from tests.llm.corpora import random_text

FRAGMENTS = [" ", " ", "  ", "\n", "\t", "\x1c", "\x85", " ", " ", "　", "\x00", "'s"]
FRAGMENTS += ["the", "é", "世界", "😀", "42", "...", "<", "<|endoftext|>", "é", "﻿"]
TEXTS = st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3), max_size=25).map(
    "".join
)
deterministic_settings = settings(
    deadline=None, derandomize=True, database=None, max_examples=300
)


def assert_matches_reference_tokenizer(encoder, texts, expected):
    column = pa.array(["skipped", *texts], pa.string())[1:]
    encoded = encoder.encode(column)
    spans = encoder.spans(column)
    assert np.diff(encoded.bounds).tolist() == [len(tokens) for tokens in expected]
    assert encoded.ids.tolist() == [
        token_id for tokens in expected for token_id in tokens.ids
    ]
    assert list(zip(spans.starts, spans.ends)) == [
        span for tokens in expected for span in tokens.offsets
    ]


@deterministic_settings
@given(st.lists(TEXTS, max_size=4))
def test_ids_and_offsets_match_full_text_encoding(encoder, encode_whole, texts):
    assert_matches_reference_tokenizer(
        encoder, texts, [encode_whole(text) for text in texts]
    )


def test_full_cache_does_not_affect_encoding(encoder, encode_whole, monkeypatch):
    monkeypatch.setattr(encoding, "_MAX_CACHE_BYTES", 1000)
    for seed in range(3):
        text = random_text(seed, 5000) + " " + "x" * 500
        assert_matches_reference_tokenizer(encoder, [text], [encode_whole(text)])


def test_other_tokenizer_types_fall_back_to_full_text_encoding(encoder):
    prefix_space_config = json.loads(encoder.definition)
    prefix_space_config["pre_tokenizer"]["add_prefix_space"] = True
    word_encoder = TextEncoder.from_file(
        f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json"
    )
    texts = ["Hello,  wide\nWorld é", "", " "]
    for other_encoder in (word_encoder, TextEncoder(json.dumps(prefix_space_config))):
        reference_tokenizer = Tokenizer.from_str(other_encoder.definition)
        expected = [
            reference_tokenizer.encode(text, add_special_tokens=False) for text in texts
        ]
        assert_matches_reference_tokenizer(other_encoder, texts, expected)


@deterministic_settings
@given(st.lists(st.integers(0, 5) | st.integers(0, 2**64 - 1)).map(sorted))
def test_elias_fano_round_trips_sorted_values(values):
    assert list(elias_fano.EliasFano(elias_fano.encode(values))) == values


@pytest.mark.parametrize("mean_gap", [1, 30, 1000, 10**6])
def test_elias_fano_overhead_is_under_three_bits_per_value(mean_gap):
    values = np.cumsum(np.random.default_rng(1).integers(0, 2 * mean_gap + 1, 5000))
    encoded = elias_fano.encode(values)
    assert 8 * len(encoded) / len(values) < np.log2(mean_gap) + 2.5
    assert list(elias_fano.EliasFano(encoded)) == values.tolist()


def test_elias_fano_rejects_descending_values():
    with pytest.raises(ValueError, match="descend"):
        elias_fano.encode([2, 1])

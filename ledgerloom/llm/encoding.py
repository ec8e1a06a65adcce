"""Tokenize full texts inside Spark tasks, using a tokenizer file from the ``tokenizers`` library.

A byte-level BPE tokenizer always starts a new token at a space that is followed by a visible
character. Texts are split at these boundaries, and each distinct piece is tokenized once and
cached. The ids match those from encoding the full text, at a fraction of the cost. Other tokenizer
types receive the texts unsplit.
"""

import json
import os
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from ledgerloom.llm.batches import bounded_ranges, lengths_to_offsets, sorted_distinct

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
_MAX_CACHE_BYTES = 32 << 20
_BYTES_PER_CALL = 1 << 14
# UTF-8 lead bytes of the non-ASCII whitespace characters.
_WIDE_SPACE_LEADS = (0xC2, 0xE1, 0xE2, 0xE3)


@dataclass(frozen=True)
class EncodedBatch:
    """Flattened token ids of a batch; text i has ``ids[bounds[i] : bounds[i + 1]]``."""

    ids: np.ndarray
    bounds: np.ndarray


@dataclass(frozen=True)
class TokenSpans:
    """Character offsets of each token within its text, laid out like ``EncodedBatch``."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray


class _PieceCache:
    """A size-bounded cache of token ids by text piece, backed by Arrow arrays.

    When the cache is full, pieces with no hit since the last eviction are evicted.
    """

    def __init__(self):
        self._pieces = pa.array([], pa.large_string())
        self._ids = pa.array([], pa.large_binary())
        self._met_again = np.zeros(0, bool)

    def look_up(
        self, pieces: pa.Array, encode: Callable[[pa.Array], pa.Array]
    ) -> pa.Array:
        """Return the token ids of distinct ``pieces``, calling ``encode`` for cache misses."""
        input_indexes = (
            pc.index_in(self._pieces, value_set=pieces).fill_null(-1).to_numpy()
        )
        hits = np.flatnonzero(input_indexes >= 0)
        slots = np.full(len(pieces), -1)
        slots[input_indexes[hits]] = hits
        misses = pieces.filter(slots < 0)
        slots[slots < 0] = len(self._pieces) + np.arange(len(misses))

        self._ids = pa.concat_arrays([self._ids, encode(misses)])
        self._pieces = pa.concat_arrays([self._pieces, misses])
        self._met_again = np.append(
            self._met_again | (input_indexes >= 0), np.zeros(len(misses), bool)
        )
        token_ids = self._ids.take(slots)
        if self._pieces.nbytes + self._ids.nbytes > _MAX_CACHE_BYTES:
            self._pieces = self._pieces.filter(self._met_again)
            self._ids = self._ids.filter(self._met_again)
            self._met_again = np.zeros(len(self._ids), bool)
        return token_ids


class TextEncoder:
    """A tokenizer built from a JSON ``definition``, with truncation and padding disabled."""

    def __init__(self, definition: str):
        self.definition = definition
        self._cache = _PieceCache()

    @classmethod
    def from_file(cls, path: str | None = None) -> "TextEncoder":
        """Load a tokenizer file, defaulting to the byte-level tokenizer in ``$TOKENIZER_DIR``."""
        file = (
            Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
        )
        return cls(file.read_text(encoding="utf-8"))

    @property
    def largest_id(self) -> int:
        return max(self._tokenizer.get_vocab().values())

    def encode(self, texts: pa.Array) -> EncodedBatch:
        """Encode non-null texts as token ids, without adding special tokens."""
        if not self._is_byte_level:
            return self._encode_uncut(texts)[0]
        data, text_offsets = _bytes_and_offsets(texts)
        spaces = np.flatnonzero(data[:-1] == ord(" "))
        split_offsets = spaces[self._may_follow_cut[data[spaces + 1]]]
        split_offsets = sorted_distinct(np.concatenate([split_offsets, text_offsets]))
        pieces = pa.LargeStringArray.from_buffers(
            len(split_offsets) - 1, pa.py_buffer(split_offsets), pa.py_buffer(data)
        ).dictionary_encode()
        encoded_pieces = self._cache.look_up(pieces.dictionary, self._encode_pieces)
        packed_ids, piece_offsets = _bytes_and_offsets(
            encoded_pieces.take(pieces.indices)
        )
        bounds = piece_offsets[np.searchsorted(split_offsets, text_offsets)] // 4
        return EncodedBatch(packed_ids.view(np.uint32), bounds)

    def spans(self, texts: pa.Array) -> TokenSpans:
        """Return each token's character span. Tokens that split a character each span all of it."""
        if not self._is_byte_level:
            encoded, offsets = self._encode_uncut(texts)
            return TokenSpans(offsets[:, 0], offsets[:, 1], encoded.bounds)
        encoded = self.encode(texts)
        _, n_characters, starts_mid_char = self._token_shapes
        char_offsets = lengths_to_offsets(n_characters[encoded.ids])
        text_offsets = np.repeat(
            char_offsets[encoded.bounds[:-1]], np.diff(encoded.bounds)
        )
        starts = char_offsets[:-1] - text_offsets - starts_mid_char[encoded.ids]
        return TokenSpans(starts, char_offsets[1:] - text_offsets, encoded.bounds)

    def _encode_uncut(self, texts: pa.Array) -> tuple[EncodedBatch, np.ndarray]:
        encodings = [
            self._tokenizer.encode(text, add_special_tokens=False)
            for text in texts.to_pylist()
        ]
        ids = np.fromiter(chain.from_iterable(enc.ids for enc in encodings), np.uint32)
        offsets = np.array(
            [span for enc in encodings for span in enc.offsets], np.int64
        )
        return EncodedBatch(
            ids, lengths_to_offsets([len(enc) for enc in encodings])
        ), offsets.reshape(-1, 2)

    def _encode_pieces(self, pieces: pa.Array) -> pa.Array:
        """Encode each piece as packed 32-bit token ids."""
        byte_lengths = pc.binary_length(pieces).to_numpy()
        id_batches = [np.empty(0, np.uint32)]
        for start, stop in bounded_ranges(byte_lengths, _BYTES_PER_CALL):
            batch = pieces[start:stop].to_numpy(zero_copy_only=False).tolist()
            [encoding] = self._tokenizer.encode_batch_fast(
                [batch], is_pretokenized=True, add_special_tokens=False
            )
            id_batches.append(np.array(encoding.ids, np.uint32))
        ids = np.concatenate(id_batches)
        offsets = (
            np.searchsorted(
                lengths_to_offsets(self._token_shapes[0][ids]),
                lengths_to_offsets(byte_lengths),
            )
            * 4
        )
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(ids)]
        return pa.Array.from_buffers(pa.large_binary(), len(pieces), buffers)

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Disable tokenizer parallelism by default, as Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _is_byte_level(self) -> bool:
        config = json.loads(self.definition)
        pre_tokenizer = config["pre_tokenizer"] or {}
        model = config["model"]
        unsupported_options = (
            "dropout",
            "unk_token",
            "continuing_subword_prefix",
            "end_of_word_suffix",
        )
        return (
            pre_tokenizer.get("type") == "ByteLevel"
            and pre_tokenizer.get("use_regex", True)
            and not pre_tokenizer["add_prefix_space"]
            and not config["normalizer"]
            and model.get("type") == "BPE"
            and not any(model.get(option) for option in unsupported_options)
            and all(symbol in model["vocab"] for symbol in _byte_symbols())
            and not any(
                " " in token["content"] or token["lstrip"] or token["rstrip"]
                for token in config["added_tokens"]
            )
        )

    @cached_property
    def _may_follow_cut(self) -> np.ndarray:
        """Mask of the byte values that cannot start whitespace or a special token."""
        allowed = np.arange(256) > ord(" ")
        allowed[list(_WIDE_SPACE_LEADS)] = False
        for token in self._tokenizer.get_added_tokens_decoder().values():
            allowed[token.content.encode()[0]] = False
        return allowed

    @cached_property
    def _token_shapes(self) -> np.ndarray:
        """Per token id: byte length, count of characters started, and 1 if it starts mid-character."""
        symbol_to_byte = {symbol: byte for byte, symbol in enumerate(_byte_symbols())}
        vocabulary = self._tokenizer.get_vocab(with_added_tokens=False)
        added_tokens = self._tokenizer.get_added_tokens_decoder()
        token_bytes = {
            token_id: token.content.encode() for token_id, token in added_tokens.items()
        }
        for token, token_id in vocabulary.items():
            if token_id not in added_tokens:
                token_bytes[token_id] = bytes(map(symbol_to_byte.get, token))
        continuation_bytes = bytes(range(0x80, 0xC0))
        token_stats = np.zeros((3, max(token_bytes) + 1), np.int32)
        token_stats[:, list(token_bytes)] = np.transpose(
            [
                (
                    len(raw),
                    len(raw.translate(None, continuation_bytes)),
                    raw[0] in continuation_bytes,
                )
                for raw in token_bytes.values()
            ]
        )
        return token_stats


def broadcast_encoder(
    spark: SparkSession, encoder: TextEncoder
) -> Callable[[], TextEncoder]:
    """Broadcast the encoder's definition and return a getter, so executors need no tokenizer file.

    Python workers retain broadcast values between tasks, so the encoder and its cache are reused.
    """
    broadcast = spark.sparkContext.broadcast({"definition": encoder.definition})

    def get_encoder() -> TextEncoder:
        if "encoder" not in broadcast.value:
            broadcast.value["encoder"] = TextEncoder(broadcast.value["definition"])
        return broadcast.value["encoder"]

    return get_encoder


def _byte_symbols() -> list[str]:
    """Return the byte-level alphabet: visible bytes map to themselves, others to U+0100 onward."""
    substitutes = map(chr, range(256, 512))
    return [
        chr(byte) if chr(byte).isprintable() and byte != ord(" ") else next(substitutes)
        for byte in range(256)
    ]


def _bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all values and their boundary offsets."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, values.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )

"""Working through Arrow batches of texts in pieces of bounded size, inside tasks."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash


def bounded_ranges(sizes: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Cut items into consecutive ranges of about ``limit`` in size; no item is ever split."""
    ends = np.cumsum(sizes, dtype=np.int64)
    start = 0
    while start < len(ends):
        reach = ends[start] - sizes[start] + limit
        stop = max(start + 1, int(np.searchsorted(ends, reach, side="right")))
        yield start, stop
        start = stop


def text_slices(
    texts: pa.Array, max_bytes: int = 4 << 20
) -> Iterator[tuple[int, pa.Array]]:
    """Consecutive slices of about ``max_bytes``, each with its first row; nulls become empty."""
    filled = texts.fill_null("")
    for start, stop in bounded_ranges(pc.binary_length(filled).to_numpy(), max_bytes):
        yield start, filled.slice(start, stop - start)
        # Arrow would otherwise keep all it ever needed, also while the worker waits for a task.
        pa.default_memory_pool().release_unused()


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each item starts if all are laid end to end, and then where the last one ends."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def run_start_mask(ordered: np.ndarray) -> np.ndarray:
    """Which elements differ from the one before."""
    first = np.ones(len(ordered), bool)
    first[1:] = ordered[1:] != ordered[:-1]
    return first


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """Like ``np.unique``, whose hash table is several times slower than a sort on integers."""
    ordered = np.sort(values)
    return ordered[run_start_mask(ordered)]


def hash_strings(strings: pa.Array) -> np.ndarray:
    """An unsigned 64-bit hash of each string."""
    raw = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, raw), np.uint64, len(raw))


@dataclass(frozen=True)
class SplitTexts:
    """Texts split at ASCII white space: text i is ``codes[bounds[i] : bounds[i + 1]]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "SplitTexts":
        trimmed = pc.ascii_trim_whitespace(texts)
        words = pc.ascii_split_whitespace(
            pc.if_else(pc.equal(trimmed, ""), None, trimmed)
        )
        encoded = words.flatten().dictionary_encode()
        lengths = pc.list_value_length(words).fill_null(0).to_numpy()
        return cls(
            encoded.dictionary, encoded.indices.to_numpy(), lengths_to_offsets(lengths)
        )

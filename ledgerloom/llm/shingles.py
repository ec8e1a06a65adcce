"""Word shingling of full texts, and counts of the shingles exclusive to each document.

A shingle is represented by a 64-bit hash of its ASCII-lowercased words. A text shorter than the
shingle width produces a single shingle of all its words, and a text with no words produces none.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from ledgerloom.llm.batches import (
    SplitTexts,
    run_start_mask,
    hash_strings,
    sorted_distinct,
    text_slices,
)

# 2 ** 64 divided by the golden ratio, the standard odd multiplier for Fibonacci hashing.
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SHINGLES_PER_BUCKET = 2_000_000


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the sorted, distinct shingle hashes of each text."""
    split = SplitTexts.of(pc.ascii_lower(texts))
    word_hashes = hash_strings(split.vocabulary)[split.codes]
    shingles = _hash_windows(word_hashes, width)
    return [
        (
            sorted_distinct(shingles[start : end - width + 1])
            if end - start >= width
            else _hash_windows(word_hashes[start:end], max(end - start, 1))
        )
        for start, end in pairwise(split.bounds.tolist())
    ]


def hash_shingles(text: str, width: int) -> Column:
    """Return a text's shingle hashes as an array of longs."""

    @arrow_udf("array<bigint>")
    def compute_shingles(texts: pa.Array) -> pa.Array:
        hash_sets = [
            hashes.view(np.int64) for hashes in _iter_shingle_sets(texts, width)
        ]
        return pa.array(hash_sets, pa.list_(pa.int64()))

    return compute_shingles(text)


def summarize_shingle_set(text: str, width: int) -> Column:
    """Return a struct of the shingle set's ``size`` and a 128-bit ``digest`` of its contents."""

    @arrow_udf("size bigint, digest binary")
    def compute_summary(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                (len(hashes), xxhash.xxh3_128_digest(hashes.tobytes()))
                for hashes in _iter_shingle_sets(texts, width)
            ],
            pa.struct([("size", pa.int64()), ("digest", pa.binary())]),
        )

    return compute_summary(text)


def count_exclusive_shingles(
    texts: DataFrame, width: int, n_shingles: int
) -> DataFrame:
    """For each ``owner``, count the shingles that occur in no other row, as ``n_private``.

    The corpus's ``n_shingles`` shingles are hash-partitioned into buckets of bounded size,
    truncated to 32 bits within each bucket and packed into binary blocks. A collision can only make
    a shingle appear shared, so counts are lower bounds. Frequent shingles are shuffled only once
    per slice of texts.
    """
    n_buckets = n_shingles // _SHINGLES_PER_BUCKET + 1

    def partition_shingles(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for offset, text_slice in text_slices(batch["text"]):
                hash_sets = shingle_sets(text_slice, width)
                owners = batch["owner"].slice(offset, len(text_slice)).to_numpy()
                owners = np.repeat(owners, [len(hashes) for hashes in hash_sets])
                shingles = np.concatenate(hash_sets)
                distinct_mask, singleton_mask = _distinct_and_singleton_masks(shingles)
                buckets = (shingles[distinct_mask] >> 32) * n_buckets >> 32
                yield _pack(
                    buckets.astype(np.min_scalar_type(n_buckets)),
                    tails=shingles[distinct_mask].astype(np.uint32),
                    owners=owners[distinct_mask],
                    alone=singleton_mask[distinct_mask],
                )

    def count_exclusive_in_bucket(blocks: pa.Table) -> pa.Table:
        _, singleton_mask = _distinct_and_singleton_masks(
            _unpack(blocks["tails"], np.uint32)
        )
        exclusive_owners = _unpack(blocks["owners"], np.int64)[
            singleton_mask & _unpack(blocks["alone"], bool)
        ]
        owners, counts = np.unique(exclusive_owners, return_counts=True)
        buckets = (owners.view(np.uint64) * _MULTIPLIER >> 32) % n_buckets
        return pa.table(_pack(buckets, owners=owners, counts=counts.astype(np.uint32)))

    def sum_counts_by_owner(blocks: pa.Table) -> pa.Table:
        owners, owner_indices = np.unique(
            _unpack(blocks["owners"], np.int64), return_inverse=True
        )
        counts = np.bincount(owner_indices, _unpack(blocks["counts"], np.uint32))
        return pa.table({"owner": owners, "n_private": counts.astype(np.int64)})

    return (
        texts.select("owner", "text")
        .mapInArrow(
            partition_shingles, "bucket int, tails binary, owners binary, alone binary"
        )
        .repartitionById(n_buckets, "bucket")
        .groupBy("bucket")
        .applyInArrow(
            count_exclusive_in_bucket, "bucket int, owners binary, counts binary"
        )
        .groupBy("bucket")
        .applyInArrow(sum_counts_by_owner, "owner bigint, n_private bigint")
    )


def _iter_shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    for _, text_slice in text_slices(texts):
        yield from shingle_sets(text_slice, width)


def _hash_windows(word_hashes: np.ndarray, width: int) -> np.ndarray:
    hashes = np.zeros(max(len(word_hashes) - width + 1, 0), np.uint64)
    for offset in range(width):
        hashes += word_hashes[offset : offset + len(hashes)]
        hashes *= _MULTIPLIER
        hashes ^= hashes >> 32
    return hashes


def _distinct_and_singleton_masks(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return masks for one occurrence of each value and for values that occur exactly once."""
    order = np.argsort(values)
    is_run_start = run_start_mask(values[order])
    distinct_mask = np.empty_like(is_run_start)
    singleton_mask = np.empty_like(is_run_start)
    distinct_mask[order] = is_run_start
    singleton_mask[order] = is_run_start & np.roll(is_run_start, -1)
    return distinct_mask, singleton_mask


def _pack(buckets: np.ndarray, **arrays: np.ndarray) -> pa.RecordBatch:
    """Build one row per non-empty bucket, with its slice of each array serialised as bytes."""
    order = np.argsort(buckets, kind="stable")
    starts = np.flatnonzero(run_start_mask(buckets[order]))
    columns = {"bucket": pa.array(buckets[order[starts]].astype(np.int32))}
    for name, values in arrays.items():
        parts = np.split(values[order], starts)[1:]
        columns[name] = pa.array([part.tobytes() for part in parts], pa.binary())
    return pa.record_batch(columns)


def _unpack(blocks: pa.ChunkedArray, dtype: type) -> np.ndarray:
    return np.frombuffer(b"".join(blocks.to_pylist()), dtype)

"""DataFrame helpers shared by the corpus operators."""

import json
from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    array,
    bit_or,
    broadcast,
    call_function,
    col,
    from_json,
    getbit,
    inline,
    lit,
    sequence,
    shiftright,
    shiftrightunsigned,
    struct,
    transform,
    when,
    xxhash64,
)

from ledgerloom.plans.lineage import materialize
from ledgerloom.session import session_settings

SIEVE_BITS = 22
_MARKS_PER_KEY = 4
_RELEASE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def materialise(df: DataFrame, purpose: str) -> DataFrame:
    """Materialise ``df`` to shared storage and clean up its upstream shuffle files."""
    with session_settings(df.sparkSession, {_RELEASE_SHUFFLES: "true"}):
        return materialize(df, purpose)


def document_key() -> Column:
    """Return a non-null join key that distinguishes different texts with the same id."""
    return struct("doc_id", xxhash64("text").alias("text_hash"))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def split_by_bloom_filter(
    rows: DataFrame, key: Column, lookup_keys: DataFrame, bits: int = SIEVE_BITS
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into possible matches and definite non-matches, without shuffling them.

    ``key`` is tested against the single column of ``lookup_keys``, so only the possible matches
    need an exact join. The test uses a broadcast blocked Bloom filter of at most ``2 ** bits``
    64-bit blocks. At six keys per block the false positive rate is about 1%; more keys only
    raise that rate.
    """
    block_col = unique_column_name(rows, "cell")
    bitmap_col = unique_column_name(rows, "marks")

    def locate_bits(value: Column) -> tuple[Column, list[Column]]:
        """Return the block index (high hash bits) and its bit positions (low hash bits)."""
        hashed = xxhash64(value)
        positions = (
            shiftright(hashed, 6 * i).bitwiseAND(63) for i in range(_MARKS_PER_KEY)
        )
        return shiftrightunsigned(hashed, 64 - bits), [
            pos.cast("int") for pos in positions
        ]

    build_block, build_positions = locate_bits(lookup_keys[0])
    masks = (
        call_function("shiftleft", lit(1).cast("long"), pos) for pos in build_positions
    )
    bloom_filter = broadcast(
        lookup_keys.groupBy(build_block.alias(block_col)).agg(
            bit_or(reduce(lambda acc, mask: acc.bitwiseOR(mask), masks)).alias(
                bitmap_col
            )
        )
    )
    probe_block, probe_positions = locate_bits(key)
    conditions = [
        probe_block == col(block_col),
        *(getbit(bitmap_col, pos) == 1 for pos in probe_positions),
    ]
    return rows.join(bloom_filter, conditions, "left_semi"), rows.join(
        bloom_filter, conditions, "left_anti"
    )


def bounded_sample(rows: DataFrame, max_rows: int) -> DataFrame:
    """Return a deterministic sample of at most ``max_rows`` rows, selected by row hash."""
    return rows.orderBy(xxhash64(*rows.columns), *rows.columns).limit(max_rows)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if it is used inside a lambda."""
    return transform(array(value), lambda bound: body(bound))[0]


def nested_literal(value: Sequence | Mapping, data_type: str) -> Column:
    """Embed a nested value, such as a small model, as a single literal in the query plan."""
    return from_json(lit(json.dumps(value)), data_type)


def literal_table(
    spark: SparkSession, rows: Sequence[Mapping], fields: str
) -> DataFrame:
    """Build a small DataFrame from literal rows without needing Python on the executors."""
    return spark.range(1, numPartitions=1).select(
        inline(nested_literal(rows, f"array<struct<{fields}>>"))
    )


def indexes(count: Column) -> Column:
    """Return the integers in ``[0, count)``, or an empty array if ``count`` is not positive."""
    return when(count > 0, sequence(lit(0), count - 1)).otherwise(array())


def total(
    values: Column, term: Callable[[Column], Column] = lambda value: value
) -> Column:
    """Return the sum of ``term`` over an array's elements, as a double."""
    return aggregate(values, lit(0.0), lambda acc, value: acc + term(value))

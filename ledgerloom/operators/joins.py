"""Lookup joins and key filters.

None of these operators forces a broadcast. Spark broadcasts a side whose measured size is below
``spark.sql.autoBroadcastJoinThreshold``; otherwise it shuffles, and adaptive query execution
splits skewed partitions.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit
from pyspark.sql.types import (
    DateType,
    DecimalType,
    IntegralType,
    StringType,
    TimestampNTZType,
)

from ledgerloom.functions.columns import quoted

# Maximum size of an IN list pushed down to a data source.
MAX_PUSHED_VALUES = 1000
# Larger sets of integer keys are bucketed, then pushed down as a limited number of ranges.
_BUCKETS, _MAX_PUSHED_RANGES = 4096, 64
_TYPES_EXACT_AS_TEXT = (
    IntegralType,
    DecimalType,
    StringType,
    DateType,
    TimestampNTZType,
)


@dataclass(frozen=True)
class Lookup:
    """A lookup that joins ``table`` on ``key`` = ``fact_key`` and selects ``value`` as ``name``."""

    table: DataFrame
    key: str
    fact_key: str
    value: str
    name: str


def enrich(fact_df: DataFrame, *lookups: Lookup) -> DataFrame:
    """Left join each lookup's value onto ``fact_df``. Null or unmatched keys produce null."""
    for lookup in lookups:
        lookup_df = lookup.table.select(
            col(lookup.key).alias(lookup.fact_key), col(lookup.value).alias(lookup.name)
        )
        fact_df = fact_df.join(lookup_df, lookup.fact_key, "left")
    return fact_df


def filter_by_keys(
    table: DataFrame, keys_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows of ``table`` whose keys appear in ``keys_df``, using a left semi join."""
    return _semi_join(table, keys_df.select(*keys).distinct(), keys)


def build_key_filter(
    keys_df: DataFrame, keys: Sequence[str]
) -> Callable[[DataFrame], DataFrame]:
    """Build a filter like :func:`filter_by_keys` for tables much larger than ``keys_df``.

    The first key is also filtered with :func:`build_pushdown_predicate`. ``keys_df`` is evaluated
    eagerly, so it should be aggregated and cached.
    """
    predicate = build_pushdown_predicate(keys_df, keys[0])
    return lambda table: _semi_join(
        table.filter(predicate), keys_df.select(*keys), keys
    )


def build_pushdown_predicate(keys_df: DataFrame, key: str) -> Column:
    """Build a pushdown predicate that matches at least every non-null ``key`` in ``keys_df``.

    Uses an IN list for small key sets and ranges otherwise, which enables data skipping on sorted
    files and database indexes. Values are collected as hex-encoded strings so that neither
    Python's time zone nor special characters can alter the predicate.
    """
    data_type = keys_df.schema[key].dataType
    column = quoted(key)
    if not isinstance(data_type, _TYPES_EXACT_AS_TEXT):
        return lit(True)

    def collect_literals(df: DataFrame) -> list[str]:
        rows = df.selectExpr(f"hex(CAST({column} AS STRING))").collect()
        return [
            f"CAST(string(X'{hex_value}') AS {data_type.simpleString()})"
            for (hex_value,) in rows
        ]

    non_null_df = keys_df.select(column).dropna()
    literals = collect_literals(non_null_df.distinct().limit(MAX_PUSHED_VALUES + 1))
    if len(literals) <= MAX_PUSHED_VALUES:
        return expr(f"{column} IN ({', '.join(literals)})" if literals else "false")
    bounds_expr = f"explode(array(min({column}), max({column}))) AS {column}"
    min_key, max_key = collect_literals(non_null_df.selectExpr(bounds_expr))
    ranges = [(min_key, max_key)]
    if isinstance(data_type, IntegralType):
        bucket = f"width_bucket({column}, {min_key}, {max_key}, {_BUCKETS})"
        bucket_bounds = (
            non_null_df.groupBy(expr(bucket))
            .agg(F.min(column), F.max(column))
            .collect()
        )
        ranges = _merge_closest_ranges(sorted(row[1:] for row in bucket_bounds))
    return expr(
        " OR ".join(f"{column} >= {low} AND {column} <= {high}" for low, high in ranges)
    )


def _merge_closest_ranges(ranges: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Merge sorted ranges across the smallest gaps until at most ``_MAX_PUSHED_RANGES`` remain."""
    indices_by_gap = sorted(
        range(1, len(ranges)), key=lambda i: ranges[i - 1][1] - ranges[i][0]
    )
    split_points = [0, *sorted(indices_by_gap[: _MAX_PUSHED_RANGES - 1]), len(ranges)]
    return [
        (ranges[start][0], ranges[stop - 1][1])
        for start, stop in pairwise(split_points)
    ]


def _semi_join(table: DataFrame, keys_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Left semi join on ``keys``, preserving column order, which Spark's join by name does not."""
    join_condition = " AND ".join(
        f"kept.{key} = wanted.{key}" for key in map(quoted, keys)
    )
    return table.alias("kept").join(
        keys_df.alias("wanted"), expr(join_condition), "left_semi"
    )

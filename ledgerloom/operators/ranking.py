"""Top-N selection and deterministic fixed-size sampling."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import lit, row_number, xxhash64


def top_rows(
    df: DataFrame,
    sort_cols: Sequence[Column | str],
    n: int,
    rank_col: str,
    first: int = 1,
) -> DataFrame:
    """Return the top ``n`` rows by ``sort_cols``, with a leading ``rank_col`` starting at ``first``.

    Each task keeps only its local top ``n`` rows, which avoids a global sort.
    """
    rank = row_number().over(Window.orderBy(*sort_cols)) + (first - 1)
    return df.orderBy(*sort_cols).limit(n).select(rank.alias(rank_col), "*")


def sample_rows(df: DataFrame, key: str, n: int, seed: int) -> DataFrame:
    """Sample ``n`` rows without replacement, numbered from 0 in ``sample_no``.

    Rows are selected by a seeded hash of the unique ``key``, so the sample is independent of
    row order and partitioning.
    """
    hashed_df = df.withColumn("_lot", xxhash64(lit(seed), key))
    return top_rows(hashed_df, ["_lot", key], n, "sample_no", first=0).drop("_lot")

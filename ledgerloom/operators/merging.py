"""Merge batches of deltas into stored aggregates."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame

from ledgerloom.functions.columns import quoted
from ledgerloom.operators.joins import build_key_filter
from ledgerloom.plans.lineage import cached
from ledgerloom.sources.batch_log import Batch
from ledgerloom.sources.versioned import VersionedTable


def add_deltas(
    existing_df: DataFrame, deltas: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add ``deltas`` to ``existing_df`` and return only the affected rows.

    Both inputs must have one row per key. Each non-key column of ``deltas`` is added to the
    existing column of the same name, treating nulls as 0. ``change`` is "updated" or "inserted".
    """
    measure_cols = [name for name in deltas.columns if name not in keys]
    passthrough_cols = [
        name for name in existing_df.columns if name not in (*deltas.columns, "change")
    ]
    flagged_df = existing_df.selectExpr("*", "true AS _found").alias("old")
    return (
        deltas.alias("delta")
        .join(flagged_df, list(keys), "left")
        .selectExpr(
            *map(quoted, [*keys, *passthrough_cols]),
            *(
                f"coalesce(old.{name}, 0) + coalesce(delta.{name}, 0) AS {name}"
                for name in map(quoted, measure_cols)
            ),
            "IF(_found, 'updated', 'inserted') AS change",
        )
    )


def upsert_deltas(
    table: VersionedTable,
    deltas: DataFrame,
    batch: Batch,
    derived_cols: Mapping[str, Column] | None = None,
) -> None:
    """Add ``deltas`` to ``table``, inserting missing keys. Skip the batch if already applied.

    Keys must not be null. If the table has a ``change`` column, it records the last operation
    on each row. ``derived_cols``, such as ratios, are recomputed from the updated sums.
    """
    if table.has_applied(batch):
        return
    with cached(deltas):
        existing_df = table.read(build_key_filter(deltas, table.keys()))
        merged_df = add_deltas(existing_df, deltas, table.keys())
        table.upsert(merged_df.withColumns(dict(derived_cols or {})), batch)

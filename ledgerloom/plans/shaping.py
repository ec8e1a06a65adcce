"""Query plan tuning that the optimizer cannot apply automatically."""

from contextlib import AbstractContextManager

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import array, col, explode

from ledgerloom.session import session_settings
from ledgerloom.sources.tables import empty_table

_MAX_FAN_OUT = 32
_ROWS_PER_SMALL_TASK = 5000
_AQE_DISABLED_SETTINGS = {"spark.sql.adaptive.enabled": "false"}


def ensure_parallelism(df: DataFrame) -> DataFrame:
    """Repartition a scan to use idle cores before expensive per-row work.

    A scan that already uses most cores, as any large scan does, is not shuffled.
    """
    if df.isStreaming:
        return df
    num_splits = df.rdd.getNumPartitions()
    target_count = min(
        df.sparkSession.sparkContext.defaultParallelism, num_splits * _MAX_FAN_OUT
    )
    return df.repartition(target_count) if 0 < num_splits * 2 <= target_count else df


def with_column_no_inline(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add an expensive column that is evaluated once per row, however often it is referenced.

    The optimizer inlines a projected expression into every filter that references it, but
    cannot inline through a generator.
    """
    return df.withColumn(name, explode(array(expr)))


def prepare_for_skew_join(aggregated_df: DataFrame) -> DataFrame:
    """Prepare an aggregate for a join against data that may have a skewed key.

    AQE splits a skewed partition only if both sides are shuffled for the join itself. An
    aggregate is already partitioned by its key, so this hides that partitioning from the planner.
    """
    first_key = aggregated_df.columns[0]
    return with_column_no_inline(aggregated_df, first_key, col(first_key))


def bind_to_session(spark: SparkSession, df: DataFrame) -> DataFrame:
    """Bind ``df`` to another session, such as a stream's, to plan it with that session's config."""
    return empty_table(spark, df.schema).union(df)


def collect_aggregates(df: DataFrame, *agg_exprs: Column) -> Row:
    """Collect global aggregates in a single job. No other thread may be using the session."""
    with session_settings(df.sparkSession, _AQE_DISABLED_SETTINGS):
        return df.agg(*agg_exprs).collect()[0]


def tune_for_row_count(spark: SparkSession, row_count: int) -> AbstractContextManager:
    """Temporarily tune the session for about ``row_count`` rows. No other thread may be using it.

    AQE is disabled for inputs that need at most one small task per core: replanning after every
    stage would take longer than the work itself, and no key can be skewed enough to need it.
    """
    num_tasks = row_count // _ROWS_PER_SMALL_TASK + 1
    is_small = num_tasks <= min(spark.sparkContext.defaultParallelism, _MAX_FAN_OUT)
    overrides = {
        **_AQE_DISABLED_SETTINGS,
        "spark.sql.shuffle.partitions": str(num_tasks),
    }
    return session_settings(spark, overrides if is_small else {})

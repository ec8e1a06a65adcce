"""Reports on stored balances, and helpers that prepare balance rows for downstream stores."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count, count_distinct, length

from ledgerloom.functions.columns import sum_or_zero
from ledgerloom.functions.hashing import jvm_string_hash, murmur2, partition_of
from ledgerloom.functions.periods import periods_through, periods_until
from ledgerloom.ledger.model import (
    ACCOUNT_KEY,
    CURRENT_PERIOD,
    LEVEL_WIDTH,
    PERIOD,
    amounts,
)
from ledgerloom.operators.ids import start_of_free_ids, with_new_ids
from ledgerloom.operators.partitioning import write_sorted_by_key


def category_totals(balances: DataFrame) -> DataFrame:
    """Sum top-level accounts, which already include their children, by company, month, category."""
    ending_net = col("ending_debit_amount") - col("ending_credit_amount")
    return (
        balances.filter(length("subject_code") == LEVEL_WIDTH)
        .groupBy("company_id", PERIOD, "subject_category")
        .agg(
            count("*").alias("accounts"),
            *(sum_or_zero(name).alias(name) for name in amounts("current", "ending")),
        )
        .withColumn("ending_net", ending_net.cast("decimal(26,2)"))
    )


def shard_totals(balances: DataFrame) -> DataFrame:
    """Count rows and distinct companies, and sum debits and credits, by shard and month."""
    return balances.groupBy("shard_no", PERIOD).agg(
        count("*").alias("row_count"),
        count_distinct("company_id").alias("companies"),
        *(sum_or_zero(name).alias(name) for name in amounts("current")),
    )


def month_ranges(
    balances: DataFrame, current_period: int = CURRENT_PERIOD
) -> DataFrame:
    """List each account's periods from its earliest, including and excluding ``current_period``."""
    first_periods = balances.groupBy(*ACCOUNT_KEY).agg(
        F.min(PERIOD).alias("first_period")
    )
    return first_periods.withColumns(
        {
            "months_through": periods_through("first_period", current_period),
            "months_until": periods_until("first_period", current_period),
        }
    )


def assign_ids_to_missing_rows(
    chart: DataFrame, balances: DataFrame, period: int = CURRENT_PERIOD
) -> DataFrame:
    """Return accounts with no balance row in ``period``, each with an unused ``sequence_id``."""
    missing = chart.join(
        balances.filter(col(PERIOD) == period), ACCOUNT_KEY, "left_anti"
    )
    new_rows = missing.selectExpr(
        *ACCOUNT_KEY, "subject_id", "CAST(NULL AS BIGINT) AS sequence_id"
    )
    id_offset = start_of_free_ids(balances, "sequence_id")
    return with_new_ids(
        new_rows.sortWithinPartitions(*ACCOUNT_KEY), "sequence_id", id_offset
    )


def with_partition_numbers(balances: DataFrame, partitions: int) -> DataFrame:
    """Compute each row's partition in external systems by company, full key and message key."""
    full_key = concat_ws("", "company_id", PERIOD, "subject_code")
    message_key = concat_ws("|", *ACCOUNT_KEY)
    return balances.withColumn("key_hash", jvm_string_hash(full_key)).select(
        "sequence_id",
        partition_of("company_id", partitions).alias("company_partition"),
        "key_hash",
        partition_of("key_hash", partitions).alias("key_partition"),
        partition_of(murmur2(message_key), partitions).alias("topic_partition"),
    )


def write_partitioned_by_account(
    balances: DataFrame, path: str, partitions: int
) -> DataFrame:
    """Partition by account and write one file per partition, sorted by company, month and code."""
    sort_cols = ["company_id", PERIOD, "subject_code"]
    return write_sorted_by_key(
        balances, path, ACCOUNT_KEY, sort_cols, partitions, "account_order"
    )

"""Data quality checks and profiling for voucher lines and voucher messages."""

from collections.abc import Sequence
from datetime import date
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    count,
    count_distinct,
    hll_sketch_agg,
    hll_sketch_estimate,
    isnotnull,
    octet_length,
    when,
    xxhash64,
)

from ledgerloom.functions import periods
from ledgerloom.functions.columns import sum_or_zero
from ledgerloom.functions.packed_ids import unpack_id
from ledgerloom.functions.text import ordered_string_agg
from ledgerloom.functions.times import date_to_epoch_ms, from_epoch_micros
from ledgerloom.ledger.model import (
    ACCOUNT_KEY,
    ACCOUNT_MONTH_KEY,
    BOOKS_UTC_OFFSET,
    CURRENT_PERIOD,
    PERIOD,
    amounts,
)
from ledgerloom.sources.parquet import query_parquet

# 2^14 HyperLogLog registers give a relative standard error below 1%.
_SKETCH_BITS = 14


def search_lines(
    spark: SparkSession,
    path: str,
    currencies: Sequence[str],
    first_day: date,
    last_day: date,
    amount_above: Decimal,
    qty_below: Decimal,
    name_part: str,
) -> DataFrame:
    """Query a Parquet file of voucher lines directly; null quantities pass the quantity filter."""
    currency_params = {
        f"currency_{index}": code for index, code in enumerate(currencies)
    }
    statement = f"""
        SELECT voucher_items_id, company_id, voucher_time, subject_full_name, currency_code,
               subject_amount AS amount, qty
        FROM {{file}}
        WHERE currency_code IN ({", ".join(f":{name}" for name in currency_params)})
          AND voucher_time BETWEEN :first_day AND :last_day
          AND subject_amount > :amount_above
          AND (qty IS NULL OR qty < :qty_below)
          AND contains(subject_full_name, :name_part)
    """
    filter_params = {
        "first_day": first_day,
        "last_day": last_day,
        "amount_above": amount_above,
        "qty_below": qty_below,
        "name_part": name_part,
    }
    return query_parquet(spark, statement, path, currency_params | filter_params)


def compare_with_chart(items: DataFrame, chart: DataFrame) -> DataFrame:
    """Inner join lines to the chart of accounts and flag name or direction mismatches."""
    return (
        items.alias("item")
        .join(chart.alias("master"), ACCOUNT_KEY)
        .selectExpr(
            "voucher_items_id",
            *ACCOUNT_KEY,
            "item.subject_full_name AS item_full_name",
            "master.subject_full_name AS master_full_name",
            "item.lending_direction AS item_direction",
            "master.lending_direction AS master_direction",
            """NOT (item_full_name <=> master_full_name AND item_direction <=> master_direction)
               AS differs""",
        )
    )


def with_stored_balance(items: DataFrame, balances: DataFrame) -> DataFrame:
    """Left join each line to the stored ending amounts for its account and month."""
    lines = items.withColumn(PERIOD, periods.period_of("voucher_time"))
    return lines.join(balances, ACCOUNT_MONTH_KEY, "left").select(
        "voucher_items_id",
        *ACCOUNT_MONTH_KEY,
        "subject_amount",
        "sequence_id",
        *amounts("ending"),
    )


def with_calendar_columns(
    items: DataFrame, current_period: int = CURRENT_PERIOD
) -> DataFrame:
    """Derive the ledger's date formats and accounting period columns from each line's date."""
    return items.withColumn(PERIOD, periods.period_of("voucher_time")).select(
        "voucher_items_id",
        periods.day_number("voucher_time").alias("day_number"),
        PERIOD,
        periods.add_periods(PERIOD, 1).alias("next_period"),
        periods.add_periods(PERIOD, -3).alias("earlier_period"),
        periods.first_day(PERIOD).alias("month_start"),
        periods.first_day(periods.year_of(PERIOD)).alias("year_start"),
        periods.periods_between(PERIOD, current_period).alias("months_to_current"),
        date_to_epoch_ms("voucher_time", BOOKS_UTC_OFFSET).alias("epoch_ms"),
    )


def collect_account_codes(items: DataFrame) -> DataFrame:
    """Collect each voucher's account codes into a sorted, comma-separated string."""
    return items.groupBy("voucher_id").agg(
        ordered_string_agg("subject_code", ",", order_by="subject_code").alias(
            "subject_codes"
        ),
        count("subject_code").alias("code_count"),
    )


def find_unpaired_amounts(items: DataFrame) -> DataFrame:
    """XOR each voucher's amounts in cents; equal pairs cancel, revealing a single unpaired one."""
    cents = (col("subject_amount") * 100).cast("bigint")
    return (
        items.filter("subject_amount IS NOT NULL")
        .groupBy("voucher_id")
        .agg(count("*").alias("amounts"), bit_xor(cents).alias("xor_cents"))
    )


def compute_company_sizes(items: DataFrame) -> DataFrame:
    """Total the lines, vouchers, amounts and text bytes per company, and add the company count.

    The data is skewed: a few companies have most lines. Pre-aggregating per voucher spreads them
    over all tasks, and the final aggregation receives one partial row per company and task.
    """
    per_voucher = items.groupBy("company_id", "voucher_id").agg(
        count("*").alias("lines"),
        F.sum("subject_amount").alias("amount"),
        F.sum(octet_length("voucher_abstract")).alias("bytes"),
    )
    company_count = items.agg(count_distinct("company_id"))
    return (
        per_voucher.groupBy("company_id")
        .agg(
            F.sum("lines").alias("item_count"),
            count("voucher_id").alias("voucher_count"),
            sum_or_zero("amount").cast("decimal(26,2)").alias("total_amount"),
            sum_or_zero("bytes").alias("abstract_bytes"),
        )
        .withColumn("key_count", company_count.scalar())
    )


def estimate_monthly_cardinality(items: DataFrame) -> DataFrame:
    """Estimate distinct companies, vouchers and accounts per month, shuffling only sketches."""
    account_hash = when(isnotnull("subject_code"), xxhash64(*ACCOUNT_KEY))
    return items.groupBy(periods.period_of("voucher_time").alias(PERIOD)).agg(
        count("*").alias("item_count"),
        _estimate_distinct("company_id").alias("companies"),
        _estimate_distinct("voucher_id").alias("vouchers"),
        _estimate_distinct(account_hash).alias("accounts"),
    )


def find_duplicate_vouchers(vouchers: DataFrame) -> DataFrame:
    """Find voucher ids that appear in more than one accepted message."""
    return (
        vouchers.groupBy("voucher_id")
        .agg(
            count("*").alias("messages"),
            F.min("sent_at").alias("first_sent_at"),
            F.max("sent_at").alias("last_sent_at"),
        )
        .filter("messages > 1")
    )


def decode_voucher_ids(vouchers: DataFrame) -> DataFrame:
    """Unpack each distinct voucher id into its time, data centre, worker and sequence number."""
    unpacked = (
        vouchers.select("voucher_id").distinct().withColumns(unpack_id("voucher_id"))
    )
    created_at = from_epoch_micros(col("created_ms") * 1000).alias("created_at")
    return unpacked.select(
        "voucher_id", "created_ms", created_at, "data_centre", "worker", "sequence_no"
    )


def _estimate_distinct(column: Column | str) -> Column:
    return hll_sketch_estimate(hll_sketch_agg(column, _SKETCH_BITS))

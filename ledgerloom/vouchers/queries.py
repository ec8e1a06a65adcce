"""Entry points that run the voucher jobs and reports on a directory of tables."""

from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc_nulls_last

from ledgerloom.ledger.messages import (
    filter_accepted,
    decode_vouchers,
    explode_voucher_lines,
)
from ledgerloom.operators.ranking import top_rows
from ledgerloom.operators.renaming import with_schema_by_position
from ledgerloom.plans.lineage import create_scratch_folder
from ledgerloom.sources.batch_log import Batch
from ledgerloom.sources.tables import read_table, table_path
from ledgerloom.sources.topics import FolderTopic
from ledgerloom.vouchers import reports

# Schema of the application's voucher line record, in the table's column order.
APPLICATION_ITEM_SCHEMA = """
    voucherItemsId string, voucherId string, companyId bigint, voucherTime date,
    voucherAbstract string, subjectId bigint, subjectCode string, subjectFullName string,
    currencyCode string, exchangeRate double, originalAmount double, subjectAmount double,
    voucherDirection int, lendingDirection int, saleUnitName string, qty double,
    notaxActPrice double, subjectSort string
"""


def voucher_decode_items(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Decode the items of all well-formed voucher messages into flat, typed rows."""
    position_columns = ["partition_no", "record_offset", "item_no"]
    lines = explode_voucher_lines(_read_vouchers(spark, sf_dir)).drop("is_carry")
    return lines.select(*position_columns, *lines.drop(*position_columns).columns)


def duplicate_voucher_ids(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find voucher ids that were sent more than once, which the ledger would post again."""
    return reports.find_duplicate_vouchers(_read_vouchers(spark, sf_dir))


def voucher_id_fields(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Decode each voucher id into its creation time, data centre, worker and sequence number."""
    return reports.decode_voucher_ids(_read_vouchers(spark, sf_dir))


def voucher_code_lists(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each voucher's account codes as one comma-separated string."""
    return reports.collect_account_codes(_read_items(spark, sf_dir))


def voucher_unpaired_amount(spark: SparkSession, sf_dir: str) -> DataFrame:
    """XOR each voucher's amounts to detect a single unpaired amount."""
    return reports.find_unpaired_amounts(_read_items(spark, sf_dir))


def voucher_items_positional_schema(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rename and cast voucher line columns to the application's schema by position."""
    return with_schema_by_position(_read_items(spark, sf_dir), APPLICATION_ITEM_SCHEMA)


def largest_voucher_items(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top ten lines by amount, breaking ties by earliest date, then by id."""
    lines = _read_items(spark, sf_dir).select(
        "voucher_items_id", "company_id", "voucher_time", "subject_amount"
    )
    order_by = [desc_nulls_last("subject_amount"), "voucher_time", "voucher_items_id"]
    return top_rows(lines, order_by, 10, "position")


def file_sql_item_search(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find large CNY and USD sub-account lines from 2023 with a low or null quantity."""
    return reports.search_lines(
        spark,
        table_path(sf_dir, "voucher_items"),
        currencies=["CNY", "USD"],
        first_day=date(2023, 1, 1),
        last_day=date(2023, 12, 31),
        amount_above=Decimal(1000),
        qty_below=Decimal(10),
        name_part="-",
    )


def item_subject_join(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Check voucher lines against the name and direction in the chart of accounts."""
    chart = read_table(spark, sf_dir, "subject_info")
    return reports.compare_with_chart(_read_items(spark, sf_dir), chart)


def item_balance_left_join(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Left join each voucher line to the stored balance for its account and month."""
    balances = read_table(spark, sf_dir, "subject_balances")
    return reports.with_stored_balance(_read_items(spark, sf_dir), balances)


def period_arithmetic(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Derive the day number, period, offset periods and epoch time of each voucher line."""
    return reports.with_calendar_columns(_read_items(spark, sf_dir))


def skewed_key_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the volume of voucher lines per company."""
    return reports.compute_company_sizes(_read_items(spark, sf_dir))


def distinct_keys_approx(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate distinct companies, vouchers and accounts per month, for sizing ledger runs."""
    return reports.estimate_monthly_cardinality(_read_items(spark, sf_dir))


def _read_items(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "voucher_items")


def _read_vouchers(spark: SparkSession, sf_dir: str) -> DataFrame:
    return filter_accepted(
        decode_vouchers(read_table(spark, sf_dir, "voucher_messages"))
    )

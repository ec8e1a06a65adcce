"""Account and stored balance queries that run against a directory of tables."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.accounts import chart, stored_balances
from ledgerloom.ledger.model import ACCOUNT_MONTH_KEY, DATABASE_TEXT_TYPES
from ledgerloom.operators.renaming import with_camel_case_names
from ledgerloom.plans.lineage import create_scratch_folder
from ledgerloom.sources.jdbc import session_database
from ledgerloom.sources.tables import read_table

PARTITIONS = 6

CHART_COLUMN_TYPES = {
    "subject_id": "BIGINT",
    "company_id": "BIGINT",
    "subject_code": DATABASE_TEXT_TYPES["subject_code"],
    "subject_name": DATABASE_TEXT_TYPES["subject_name"],
    "subject_full_name": DATABASE_TEXT_TYPES["subject_full_name"],
    "initial_amount": "DECIMAL(10,2)",
    "initial_qty": "DECIMAL(20,8)",
    "shard_no": "INTEGER",
}


def subject_parent_join(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Join each account to its parent account."""
    return chart.with_parents(_read_chart(spark, sf_dir))


def subject_children_reduce(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate child accounts into one row per parent."""
    return chart.aggregate_children_by_parent(_read_chart(spark, sf_dir))


def subject_camel_case_names(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the chart of accounts with the application's camelCase column names."""
    return with_camel_case_names(_read_chart(spark, sf_dir))


def ledger_category_totals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sum stored balances by company, month and account category."""
    return stored_balances.category_totals(_read_balances(spark, sf_dir))


def period_month_ranges(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List the periods from each account's earliest stored period to the current one."""
    return stored_balances.month_ranges(_read_balances(spark, sf_dir))


def assign_unique_ids(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign new row ids to accounts that have no balance row in the current month."""
    return stored_balances.assign_ids_to_missing_rows(
        _read_chart(spark, sf_dir), _read_balances(spark, sf_dir)
    )


def partition_numbers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the partitions that message producers and database writers assign to balance rows."""
    return stored_balances.with_partition_numbers(
        _read_balances(spark, sf_dir), PARTITIONS
    )


def partition_by_account(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write balances to six partitions by account, in month order, and return the written rows."""
    balances = _read_balances(spark, sf_dir).select("sequence_id", *ACCOUNT_MONTH_KEY)
    output_path = f"{create_scratch_folder(spark, 'writers')}/balances"
    return stored_balances.write_partitioned_by_account(
        balances, output_path, PARTITIONS
    )


def _read_chart(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "subject_info")


def _read_balances(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "subject_balances")

"""Entry points that run the ledger's jobs and reports against a directory of tables.

Jobs that write output use the session's shared scratch directory and return the stored data.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.ledger import audits, statements
from ledgerloom.ledger.messages import (
    filter_accepted,
    decode_postings,
    decode_vouchers,
    posting_origin,
    filter_rejected,
)
from ledgerloom.ledger.model import (
    ACCOUNT_KEY,
    ACCOUNT_MONTH_KEY,
    CURRENT,
    CURRENT_PERIOD,
    DATABASE_TEXT_TYPES,
    MEASURES,
    amounts,
    as_total,
    line_type,
)
from ledgerloom.ledger.postings import (
    item_postings,
    monthly_totals,
    split_debit_credit,
    with_rejection_reason,
    with_carry_flag,
)
from ledgerloom.operators.joins import filter_by_keys
from ledgerloom.operators.merging import upsert_deltas
from ledgerloom.plans.lineage import cached, create_scratch_folder
from ledgerloom.sources.batch_log import Batch, BatchLog
from ledgerloom.sources.jdbc import session_database
from ledgerloom.sources.keyed import KeyedTable
from ledgerloom.sources.tables import read_table, stream_table
from ledgerloom.sources.topics import FolderTopic
from ledgerloom.sources.versioned import VersionedTable


def ledger_split_debit_credit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Split each voucher line into debit and credit measures and flag carry-over vouchers."""
    lines = split_debit_credit(
        with_carry_flag(read_table(spark, sf_dir, "voucher_items"))
    )
    return lines.select(
        "voucher_items_id", "voucher_id", *ACCOUNT_KEY, "is_carry", *CURRENT
    )


def ledger_monthly_postings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sum debits and credits per company and month at every level of the account hierarchy."""
    totals = monthly_totals(item_postings(read_table(spark, sf_dir, "voucher_items")))
    return totals.selectExpr(*ACCOUNT_MONTH_KEY, "postings AS line_count", *CURRENT)


def balances_of_posted_accounts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the stored balances of accounts that have pending postings."""
    balances = read_table(spark, sf_dir, "subject_balances")
    matched_balances = filter_by_keys(
        balances, _pending_postings(spark, sf_dir), ACCOUNT_KEY
    )
    return matched_balances.select(
        "sequence_id", *ACCOUNT_MONTH_KEY, *amounts("ending")
    )


def ledger_unapplied_postings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return totals of rejected pending postings per account and month, with the reason."""
    chart = read_table(spark, sf_dir, "subject_info")
    validated_totals = with_rejection_reason(
        _pending_totals(spark, sf_dir), chart, CURRENT_PERIOD
    )
    return filter_rejected(validated_totals).selectExpr(
        *ACCOUNT_MONTH_KEY,
        "reason",
        "postings",
        "current_debit_amount AS debit_amount",
        "current_credit_amount AS credit_amount",
    )


def ledger_additive_upsert(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Idempotently upsert the pending postings, adding them to the stored monthly movements."""
    movements = read_table(spark, sf_dir, "subject_balances").selectExpr(
        *ACCOUNT_MONTH_KEY,
        *(as_total(name, name) for name in CURRENT),
        "'kept' AS change",
    )
    table = VersionedTable(spark, create_scratch_folder(spark, "movements"))
    table.create(movements, ACCOUNT_MONTH_KEY)
    deltas = _pending_totals(spark, sf_dir).select(*ACCOUNT_MONTH_KEY, *CURRENT)
    for _ in range(2):
        upsert_deltas(table, deltas, Batch("pending-postings"))
    return table.read()


def ledger_account_statement(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each account's voucher lines, numbered by date, with running debits and credits."""
    items = read_table(spark, sf_dir, "voucher_items")
    return statements.account_statements(
        items, read_table(spark, sf_dir, "subject_info")
    )


def ledger_trial_balance(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each company's trial balance for the current period."""
    balances = read_table(spark, sf_dir, "subject_balances")
    chart = read_table(spark, sf_dir, "subject_info")
    return statements.trial_balance(balances, chart, CURRENT_PERIOD)


def ledger_unbalanced_vouchers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find vouchers whose debits and credits differ, with both totals."""
    return audits.find_unbalanced_vouchers(read_table(spark, sf_dir, "voucher_items"))


def ledger_continuity_breaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find stored balances that do not reconcile with the prior month and their own movements."""
    return audits.find_continuity_breaks(read_table(spark, sf_dir, "subject_balances"))


def ledger_hierarchy_differences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find stored months where a parent account's movements differ from its children's total."""
    return audits.find_hierarchy_differences(
        read_table(spark, sf_dir, "subject_balances")
    )


def _pending_postings(spark: SparkSession, sf_dir: str) -> DataFrame:
    return filter_accepted(
        decode_postings(read_table(spark, sf_dir, "posting_messages"))
    )


def _pending_totals(spark: SparkSession, sf_dir: str) -> DataFrame:
    return monthly_totals(_pending_postings(spark, sf_dir))

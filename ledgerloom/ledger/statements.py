"""Accounting reports: account statements and the trial balance."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, length, lit, struct, when

from ledgerloom.ledger.model import (
    ACCOUNT_KEY,
    DEBIT,
    LEVEL_WIDTH,
    PERIOD,
    amounts,
    as_total,
)
from ledgerloom.ledger.postings import split_debit_credit, explode_account_levels
from ledgerloom.operators.running import with_running_sums
from ledgerloom.plans.lineage import materialize
from ledgerloom.plans.shaping import prepare_for_skew_join


def account_statements(items: DataFrame, chart: DataFrame) -> DataFrame:
    """Return the voucher lines booked to each account in the chart, with running totals.

    An account's entries are numbered by date, voucher and line position. The totals start from
    its opening balance, and debits and credits are never netted. To handle skew, the sums are
    partitioned by day so that a high-volume account is spread across many tasks.
    """
    lines = explode_account_levels(
        split_debit_credit(items.withColumn("is_carry", lit(False)))
    )
    running_totals = with_running_sums(
        lines,
        ACCOUNT_KEY,
        block=["voucher_time"],
        order=["voucher_id", asc_nulls_last("subject_sort"), "voucher_items_id"],
        values={
            "entry_no": lit(1),
            "debits": col("current_debit_amount"),
            "credits": col("current_credit_amount"),
        },
    )
    opening_balances = chart.selectExpr(
        *ACCOUNT_KEY,
        "coalesce(initial_amount, 0) AS opening",
        f"lending_direction <=> {DEBIT} AS opens_in_debit",
    )
    return running_totals.join(opening_balances, ACCOUNT_KEY).selectExpr(
        *ACCOUNT_KEY,
        "entry_no",
        "voucher_items_id",
        "voucher_id",
        "voucher_time",
        "current_debit_amount AS debit_amount",
        "current_credit_amount AS credit_amount",
        as_total("debits + IF(opens_in_debit, opening, 0)", "running_debit_amount"),
        as_total("credits + IF(opens_in_debit, 0, opening)", "running_credit_amount"),
    )


def trial_balance(balances: DataFrame, chart: DataFrame, period: int) -> DataFrame:
    """Return each account's movements in ``period`` and its net closing debit or credit balance.

    The balance comes from the latest stored row as of ``period``, identified by ``source_period``,
    falling back to the opening balance. ``company_difference`` is the sum of the net balances of
    the company's top-level accounts, and is 0 when the books balance.
    """
    balance_struct = struct(PERIOD, *amounts("current", "ending"))
    latest_balances = balances.groupBy(*ACCOUNT_KEY).agg(
        F.max(when(col(PERIOD) <= period, balance_struct)).alias("source")
    )
    net = f"""IF(source IS NULL, IF(lending_direction = {DEBIT}, initial_amount, -initial_amount),
                 coalesce(source.ending_debit_amount, 0)
                     - coalesce(source.ending_credit_amount, 0))"""
    accounts = latest_balances.join(chart, ACCOUNT_KEY, "full").selectExpr(
        *ACCOUNT_KEY,
        f"source.{PERIOD} AS source_period",
        *(
            as_total(f"IF(source.{PERIOD} = {period:d}, source.{name}, NULL)", name)
            for name in amounts("current")
        ),
        as_total(net, "net"),
    )
    accounts = materialize(accounts, "trial-balance")
    top_level_accounts = accounts.filter(length("subject_code") == LEVEL_WIDTH)
    differences = top_level_accounts.groupBy("company_id").agg(
        F.sum("net").alias("difference")
    )
    return accounts.join(
        prepare_for_skew_join(differences), "company_id", "left"
    ).selectExpr(
        *accounts.drop("net").columns,
        as_total("greatest(net, 0)", "debit_balance"),
        as_total("greatest(-net, 0)", "credit_balance"),
        as_total("difference", "company_difference"),
    )

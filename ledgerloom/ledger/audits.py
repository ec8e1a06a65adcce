"""Data quality checks for invariants that the ledger assumes but does not enforce.

Posting only increments stored values, so input errors persist in the ledger indefinitely.
Each check returns the violations it finds; a consistent ledger produces no rows.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr, length

from ledgerloom.ledger.model import (
    ACCOUNT_KEY,
    ACCOUNT_MONTH_KEY,
    CREDIT,
    DEBIT,
    LEVEL_WIDTH,
    PERIOD,
    amounts,
    as_total,
)

_SIDES = {"debit": DEBIT, "credit": CREDIT}


def find_unbalanced_vouchers(items: DataFrame) -> DataFrame:
    """Return vouchers whose debit and credit totals differ."""
    side_totals = (
        as_total(
            f"sum(subject_amount) FILTER (WHERE voucher_direction = {code})",
            f"{side}_amount",
        )
        for side, code in _SIDES.items()
    )
    return (
        items.groupBy("voucher_id")
        .agg(count("*").alias("line_count"), *map(expr, side_totals))
        .filter("debit_amount <> credit_amount")
        .selectExpr("*", as_total("debit_amount - credit_amount", "difference"))
    )


def find_continuity_breaks(balances: DataFrame) -> DataFrame:
    """Return balances that do not roll forward correctly, with one row per affected ``side``.

    ``opening_gap`` is the initial amount minus the ending amount of the account's previous stored
    month; ``closing_gap`` is the ending amount minus the initial and current amounts.
    """
    account_window = f"OVER (PARTITION BY {', '.join(ACCOUNT_KEY)} ORDER BY {PERIOD})"
    with_previous = balances.selectExpr(
        *ACCOUNT_MONTH_KEY,
        *(
            f"coalesce({name}, 0) AS {name}"
            for name in amounts("initial", "current", "ending")
        ),
    ).selectExpr(
        "*",
        *(f"lag({name}) {account_window} AS last_{name}" for name in amounts("ending")),
    )
    gaps = []
    for side in _SIDES:
        initial = f"initial_{side}_amount"
        ending = f"ending_{side}_amount"
        opening_gap = as_total(f"{initial} - last_{ending}", "opening_gap")
        closing_gap = as_total(
            f"{ending} - {initial} - current_{side}_amount", "closing_gap"
        )
        gaps.append(f"struct('{side}' AS side, {opening_gap}, {closing_gap})")
    per_side = with_previous.selectExpr(
        *ACCOUNT_MONTH_KEY, f"inline(array({', '.join(gaps)}))"
    )
    return per_side.filter("opening_gap <> 0 OR closing_gap <> 0")


def find_hierarchy_differences(balances: DataFrame) -> DataFrame:
    """Return months in which a parent account's activity differs from the sum of its children's.

    Each difference is the parent's current amount minus its children's total. A parent with no
    row for that month is treated as 0, with ``has_row`` set to false.
    """
    debit, credit = (f"coalesce({name}, 0)" for name in amounts("current"))
    # Emit each row for its own account and, negated, for its parent, so only one shuffle is needed.
    contributions = f"""inline(array(
        (subject_code, true AS is_own, {debit} AS debit, {credit} AS credit),
        (left(subject_code, length(subject_code) - {LEVEL_WIDTH}) AS subject_code,
         false AS is_own, -{debit} AS debit, -{credit} AS credit)))"""
    return (
        balances.selectExpr("company_id", PERIOD, contributions)
        .filter(length("subject_code") >= LEVEL_WIDTH)
        .groupBy(*ACCOUNT_MONTH_KEY)
        .agg(
            expr("bool_or(is_own) AS has_row"),
            expr("count_if(NOT is_own) AS children"),
            *(expr(as_total(f"sum({side})", f"{side}_difference")) for side in _SIDES),
        )
        .filter("children > 0 AND (debit_difference <> 0 OR credit_difference <> 0)")
    )

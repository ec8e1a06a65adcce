"""Convert voucher lines to postings and aggregate postings into monthly totals."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, isnull, left, lit, sequence, when

from ledgerloom.functions.periods import period_of
from ledgerloom.ledger.messages import explode_voucher_lines
from ledgerloom.ledger.model import (
    ACCOUNT_KEY,
    ACCOUNT_MONTH_KEY,
    CARRY_OVER_NAME,
    CREDIT,
    CURRENT,
    DEBIT,
    LEVEL_WIDTH,
    PERIOD,
    as_total,
)
from ledgerloom.plans.shaping import prepare_for_skew_join

# The amount and quantity columns returned by :func:`monthly_totals`.
TOTAL_COLUMNS = [*CURRENT, "current_qty"]


def with_carry_flag(lines: DataFrame) -> DataFrame:
    """Add ``is_carry``: whether any line of the same voucher marks it as a carry-over.

    Joining to the few carry-over ids, rather than using a window over each voucher, avoids
    shuffling the lines as long as those ids are small enough to broadcast.
    """
    carry_over_lines = lines.filter(col("subject_full_name") == CARRY_OVER_NAME)
    carry_over_ids = prepare_for_skew_join(
        carry_over_lines.select("voucher_id").distinct()
    )
    flagged = lines.join(
        carry_over_ids.withColumn("is_carry", lit(True)), "voucher_id", "left"
    )
    return flagged.fillna({"is_carry": False})


def split_debit_credit(lines: DataFrame) -> DataFrame:
    """Add the six current debit and credit measures to each line.

    The side is the account's ``lending_direction``, not the line's own direction; a line on
    neither side gets all zeros. The nocarry amounts are 0 for carry-over lines.
    """
    measure_exprs = []
    for side, direction in (("debit", DEBIT), ("credit", CREDIT)):
        side_condition = f"lending_direction = {direction}"
        measure_exprs += [
            f"IF({side_condition}, coalesce(subject_amount, 0), 0) AS current_{side}_amount",
            f"IF({side_condition}, coalesce(qty, 0), 0) AS current_{side}_qty",
            f"IF(is_carry, 0, current_{side}_amount) AS current_{side}_nocarry_amount",
        ]
    return lines.selectExpr("*", *measure_exprs)


def explode_account_levels(lines: DataFrame) -> DataFrame:
    """Explode each row by complete hierarchy level, truncating ``subject_code`` to that level.

    ``100020003000`` yields ``1000``, ``10002000`` and itself; rows with a code shorter than one
    level are dropped.
    """
    length = F.length("subject_code")
    width = lit(LEVEL_WIDTH)
    prefix_lengths = when(length >= width, sequence(width, length, width))
    return (
        lines.withColumn("_length", explode(prefix_lengths))
        .withColumn("subject_code", left("subject_code", "_length"))
        .drop("_length")
    )


def item_postings(items: DataFrame) -> DataFrame:
    """Build postings from database voucher lines, deriving the period from each line's date."""
    lines = with_carry_flag(items).withColumn(PERIOD, period_of("voucher_time"))
    return explode_account_levels(split_debit_credit(lines)).select(
        "voucher_items_id", *ACCOUNT_MONTH_KEY, *CURRENT
    )


def voucher_postings(vouchers: DataFrame, shift_years: int = 0) -> DataFrame:
    """Build postings from accepted voucher messages, optionally shifting the year for a replay."""
    lines = explode_voucher_lines(vouchers).withColumn(
        PERIOD, col(PERIOD) + 100 * shift_years
    )
    return explode_account_levels(split_debit_credit(lines)).select(
        "partition_no", "record_offset", "item_no", *ACCOUNT_MONTH_KEY, *CURRENT
    )


def monthly_totals(postings: DataFrame) -> DataFrame:
    """Count postings and sum the six current measures and ``current_qty`` per account and month.

    ``current_qty`` is the change in the account's quantity balance. Quantities are unsigned:
    each posting contributes its debit quantity if positive, otherwise its credit quantity.
    """
    qty_expr = "IF(current_debit_qty > 0, current_debit_qty, current_credit_qty)"
    return postings.groupBy(*ACCOUNT_MONTH_KEY).agg(
        expr("count(*) AS postings"),
        *(expr(as_total(f"sum({measure})", measure)) for measure in CURRENT),
        expr(as_total(f"sum({qty_expr})", "current_qty")),
    )


def with_rejection_reason(
    totals: DataFrame, chart: DataFrame, current_period: int, *chart_columns: str
) -> DataFrame:
    """Add ``reason``, which is null for the monthly totals that can be booked.

    It is ``unknown_account`` if the account is not in the chart, else ``future_period`` if the
    period is after ``current_period``. The account's ``chart_columns`` are also added.
    """
    reason = when(isnull("_known"), "unknown_account").when(
        col(PERIOD) > current_period, "future_period"
    )
    accounts = chart.selectExpr(*ACCOUNT_KEY, *chart_columns, "true AS _known")
    return (
        totals.join(accounts, ACCOUNT_KEY, "left")
        .withColumn("reason", reason)
        .drop("_known")
    )

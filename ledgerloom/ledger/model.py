"""The ledger data model: keys, measures and accounting constants.

An *account* is keyed by company and subject code. A *posting* is a movement on an account in one
month. A *balance* row holds 18 measures per account and month: the opening balance
(``initial``), period movements (``current``), the closing balance (``ending``) and year-to-date
movements (``year``). ``nocarry`` amounts exclude carry-over vouchers.
"""

# The open accounting period, unless a job overrides it.
CURRENT_PERIOD = 202403
# Values of ``lending_direction``.
DEBIT, CREDIT = 1, 2
# Characters of a subject code per level of the account hierarchy.
LEVEL_WIDTH = 4
# "Profit for the year": a line with this account name marks its voucher as a carry-over.
CARRY_OVER_NAME = "本年利润"
# Voucher dates are local dates at UTC+8.
BOOKS_UTC_OFFSET = 8

PERIOD = "account_period"
ACCOUNT_KEY = ["company_id", "subject_code"]
ACCOUNT_MONTH_KEY = [*ACCOUNT_KEY, PERIOD]

MOVEMENT_MEASURES = [
    "debit_amount",
    "debit_qty",
    "debit_nocarry_amount",
    "credit_amount",
    "credit_qty",
    "credit_nocarry_amount",
]
BALANCE_MEASURES = ["debit_amount", "credit_amount", "qty"]

INITIAL = [f"initial_{name}" for name in BALANCE_MEASURES]
CURRENT = [f"current_{name}" for name in MOVEMENT_MEASURES]
ENDING = [f"ending_{name}" for name in BALANCE_MEASURES]
YEAR = [f"year_{name}" for name in MOVEMENT_MEASURES]
MEASURES = [*INITIAL, *CURRENT, *ENDING, *YEAR]

# Columns that a new balance row copies from the chart of accounts.
DESCRIPTIVE_COLUMNS = [
    "subject_id",
    "subject_name",
    "subject_full_name",
    "subject_category",
    "lending_direction",
    "subject_parent_code",
    "shard_no",
]

# Relational database types for the text columns of accounts and balances.
DATABASE_TEXT_TYPES = {
    "subject_code": "VARCHAR(255)",
    "subject_parent_code": "VARCHAR(255)",
    "subject_name": "VARCHAR(4000)",
    "subject_full_name": "VARCHAR(8000)",
}


def line_type(measure: str) -> str:
    """Return the SQL type of a measure on a single line or posting."""
    return "decimal(20,8)" if measure.endswith("qty") else "decimal(16,2)"


def total_type(measure: str) -> str:
    """Return the SQL type of a measure aggregated over postings."""
    return "decimal(30,8)" if measure.endswith("qty") else "decimal(26,2)"


def as_total(expression: str, measure: str) -> str:
    """Build SQL that selects ``expression`` as the aggregate ``measure``, coalescing null to 0."""
    return f"CAST(coalesce({expression}, 0) AS {total_type(measure)}) AS {measure}"


def amounts(*prefixes: str) -> list[str]:
    """Return the debit and credit amount column names for each prefix, such as ``ending``."""
    return [
        f"{prefix}_{side}_amount" for prefix in prefixes for side in ("debit", "credit")
    ]

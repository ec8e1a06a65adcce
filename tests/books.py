"""Ledger test data builders and a reference implementation that applies postings sequentially.

All companies, accounts and messages are synthetic test data.
"""

import json
import random
from datetime import datetime
from decimal import Decimal

from ledgerloom.ledger.model import (
    CURRENT,
    MEASURES,
    MOVEMENT_MEASURES,
    BALANCE_MEASURES,
    line_type,
)
from ledgerloom.operators.renaming import camel_case

CURRENT_PERIOD = 202403
RECORDS_SCHEMA = (
    "record_offset bigint, topic string, partition_no int, record_key string, payload string, "
    "sent_at timestamp_ntz"
)
_ACCOUNT_COLUMNS = (
    "company_id bigint, subject_code string, subject_id bigint, subject_name string, "
    "subject_full_name string, subject_category int, lending_direction int, "
    "subject_parent_code string, shard_no int"
)
CHART_SCHEMA = (
    f"{_ACCOUNT_COLUMNS}, initial_amount decimal(10,2), initial_qty decimal(20,8)"
)
BALANCES_SCHEMA = (
    f"{_ACCOUNT_COLUMNS}, sequence_id bigint, account_period int, create_time timestamp_ntz"
    + ("".join(f", {name} {line_type(name)}" for name in MEASURES))
)


def make_account(
    code: str, direction: int = 1, amount=None, qty=None, shard: int = 1
) -> dict:
    return {
        "company_id": 7,
        "subject_code": code,
        "subject_id": int(code),
        "subject_name": f"name {code}",
        "subject_full_name": f"full name {code}",
        "subject_category": 1,
        "lending_direction": direction,
        "subject_parent_code": code[:-4] or "0",
        "shard_no": shard,
        "initial_amount": amount,
        "initial_qty": qty,
    }


def make_balance(code: str, period: int, shard: int = 1, **measures) -> dict:
    row = {"account_period": period, "create_time": datetime(2020, 1, 1), **measures}
    return (
        make_account(code, shard=shard)
        | {"sequence_id": int(code) * 1_000_000 + period}
        | row
    )


def posting(code: str, period: int, **movements) -> dict:
    measures = {
        camel_case(f"current_{name}"): value for name, value in movements.items()
    }
    return {"companyId": 7, "accountPeriod": period, "subjectCode": code, **measures}


def item(code: str | None, direction: int | None, amount, **fields) -> dict:
    return {
        "subjectCode": code,
        "lendingDirection": direction,
        "subjectAmount": amount,
        **fields,
    }


def make_voucher(period, *items: dict) -> dict:
    return {
        "voucherId": 2**60 + 1,
        "companyId": 7,
        "accountPeriod": period,
        "items": list(items),
    }


def make_records(*messages: dict | str | None, first_offset: int = 0) -> list[tuple]:
    payloads = (
        json.dumps(body) if isinstance(body, dict) else body for body in messages
    )
    return [
        (offset, "test", 99, None, payload, datetime(2024, 3, 1))
        for offset, payload in enumerate(payloads, first_offset)
    ]


def make_random_ledger(seed: int) -> tuple[list[dict], list[dict], list[dict]]:
    """Generate a chart of accounts, balances with gaps and nulls, and postings (some invalid)."""
    rng = random.Random(seed)
    periods = [
        year * 100 + month for year in (2022, 2023, 2024) for month in range(1, 13)
    ][8:29]

    def random_value():
        return rng.choice([None, 0, rng.randint(-50, 500)])

    codes = [str(1000 + i) for i in range(40)]
    chart = [
        make_account(code, rng.choice([1, 2]), random_value(), random_value())
        for code in codes[:36]
    ]
    stored_balances = [
        make_balance(code, period, **{name: random_value() for name in MEASURES})
        for code in codes
        for period in rng.sample(periods, rng.choice([0, 1, 3, 12]))
    ]
    postings = [
        posting(
            rng.choice(codes[3:]),
            rng.choice(periods),
            **{m: random_value() for m in MOVEMENT_MEASURES},
        )
        for _ in range(120)
    ]
    return chart, stored_balances, postings


def compute_expected_balances(
    chart: list[dict], stored_balances: list[dict], postings: list[dict]
) -> list[tuple]:
    """Apply the postings and return the account code, period and 18 measures of each balance."""
    accounts = {account["subject_code"]: account for account in chart}
    balances_by_account: dict[str, dict[int, dict]] = {}
    for row in stored_balances:
        values = {name: Decimal(row.get(name) or 0) for name in MEASURES}
        balances_by_account.setdefault(row["subject_code"], {})[
            row["account_period"]
        ] = values
    for message in postings:
        code, posting_period = message["subjectCode"], message["accountPeriod"]
        if code in accounts and posting_period <= CURRENT_PERIOD:
            balances = balances_by_account.setdefault(code, {})
            _fill_missing_periods(
                balances, min([posting_period, *balances]), accounts[code]
            )
            _apply_posting(balances, posting_period, message)
    return sorted(
        (code, period, *(values[name] for name in MEASURES))
        for code, balances in balances_by_account.items()
        for period, values in balances.items()
    )


def _fill_missing_periods(
    balances: dict[int, dict], first_period: int, account: dict
) -> None:
    existing_periods = sorted(balances)
    for period in range(first_period, CURRENT_PERIOD + 1):
        if not 1 <= period % 100 <= 12 or period in balances:
            continue
        row = balances[period] = dict.fromkeys(MEASURES, Decimal(0))
        if prior_period := max(
            (p for p in existing_periods if p < period), default=None
        ):
            for name in BALANCE_MEASURES:
                row[f"initial_{name}"] = row[f"ending_{name}"] = balances[prior_period][
                    f"ending_{name}"
                ]
            if prior_period // 100 == period // 100:
                row.update(
                    {
                        f"year_{name}": balances[prior_period][f"year_{name}"]
                        for name in MOVEMENT_MEASURES
                    }
                )
            continue
        side = "debit" if account["lending_direction"] == 1 else "credit"
        for prefix in (
            f"initial_{side}",
            f"ending_{side}",
            f"year_{side}",
            f"year_{side}_nocarry",
        ):
            row[f"{prefix}_amount"] += account["initial_amount"] or 0
        for prefix in ("initial", "ending", f"year_{side}"):
            row[f"{prefix}_qty"] += account["initial_qty"] or 0


def _apply_posting(
    balances: dict[int, dict], posting_period: int, message: dict
) -> None:
    movements = {
        name: message.get(camel_case(field)) or 0
        for name, field in zip(MOVEMENT_MEASURES, CURRENT)
    }
    movements["qty"] = (
        movements["debit_qty"]
        if movements["debit_qty"] > 0
        else movements["credit_qty"]
    )
    for period, row in balances.items():
        if not posting_period <= period <= CURRENT_PERIOD:
            continue
        for name in BALANCE_MEASURES:
            row[f"initial_{name}"] += movements[name] * (period > posting_period)
            row[f"ending_{name}"] += movements[name]
        for name in MOVEMENT_MEASURES:
            row[f"current_{name}"] += movements[name] * (period == posting_period)
            row[f"year_{name}"] += movements[name] * (
                period // 100 == posting_period // 100
            )

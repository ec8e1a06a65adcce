"""Tests for voucher and account jobs that have no exact SQL reference result."""

import json
from collections import Counter, defaultdict

from ledgerloom.accounts import queries as accounts
from ledgerloom.ledger.messages import decode_vouchers
from ledgerloom.sources.tables import read_table
from ledgerloom.vouchers import queries as vouchers
from tests.books import make_records, make_voucher
from tests.builders import read_table_rows
from tests.comparison import collect_sorted_rows
from tests.plain_hashes import reference_murmur2, reference_string_hash


def test_approx_distinct_key_counts_are_within_tolerance(spark, medium_tables):
    rows_by_month = defaultdict(list)
    for row in read_table_rows(medium_tables, "voucher_items"):
        rows_by_month[int(f"{row['voucher_time']:%Y%m}")].append(row)
    actual = collect_sorted_rows(vouchers.distinct_keys_approx(spark, medium_tables))
    assert [row[:2] for row in actual] == [
        (month, len(rows_by_month[month])) for month in sorted(rows_by_month)
    ]
    for month, _, *estimates in actual:
        distinct_keys = [
            {row["company_id"] for row in rows_by_month[month]},
            {row["voucher_id"] for row in rows_by_month[month]},
            {
                get_account_key(row)
                for row in rows_by_month[month]
                if row["subject_code"] is not None
            },
        ]
        for estimate, keys in zip(estimates, distinct_keys):
            assert abs(estimate - len(keys)) <= max(1, 0.03 * len(keys))


def test_accounts_without_current_balance_get_unused_ids(spark, medium_tables):
    balances = read_table_rows(medium_tables, "subject_balances")
    current_keys = {
        get_account_key(row) for row in balances if row["account_period"] == 202403
    }
    account_rows = read_table_rows(medium_tables, "subject_info")
    actual = collect_sorted_rows(accounts.assign_unique_ids(spark, medium_tables))
    assert [row[:3] for row in actual] == sorted(
        (*get_account_key(row), row["subject_id"])
        for row in account_rows
        if get_account_key(row) not in current_keys
    )
    ids = {row[3] for row in actual}
    assert len(ids) == len(actual) and min(ids) > 0
    assert ids.isdisjoint(row["sequence_id"] for row in balances)


def test_partition_numbers_match_reference_hashes(spark, small_tables):
    expected = []
    for row in read_table_rows(small_tables, "subject_balances"):
        company_id, subject_code = get_account_key(row)
        key_hash = reference_string_hash(
            f"{company_id}{row['account_period']}{subject_code}"
        )
        kafka_partition = reference_murmur2(f"{company_id}|{subject_code}") % 6
        expected.append(
            (
                row["sequence_id"],
                company_id % 6,
                key_hash,
                key_hash % 6,
                kafka_partition,
            )
        )
    assert collect_sorted_rows(
        accounts.partition_numbers(spark, small_tables)
    ) == sorted(expected)


def test_each_account_is_assigned_to_one_writer_in_period_order(spark, medium_tables):
    actual = accounts.partition_by_account(spark, medium_tables).collect()
    balances = read_table_rows(medium_tables, "subject_balances")
    assert sorted(row.sequence_id for row in actual) == sorted(
        r["sequence_id"] for r in balances
    )
    rows_by_account = defaultdict(list)
    for row in sorted(actual, key=lambda row: row.account_period):
        rows_by_account[get_account_key(row)].append(row)
    for rows in rows_by_account.values():
        assert [row.account_order for row in rows] == list(range(1, len(rows) + 1))
        assert len({row.writer_no for row in rows}) == 1
    accounts_per_writer = Counter(
        rows[0].writer_no for rows in rows_by_account.values()
    )
    assert (
        sorted(accounts_per_writer) == list(range(6))
        and max(accounts_per_writer.values()) < len(rows_by_account) / 3
    )


def get_account_key(row) -> tuple:
    return row["company_id"], row["subject_code"]

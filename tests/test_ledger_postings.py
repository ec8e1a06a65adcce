"""Tests for decoding ledger messages and converting vouchers to postings."""

import json
from datetime import date
from decimal import Decimal

from ledgerloom.ledger import messages
from ledgerloom.ledger.model import CURRENT
from ledgerloom.ledger.postings import voucher_postings
from tests.books import RECORDS_SCHEMA, item, posting, make_records, make_voucher
from tests.builders import make_df
from tests.comparison import collect_sorted_rows


def vouchers(spark, *payloads):
    return messages.filter_accepted(
        messages.decode_vouchers(
            make_df(spark, RECORDS_SCHEMA, make_records(*payloads))
        )
    )


def test_reports_first_matching_rejection_reason(spark):
    # The malformed payloads are synthetic.
    cases = [
        (posting("1001", "20240399"), None),
        (None, "null_payload"),
        ('{"companyId":7,"accountPer', "not_object"),
        ("null", "not_object"),
        ({}, "bad_period"),
        *(
            (posting("1001", period), "bad_period")
            for period in (202413, 2024031, 202403.0, "202403\n")
        ),
        (posting("1001", 210001, debit_amount="x"), "bad_period"),
        (posting(None, 202403), "bad_field"),
        (posting("1001", 202403, credit_qty=1e-9), "bad_field"),
    ]
    decoded_df = messages.decode_postings(
        make_df(spark, RECORDS_SCHEMA, make_records(*(payload for payload, _ in cases)))
    )
    assert collect_sorted_rows(decoded_df, "record_offset", "reason") == [
        (offset, reason) for offset, (_, reason) in enumerate(cases)
    ]


def test_parses_item_dates_from_epoch_millis_or_valid_iso_dates(spark):
    inputs = [
        1698681600000,
        1698681599999,
        "2024-02-29",
        "2023-02-29",
        "2024-2-9",
        "1698681600000",
    ]
    items = [item("1001", 1, 1, voucherTime=time) for time in [*inputs, None]]
    lines_df = messages.explode_voucher_lines(
        vouchers(spark, make_voucher(202403, *items))
    ).orderBy("item_no")
    expected = [
        date(2023, 10, 31),
        date(2023, 10, 30),
        date(2024, 2, 29),
        None,
        None,
        None,
        None,
    ]
    assert [line.voucher_time for line in lines_df.collect()] == expected


def test_items_post_to_every_hierarchy_level_by_account_direction(spark):
    sale = make_voucher(
        "201809",
        item("600100012", 2, 211, qty=3, voucherDirection=1),
        item("1001", 1, 211, companyId=8),
        item("2002", 0, 5),
        item("123", 1, 5),
        item(None, 1, 5),
    )
    postings_df = voucher_postings(vouchers(spark, sale))
    assert collect_sorted_rows(postings_df, "company_id", "subject_code", *CURRENT) == [
        (7, "1001", 211, 0, 211, 0, 0, 0),
        (7, "2002", 0, 0, 0, 0, 0, 0),
        (7, "6001", 0, 0, 0, 211, 3, 211),
        (7, "60010001", 0, 0, 0, 211, 3, 211),
    ]


def test_exact_profit_account_match_flags_entire_voucher_as_carry_over(spark):
    payloads = [
        make_voucher(202403, item("1001", 1, 9), item(None, 2, 9, subjectFullName=name))
        for name in ("本年利润", "本年利润 ", None)
    ]
    postings_df = voucher_postings(vouchers(spark, *payloads))
    actual = collect_sorted_rows(
        postings_df,
        "record_offset",
        "current_debit_amount",
        "current_debit_nocarry_amount",
    )
    assert actual == [(0, 9, 0), (1, 9, 9), (2, 9, 9)]


def test_replayed_posting_is_encoded_as_keyed_message_without_scientific_notation(
    spark,
):
    vouchers_df = vouchers(
        spark, make_voucher(20240131, item('a"\\b', 1, 1200.5, qty=1e-8))
    )
    (message,) = messages.encode_postings(
        voucher_postings(vouchers_df, shift_years=-1)
    ).collect()
    assert message.record_key == '7|a"\\b'
    assert message.headers == {
        "partition_no": "99",
        "record_offset": "0",
        "item_no": "1",
    }
    assert "E" not in message.payload
    assert json.loads(message.payload, parse_float=Decimal) == posting(
        'a"\\b',
        202301,
        debit_amount=Decimal("1200.5"),
        debit_qty=Decimal("0.00000001"),
        debit_nocarry_amount=Decimal("1200.5"),
        credit_amount=0,
        credit_qty=0,
        credit_nocarry_amount=0,
    )

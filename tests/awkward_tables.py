"""Sample tables with added edge-case rows, shuffled and split across multiple files.

The extra rows, including the malformed messages and log lines, are synthetic test data.
"""

import random
from datetime import date
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.books import (
    make_account,
    make_balance,
    item,
    posting,
    make_records,
    make_voucher,
)
from tests.builders import at

_MAX_AMOUNT = Decimal("99999999999999.99")
_LOG_LINE = '1.2.3.4 - {} [{}] "GET /a b" 200 {} "-" "agent"'


def _with_line_numbers(*lines: str) -> list[tuple]:
    return list(enumerate(lines, -len(lines)))


def _make_voucher_item(
    item_no: int, voucher_id: int, code: str | None, **fields
) -> dict:
    keys = {
        "voucher_items_id": -item_no,
        "voucher_id": voucher_id,
        "subject_code": code,
    }
    return {"company_id": 7, "voucher_time": date(2023, 12, 31), **keys, **fields}


EXTRA_ROWS = {
    "subject_info": [
        make_account("1001", 1, Decimal("-5.25"), Decimal("0.00000001"), shard=3),
        make_account("10010001", 2),
        make_account("1001 ", 2, 9),
        make_account("2002", 0, 4, 1)
        | {"subject_name": "", "subject_full_name": 'it\'s "x"  '},
    ],
    "subject_balances": [
        make_balance(
            "1001", 202211, ending_debit_amount=_MAX_AMOUNT, year_debit_amount=3
        ),
        make_balance("1001", 202302, shard=2),
        make_balance("1001", 202406, ending_debit_amount=1),
        make_balance("2002", 202501),
        make_balance("3003", 199912) | {"company_id": -7, "subject_code": "科目😀é"},
    ],
    "voucher_items": [
        _make_voucher_item(
            1, -1, "10010001", lending_direction=1, subject_amount=_MAX_AMOUNT, qty=-1
        ),
        _make_voucher_item(
            2,
            -1,
            "1001",
            lending_direction=1,
            subject_amount=_MAX_AMOUNT,
            subject_sort=5,
        ),
        _make_voucher_item(3, -1, None, subject_full_name="本年利润", company_id=-7),
        _make_voucher_item(4, -2, None, voucher_time=date(1969, 12, 31)),
        _make_voucher_item(
            5, -3, "科目😀é1234", lending_direction=2, subject_amount=Decimal("-0.01")
        ),
        _make_voucher_item(
            6, -3, "2002", voucher_time=date(2024, 4, 1), voucher_abstract="😀\x00\n"
        ),
    ],
    "posting_messages": make_records(
        posting(
            "1001", 200001, debit_amount=99999999999999, debit_qty=-1, credit_qty=2
        ),
        posting("1001", "20230199", debit_amount=99999999999999, debit_qty=1e-8),
        posting("1001 ", 202403),
        posting("2002", 202312, credit_amount=-0.5),
        posting("10010001", 209912),
        posting("", 202403),
        posting("1001", 202403, debit_amount=1.005),
        posting("1001", 202403, debit_amount="1"),
        posting("1001", 202403, debit_amount=10**14),
        posting("1001", 202403) | {"subjectCode": 1001},
        posting("1001", 202403) | {"companyId": 2**63},
        posting("1001", 199912),
        '{"companyId":7,"accountPeriod":202403,"subjectCode":"1001"} trailing',
        ' {"companyId" : 7, "accountPeriod":202403, "subject\\u0043ode":"1001"}\n',
        "{}",
    ),
    "voucher_messages": make_records(
        make_voucher(202401),
        make_voucher(
            202312,
            item("10010001", 1, 5, qty=2),
            item(None, 2, 1, subjectFullName="本年利润"),
        ),
        make_voucher("20220131", item("1001 ", None, 3, voucherTime=-1), {})
        | {"voucherId": -5},
        make_voucher(202404, item("2002", 2, 1, voucherTime="2023-02-30")),
        make_voucher(202403, item("1001", 1, 1, voucherTime=1.5)),
        make_voucher(202403, item("1001", "1", 1)),
        make_voucher(202403, None),
        make_voucher(202403) | {"items": {}},
    ),
    "text_messages": [
        (0, "meters", 99, None, "x  y ", at(0)),
        (1, "meters", 99, None, "x", at(10)),
        (2, "meters", 99, None, "x", at(20.000001)),
        (2, "meters", 99, None, "x", at(20.000001)),
        (0, "silent", 0, None, None, at(0)),
        (0, "chat.", 0, None, "The\nthe", at(9.999999)),
    ],
    "page_views": [
        (at(0), "\t200\t000\t1"),
        (at(10), "u\t0200\t0\t01\textra\t"),
        (at(20.000001), "u\t999999999\t1\t1"),
        (at(1), "u\t200\t1\t1\n"),
        (at(1), "u\t200\t1\t1234567890123456789"),
        (at(1), "u\t٢٠٠\t1\t1"),
    ],
    "access_log": _with_line_numbers(
        _LOG_LINE.format("-", "10/Mar/2024:02:30:00 +0000", "999999999999"),
        _LOG_LINE.format("-", "01/Jan/2024:00:00:00 -0930", "1000000000000"),
        _LOG_LINE.format('"-"', "30/Feb/2024:00:00:00 +0000", "1-2") + " more",
    ),
    "page_links": _with_line_numbers("a b c", "\tb\ta", "lonely", "A a", "x y z"),
    "point_lines": _with_line_numbers(
        "+1 .5 1. 1e0 -0 0 0 0 0 0 0 ",
        "1 1e999 0 0 0 0 0 0 0 0 0",
        "1 1d 0 0 0 0 0 0 0 0 0",
    ),
    "person_lines": _with_line_numbers(
        '{"id":1,"name":"first","age":13,"favorite_color":"007"}',
        '{"id":1,"name":null,"age":19,"salary":9223372036854775807,"address":{"state":""}}',
        '{"id":-7,"name":"a, 5\\nb","age":-1,"salary":9223372036854775807,"address":{"state":""}}',
        '{"id":2,"name":5,"age":15.0,"salary":"1","favorite_color":true,"address":"x"}',
        '{"id":3,"name":"","age":100,"address":{"city":1,"state":"no salaries"}}',
        '{"id":"4"}',
        '[{"id":5}]',
    ),
    "documents": [
        {"doc_id": -1, "text": None, "source": "only null"},
        {"doc_id": -2, "text": ""},
        {"doc_id": -3, "text": "a\r\nb\rc\vd\fe\tf 😀 g\n"},
    ],
    "embeddings": [
        {"vec_id": -1, "embedding": [float("nan"), None, float("-inf"), 2.0]},
        {"vec_id": -2, "embedding": [], "label": 1},
        {"vec_id": -3},
    ],
    "events": [{"event_id": -13}, {"event_id": -13}],
    "lineitem": [
        {"l_orderkey": 1},
        {"l_orderkey": 1, "l_partkey": -1, "l_suppkey": -1},
    ],
}


def write_edge_case_tables(source_dir: str, target_dir: Path) -> None:
    """Write each table in ``source_dir``, plus its edge-case rows, to a two-file directory."""
    for file in Path(source_dir).glob("*.parquet"):
        table = pq.read_table(file)
        extra_rows = [
            row if isinstance(row, dict) else dict(zip(table.column_names, row))
            for row in EXTRA_ROWS.get(file.stem, [])
        ]
        if file.stem == "subject_info":
            extra_rows = [row | {"subject_id": -i} for i, row in enumerate(extra_rows)]
        table = pa.concat_tables(
            [table, pa.Table.from_pylist(extra_rows, table.schema)]
        )
        indices = random.Random(1).sample(range(table.num_rows), table.num_rows)
        (target_dir / file.name).mkdir()
        for part in (0, 1):
            pq.write_table(
                table.take(indices[part::2]), target_dir / file.name / f"{part}.parquet"
            )

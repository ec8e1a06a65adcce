"""Tests for strict JSON decoding. The malformed payloads are synthetic."""

from decimal import Decimal

import pytest
from pyspark.sql.types import StructType

from ledgerloom.operators.json_records import decode_json
from tests.builders import lines

SCHEMA = "n int, s string, d decimal(5,2), f double, b boolean"


def decode(spark, schema: str, payloads: list) -> list:
    decoded_df = decode_json(
        lines(spark, *payloads), "line", StructType.fromDDL(schema)
    )
    return decoded_df.orderBy("line_no").collect()


def test_rejects_payloads_that_are_not_a_single_valid_object(spark):
    payloads = [
        None,
        "",
        " ",
        "null",
        "7",
        '"x"',
        "ping",
        '[{"n":1}]',
        '{"n":1',
        '{"n":1}}',
    ]
    payloads += [
        '{"n":1} x',
        '{"n":1}{"n":2}',
        '{"n":1},{"n":2}',
        '{"n":1}]',
        '{"n":1},null]}',
    ]
    payloads += [
        "{'n':1}",
        '{"n":1,}',
        '{"f":NaN}',
        '{"n":01}',
        '{"z":[1,},"n":1}',
        '{"s":"a\tb"}',
    ]
    payloads += [
        '{"n":1},"end of record"',
        '{"n":1},null],"mark":"end of record"} junk',
    ]
    payloads += [
        '{"n":1},null],"more":[1',
        '{"n":1}],"records":[{"n":2}',
        "{1:2}",
        '{"d":1.}',
    ]
    payloads += [
        payload.replace('"n":1', '"s":"\\u00e9"') for payload in payloads if payload
    ]
    assert [
        row.line for row in decode(spark, SCHEMA, payloads) if row.fields is not None
    ] == []


@pytest.mark.parametrize(
    ("field", "fitting", "misfits"),
    [
        (
            "n",
            {"-0": 0, "2147483647": 2**31 - 1},
            [2**31, "1.0", "1e1", '"1"', '""', "true"],
        ),
        (
            "s",
            {'""': "", '"\\u00e9\\n"': "é\n", '"null"': "null"},
            ["1", "false", "[]", '{"s":""}'],
        ),
        (
            "d",
            {
                "999.99": Decimal("999.99"),
                "-3": -3,
                "1.500": Decimal("1.5"),
                "0E-8": 0,
                "1e2": 100,
            },
            ["1000", "1.005", "1e-3", "1e400", '"1.5"', '"1,5"', "true"],
        ),
        ("f", {"1": 1.0, "0.5": 0.5, "1e3": 1000.0}, ['"1"', '"NaN"']),
        ("b", {"true": True}, ["1", '"true"']),
    ],
)
def test_accepts_only_values_that_fit_field_type_losslessly(
    spark, field, fitting, misfits
):
    escaped = f"\\u{ord(field):04x}"
    prefixes = [f'"{field}":', f'"{field}":\n ', f' "{field}" :', f'"{escaped}":']
    templates = ["{" + prefix + "%s}" for prefix in prefixes]
    payloads = [
        template % raw for template in templates for raw in [*fitting, "null", *misfits]
    ]
    expected = [(value, True) for value in [*fitting.values(), None]]
    expected += [(None, False)] * len(misfits)
    actual = [
        (row.fields[field], row.all_fit) for row in decode(spark, SCHEMA, payloads)
    ]
    assert actual == expected * len(templates)


def test_decimals_in_scientific_notation_preserve_precision(spark):
    valid_cases = {
        '{"amount":9.999999999999999E13}': ("99999999999999.99", None),
        '{"qty":1.2345678901234567891E11}': (None, "123456789012.34567891"),
        '{"amount":-12300e-4,"qty":0e999999999999}': ("-1.23", "0"),
    }
    invalid_amounts = [
        "9.9999999999999999E13",
        "1.0000000000000000001e0",
        "1e14",
        "1e-99999999999",
    ]
    payloads = [*valid_cases, *(f'{{"amount":{number}}}' for number in invalid_amounts)]
    rows = decode(spark, "amount decimal(16,2), qty decimal(20,8)", payloads)
    expected = [
        (*(value and Decimal(value) for value in pair), True)
        for pair in valid_cases.values()
    ]
    assert [(*row.fields, row.all_fit) for row in rows] == expected + [
        (None, None, False)
    ] * 4


def test_unicode_escape_in_unrelated_field_does_not_affect_result(spark):
    schema = "n int, s string, v variant, o struct<n int>"
    cases = {
        '"x":1,"x":2,"n":3': (3, None, None, None, True),
        '"x":{"y":1,"y":[2e400,"\\"3"]},"n":3': (3, None, None, None, True),
        '"n":1,"n":2,"s":5,"s":"a: 1"': (2, "a: 1", None, None, True),
        '"n":1,"n":null,"o":{"n":4,"n":5}': (None, None, None, (5,), True),
        '"v":202403,"o":7': (None, None, "202403", None, True),
        '"v":"{1}","o":"{}"': (None, None, '"{1}"', None, True),
        '"v":{"a":1,"a":2},"s":"true"': (None, "true", None, None, False),
        '"v":[1]': (None, None, None, None, False),
    }
    payloads = [
        "{" + body + suffix for suffix in ("}", ',"z":"\\u00e9"}') for body in cases
    ]
    decoded_df = decode_json(
        lines(spark, *payloads), "line", StructType.fromDDL(schema)
    )
    select_exprs = ["fields.n", "fields.s", "to_json(fields.v)", "fields.o", "all_fit"]
    assert (
        decoded_df.orderBy("line_no").selectExpr(*select_exprs).collect()
        == [*cases.values()] * 2
    )


def test_type_mismatch_preserves_other_fields_and_unknown_fields_are_ignored(spark):
    payloads = ['{"n":"x","s":"a"}', '{"other":{"s":1},"N":2,"s":"a"}']
    mismatch_row, unknown_row = decode(spark, SCHEMA, payloads)
    assert (mismatch_row.fields.s, mismatch_row.all_fit) == ("a", False)
    assert (unknown_row.fields.s, unknown_row.fields.n, unknown_row.all_fit) == (
        "a",
        None,
        True,
    )


def test_decodes_nested_structs_and_arrays(spark):
    schema = "rows array<struct<s string>>, tags array<string>, `odd name's` struct<n bigint>"
    payloads = [
        '{"rows":[{"s":"a"},7],"tags":["x"],"odd name\'s":{"n":9007199254740993}}',
        '{"rows":[{"s":1}]}',
        '{"tags":["x",1]}',
    ]
    valid, bad_row, bad_tag = decode(spark, schema, payloads)
    assert valid.fields == ([("a",), None], ["x"], (2**53 + 1,))
    assert (valid.all_fit, bad_row.all_fit, bad_tag.all_fit) == (True, False, False)


def test_rejects_types_unsupported_by_json(spark):
    with pytest.raises(TypeError, match="date"):
        decode(spark, "day date", [])

"""Tests for column functions."""

import random
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql.functions import array, lit

from ledgerloom.functions import periods, times
from ledgerloom.functions.average import (
    exact_average,
    register_exact_average,
    subtotals,
)
from ledgerloom.functions.packed_ids import pack_id, unpack_id
from ledgerloom.functions.text import (
    ASCII_WHITESPACE,
    parse_digits,
    ordered_string_agg,
    words,
)
from ledgerloom.functions.vectors import dot, is_finite, squared_distance
from tests.builders import at, make_df
from tests.comparison import collect_sorted_rows


def evaluate(spark, data_type: str, values: list, expression) -> list:
    df = make_df(spark, f"x {data_type}", [(value,) for value in values]).coalesce(1)
    return [row[0] for row in df.select(expression).collect()]


@pytest.mark.parametrize(
    ("months", "expected"),
    [(1, [202401, 202402]), (-1, [202311, 202312]), (-25, [202111, 202112])],
)
def test_add_periods_crosses_year_boundaries(spark, months, expected):
    assert (
        evaluate(spark, "int", [202312, 202401], periods.add_periods("x", months))
        == expected
    )


def test_periods_between_counts_months_across_years(spark):
    differences = periods.periods_between("x", 202403)
    assert evaluate(spark, "int", [202203, 202403, 202501, None], differences) == [
        24,
        0,
        -10,
        None,
    ]


def test_period_ranges_are_empty_when_start_is_after_end(spark):
    starts = [201811, 201902, 201903]
    inclusive = evaluate(spark, "int", starts, periods.periods_through("x", 201902))
    exclusive = evaluate(spark, "int", starts, periods.periods_until("x", 201902))
    assert inclusive == [[201811, 201812, 201901, 201902], [201902], []]
    assert exclusive == [[201811, 201812, 201901], [], []]


def test_first_day_parses_year_month_and_day_formats(spark):
    values = [2024, 202402, 20240229, 20230229, 202413, 20241, 2_000_000_000]
    dates = evaluate(spark, "int", values, periods.first_day("x"))
    assert dates == [
        date(2024, 1, 1),
        date(2024, 2, 1),
        date(2024, 2, 29),
        None,
        None,
        None,
        None,
    ]


def test_timestamp_conversions_ignore_session_time_zone(spark):
    timestamps = [at(1800.000001), datetime(1969, 12, 31, 23, 59, 59)]
    micros = evaluate(spark, "timestamp_ntz", timestamps, times.epoch_micros("x"))
    assert micros == [1_710_037_800_000_001, -1_000_000]
    round_trip = times.from_instant(times.to_instant("x"))
    assert evaluate(spark, "timestamp_ntz", timestamps, round_trip) == timestamps


def test_epoch_milliseconds_change_date_at_local_midnight(spark):
    midnight = -8 * 3_600_000
    assert evaluate(
        spark, "date", [date(1970, 1, 1)], times.date_to_epoch_ms("x", 8)
    ) == [midnight]
    millis = [midnight - 1, midnight, 2**63 - 1, -(2**63)]
    dates = evaluate(spark, "bigint", millis, times.epoch_ms_to_date("x", 8))
    assert dates == [date(1969, 12, 31), date(1970, 1, 1), None, None]


def test_words_drops_empty_tokens(spark):
    texts = [" a  b\tc ", "", None]
    assert evaluate(spark, "string", texts, words("x")) == [["a", "b\tc"], [], None]
    assert evaluate(spark, "string", texts, words("x", ASCII_WHITESPACE))[0] == [
        "a",
        "b",
        "c",
    ]
    assert evaluate(spark, "string", ["a]b^c"], words("x", "^]")) == [["a", "b", "c"]]


def test_parse_digits_returns_null_for_invalid_input(spark):
    texts = ["007", "1234", "", "+1", " 1", "1\n", "١"]
    assert (
        evaluate(spark, "string", texts, parse_digits("x", 3, "int"))
        == [7] + [None] * 6
    )


def test_ordered_string_agg_skips_nulls_and_keeps_empty_strings(spark):
    rows = [(1, 3, "a"), (1, 1, "z"), (1, 2, ""), (1, 4, None), (2, 1, None)]
    grouped = make_df(spark, "k int, place int, text string", rows).groupBy("k")
    assert collect_sorted_rows(
        grouped.agg(ordered_string_agg("text", ",", "place"))
    ) == [(1, "z,,a"), (2, None)]


def test_packed_ids_round_trip(spark):
    packed = (1000 << 25) | (3 << 23) | (193 << 7) | 127
    fields = evaluate(spark, "bigint", [packed], array(*unpack_id("x").values()))
    assert fields == [[1480166466631, 3, 193, 127]]
    ids = [packed, -1, 2**63 - 1, -(2**63)]
    assert evaluate(spark, "bigint", ids, pack_id(**unpack_id("x"))) == ids


def test_vector_arithmetic(spark):
    expression = array(
        dot("x", lit([3.0, 4.0])), squared_distance("x", lit([4.0, 6.0]))
    )
    assert evaluate(spark, "array<double>", [[1.0, 2.0]], expression) == [[11, 25]]
    values = [0.0, float("nan"), float("-inf")]
    assert evaluate(spark, "double", values, is_finite("x")) == [True, False, False]


def test_exact_average_is_consistent_across_values_subtotals_and_sql(spark):
    rows = [("big", 2**63 - 1), ("big", 2**63 - 1), ("none", None)]
    rows += [
        ("cancels", 2**62),
        ("cancels", 3),
        ("cancels", -(2**62)),
        ("cancels", None),
    ]
    df = make_df(spark, "k string, v bigint", rows).repartition(3)
    expected = [("big", 2.0**63), ("cancels", 1.0), ("none", None)]

    assert collect_sorted_rows(df.groupBy("k").agg(exact_average("v"))) == expected
    grouped_subtotals = subtotals(df, ["k"], "v").groupBy("k")
    assert (
        collect_sorted_rows(
            grouped_subtotals.agg(exact_average("subtotal", "value_count"))
        )
        == expected
    )
    register_exact_average(spark, "mean_of")
    assert (
        collect_sorted_rows(spark.sql("SELECT k, mean_of(v) FROM {t} GROUP BY k", t=df))
        == expected
    )


def test_exact_average_of_decimals(spark):
    df = make_df(spark, "v decimal(5,2)", [(Decimal("0.10"),), (Decimal("0.20"),)])
    assert df.agg(exact_average("v")).first()[0] == 0.15

"""Tests for person record conversion and corpus validation. The person records are synthetic."""

import pytest

from ledgerloom.corpus.counting import check_round_trip, compare_word_counts
from ledgerloom.people.records import (
    convert_to_parquet,
    decode_persons,
    get_latest_per_id,
)
from ledgerloom.sources.versioned import VersionedTable
from tests.builders import make_df, lines
from tests.comparison import collect_sorted_rows


def test_invalid_person_records_are_quarantined(spark, folder):
    stored_df = convert_to_parquet(
        lines(spark, '{"id":1}', '{"id":null}', '{"id":'), f"{folder}/out"
    )
    assert collect_sorted_rows(stored_df, "line_no", "id", "address") == [(0, 1, None)]
    quarantined_df = VersionedTable(spark, f"{folder}/out/set_aside").read()
    assert collect_sorted_rows(quarantined_df) == [(1, '{"id":null}'), (2, '{"id":')]


def test_replacing_existing_output_requires_overwrite(spark, folder):
    convert_to_parquet(lines(spark, '{"id":1}'), f"{folder}/out")
    with pytest.raises(FileExistsError):
        convert_to_parquet(lines(spark, '{"id":2}'), f"{folder}/out")
    overwritten_df = convert_to_parquet(
        lines(spark, '{"id":2}'), f"{folder}/out", overwrite=True
    )
    assert collect_sorted_rows(overwritten_df, "id") == [(2,)]


def test_schema_inference_preserves_unknown_and_mixed_type_fields(spark, folder):
    payloads = [
        '{"id":1,"age":3,"tags":["a"],"a b":null}',
        '{"id":2,"age":"?","at":{"x":1.5}}',
        "[]",
    ]
    stored_df = convert_to_parquet(
        lines(spark, *payloads), f"{folder}/out", infer_schema=True
    )
    projected_df = stored_df.selectExpr("id", "string(age)", "tags", "double(at.x)")
    assert collect_sorted_rows(projected_df) == [
        (1, "3", ["a"], None),
        (2, "?", None, 1.5),
    ]


def test_keeps_latest_record_per_id_even_when_name_is_null(spark):
    persons_df = decode_persons(lines(spark, '{"id":1,"name":"old"}', '{"id":1}'))
    assert collect_sorted_rows(get_latest_per_id(persons_df, "name")) == [(1, None)]


def test_detects_word_count_mismatch_when_totals_match(spark):
    source_df, stored_df = (
        make_df(spark, "text string", [(text,)]) for text in ("a a b c", "a b b d")
    )
    assert collect_sorted_rows(compare_word_counts(source_df, stored_df)) == [
        (4, 4, 4, False)
    ]


def test_missing_corpus_raises_file_not_found(spark, folder):
    with pytest.raises(FileNotFoundError):
        check_round_trip(spark, f"{folder}/nothing", f"{folder}/copy")


def test_round_trip_preserves_leading_byte_order_mark(spark, folder):
    documents_df = make_df(
        spark, "text string", [(None,), ("plain",)] + [("\ufeffmarked",)] * 6
    )
    documents_df.repartition(3).write.parquet(f"{folder}/documents.parquet")
    assert (
        check_round_trip(spark, f"{folder}/documents.parquet", f"{folder}/copy")
        .first()
        .agree
    )

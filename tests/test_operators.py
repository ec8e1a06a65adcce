"""Tests for general-purpose DataFrame operators."""

from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import desc

from ledgerloom.operators import joins, skew
from ledgerloom.operators.merging import upsert_deltas
from ledgerloom.operators.partitioning import write_sorted_by_key
from ledgerloom.operators.ranking import sample_rows, top_rows
from ledgerloom.operators.renaming import (
    camel_case,
    with_camel_case_names,
    with_schema_by_position,
)
from ledgerloom.sources.batch_log import Batch
from ledgerloom.sources.versioned import VersionedTable
from tests.builders import at, make_df
from tests.comparison import collect_sorted_rows


@pytest.mark.parametrize(
    ("name", "renamed"),
    [
        ("MODIFY_TIME", "modifyTime"),
        ("Qty", "Qty"),
        ("_a__b_", "AB"),
        ("line_2_x", "line2X"),
    ],
)
def test_camel_case(name, renamed):
    assert camel_case(name) == renamed
    assert camel_case(renamed) == renamed


def test_renaming_rejects_column_name_collisions(spark):
    with pytest.raises(ValueError, match="same name"):
        with_camel_case_names(make_df(spark, "a_b int, aB int", []))


def test_positional_schema_handles_duplicate_names_and_validates_field_count(spark):
    df = make_df(spark, "a int, b int", [(-1, 2)]).toDF("x.y", "x.y")
    assert collect_sorted_rows(
        with_schema_by_position(df, "first string, second double")
    ) == [("-1", 2.0)]
    with pytest.raises(ValueError, match="1 fields for 2 columns"):
        with_schema_by_position(df, "only int")


@pytest.mark.parametrize("most_pushed", [1, 1000], ids=["range", "list"])
def test_key_filter_keeps_only_matching_keys(spark, monkeypatch, most_pushed):
    monkeypatch.setattr(joins, "MAX_PUSHED_VALUES", most_pushed)
    df = make_df(
        spark, "v int, a int, b int", [(0, a, b) for a in range(5) for b in range(2)]
    )
    keys_df = make_df(
        spark, "a int, b int", [(1, 0), (1, 0), (3, 1), (9, 9), (None, 0)]
    )
    assert collect_sorted_rows(joins.build_key_filter(keys_df, ["a", "b"])(df)) == [
        (0, 1, 0),
        (0, 3, 1),
    ]
    assert joins.build_key_filter(keys_df.limit(0), ["a", "b"])(df).isEmpty()


@pytest.mark.parametrize("most_pushed", [1, 1000], ids=["range", "list"])
@pytest.mark.parametrize(
    ("kind", "keys"),
    [
        ("timestamp_ntz", [at(0), at(0.000001)]),
        ("string", ["", "${env:HOME}", "it's\\😀"]),
    ],
)
def test_key_filter_preserves_edge_case_keys(
    spark, monkeypatch, most_pushed, kind, keys
):
    monkeypatch.setattr(joins, "MAX_PUSHED_VALUES", most_pushed)
    df = make_df(spark, f"k {kind}", [(key,) for key in keys])
    assert collect_sorted_rows(
        joins.build_key_filter(df, ["k"])(df)
    ) == collect_sorted_rows(df)


def test_upsert_deltas_is_idempotent_per_batch(spark, folder):
    rows = [(1, 10, "a"), (2, None, "b"), (3, 5, "c")]
    initial_df = make_df(spark, "k int, n bigint, note string", rows)
    table = VersionedTable(spark, folder).create(initial_df, ["k"])
    deltas_df = make_df(spark, "k int, n bigint", [(1, 1), (2, 2), (4, None)])
    for batch_name in ("monday", "tuesday", "monday"):
        upsert_deltas(table, deltas_df, Batch(batch_name))
    assert collect_sorted_rows(table.read()) == [
        (1, 12, "a"),
        (2, 4, "b"),
        (3, 5, "c"),
        (4, 0, None),
    ]


def test_top_rows_returns_all_rows_when_limit_exceeds_row_count(spark):
    assert collect_sorted_rows(top_rows(spark.range(2), [desc("id")], 10, "place")) == [
        (1, 1),
        (2, 0),
    ]


def test_sample_depends_on_seed_but_not_on_partitioning(spark):
    df = spark.range(10_000)
    sampled = collect_sorted_rows(sample_rows(df, "id", 1000, seed=1))
    assert [index for index, _ in sampled] == list(range(1000))
    assert (
        collect_sorted_rows(sample_rows(df.repartition(5), "id", 1000, seed=1))
        == sampled
    )
    assert collect_sorted_rows(sample_rows(df, "id", 1000, seed=2)) != sampled
    assert all(
        60 < count < 140
        for count in Counter(key // 1000 for _, key in sampled).values()
    )


def test_salting_distributes_hot_key_and_preserves_join_matches(
    spark, monkeypatch, no_broadcasts
):
    monkeypatch.setattr(skew, "MIN_HOT_ROWS", 10)
    df = spark.range(3000).selectExpr("IF(id < 1000, -1, id) AS k", "id")
    salting = skew.Salting.from_sizes(df.groupBy("k").count(), "k", "count")
    salted_df = salting.scatter(df, by="id")

    assert salting.hot_keys == (-1,)
    assert (
        salted_df.groupBy(*salting.columns).count().agg(F.max("count")).first()[0] < 200
    )
    joined_df = salting.join(
        salted_df, df.selectExpr("k", "k * 2 AS doubled").distinct()
    )
    assert collect_sorted_rows(joined_df, "id", "doubled") == collect_sorted_rows(
        df.selectExpr("id", "k * 2")
    )


def test_writes_one_sorted_file_per_partition_without_splitting_keys(spark, folder):
    df = spark.range(3000).selectExpr("id DIV 3 AS k", "-(id % 3) AS month")
    output_df = write_sorted_by_key(
        df, f"{folder}/out", ["k"], ["month", "k"], 4, "place"
    )

    assert collect_sorted_rows(output_df, "k", "month") == collect_sorted_rows(df)
    assert output_df.filter("place <> month + 3").isEmpty()
    assert output_df.select("k", "writer_no").distinct().count() == 1000
    for writer in range(4):
        (file,) = Path(folder, "out", f"writer_no={writer}").glob("*.parquet")
        file_rows = [
            (row["month"], row["k"]) for row in pq.read_table(file).to_pylist()
        ]
        assert file_rows == sorted(file_rows) and len(file_rows) < 1000

"""Tests for text files, Parquet layouts, catalog tables and views."""

from pathlib import Path

import pytest

from ledgerloom.session import session_settings
from ledgerloom.sources import catalog, parquet
from ledgerloom.sources.lines import read_lines, split_fields
from tests.builders import make_df, lines
from tests.comparison import get_physical_plan, collect_sorted_rows


def test_line_numbers_follow_file_order_across_files_and_splits(spark, tmp_path):
    texts = [f"line {number}" if number % 7 else "" for number in range(600)]
    (tmp_path / "a.txt").write_text("\n".join(texts[:100]) + "\n")
    (tmp_path / "b.txt").write_text("\n".join(texts[100:]) + "\n")
    small_splits_conf = {
        "spark.sql.files.maxPartitionBytes": "700",
        "spark.sql.files.openCostInBytes": "1",
    }
    with session_settings(spark, small_splits_conf):
        ordered_lines = (
            read_lines(spark, str(tmp_path), ordered=True).orderBy("line_no").collect()
        )
    assert [row.line for row in ordered_lines] == texts
    assert len({row.line_no for row in ordered_lines}) == len(texts)


def test_split_fields_uses_runtime_schema_and_treats_quotes_as_literals(spark):
    lines_df = lines(spark, '"Ann, 30, x', ", ", " Bo ", "Cy,-1,2.5,ignored")
    fields_df = split_fields(
        lines_df, "name age size", {"age": "int", "size": "double"}
    )
    assert fields_df.columns == ["name", "age", "size"]
    expected = [
        ("", None, None),
        (" Bo ", None, None),
        ('"Ann', 30, None),
        ("Cy", None, 2.5),
    ]
    assert collect_sorted_rows(fields_df) == expected


def test_partition_values_round_trip_and_filters_prune_partitions(spark, folder):
    values = ["007", "a/b=50%", "écru", "Teal", "teal", "", None]
    df = make_df(
        spark, "colour string, n int", [(value, n) for n, value in enumerate(values)]
    )
    stored_df = parquet.write_partitioned(df, f"{folder}/out", "colour")
    assert collect_sorted_rows(stored_df, "n", "colour") == [
        (n, value or None) for n, value in enumerate(values)
    ]
    assert len(list(Path(folder, "out").glob("colour=*"))) == 6
    assert "PartitionFilters: [isnotnull(colour" in get_physical_plan(
        stored_df.filter("colour = 'teal'")
    )


def test_schema_merge_includes_empty_partitions(spark, folder):
    parquet.write_partition(
        make_df(spark, "n int, square int", [(2, 4)]), folder, "key", 1
    )
    parquet.write_partition(make_df(spark, "n int, cube int", []), folder, "key", 2)
    merged_df = parquet.read_merged(spark, folder)
    assert merged_df.columns == ["n", "square", "cube", "key"]
    assert collect_sorted_rows(merged_df) == [(2, 4, None, 1)]


def test_queries_parquet_file_directly_with_bound_parameters(spark, folder):
    make_df(spark, "s string", [("a",), ("' OR true --",)]).write.parquet(
        f"{folder}/a file"
    )
    statement = "SELECT s FROM {file} WHERE s = :s"
    params = {"s": "' OR true --"}
    result_df = parquet.query_parquet(spark, statement, f"{folder}/a file", params)
    assert collect_sorted_rows(result_df) == [("' OR true --",)]


def test_bucketed_table_is_replaced_and_grouped_without_shuffle(spark, folder):
    df = spark.range(300).selectExpr(
        "IF(id < 150, 'hot', string(id)) AS name", "id AS age"
    )
    previous_files = catalog.save_bucketed(
        df.limit(5), "bucketed", folder, "name", 4
    ).inputFiles()
    stored_df = catalog.save_bucketed(df, "bucketed", folder, "name", 4, sort_by="age")
    assert collect_sorted_rows(stored_df) == collect_sorted_rows(df)
    assert "Exchange" not in get_physical_plan(stored_df.groupBy("name").count())
    assert spark.read.parquet(*previous_files).count() == 5


def test_managed_table_is_never_replaced(spark, folder):
    spark.range(3).write.saveAsTable("someone_elses")
    with pytest.raises(ValueError, match="not an external table"):
        catalog.save_bucketed(spark.range(1), "someone_elses", folder, "id", 2)
    assert spark.table("someone_elses").count() == 3


def test_load_data_file_is_idempotent(spark, folder):
    schema = "k bigint, v string"
    rows = [(None, "no key"), (1, ' "a", b '), (1, ' "a", b '), (2, None)]
    catalog.write_data_file(make_df(spark, schema, rows[:1]), f"{folder}/first")
    catalog.write_data_file(make_df(spark, schema, rows), f"{folder}/second")
    counts = [
        catalog.load_data_file(
            spark, f"{folder}/{name}", "loaded", schema, f"{folder}/table"
        )
        for name in ("first", "second", "second")
    ]
    assert counts == [1, 4, 4]
    assert collect_sorted_rows(spark.table("loaded")) == rows


def test_only_global_view_is_visible_to_other_sessions(spark):
    catalog.share_as_view(spark.range(1), "numbers")
    global_view = catalog.share_as_view(spark.range(3), "numbers")
    other_session = spark.newSession()
    assert (
        spark.table("numbers").count() == other_session.table(global_view).count() == 3
    )
    assert not other_session.catalog.tableExists("numbers")

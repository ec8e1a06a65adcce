"""Tests for the Bloom filter used to prefilter join inputs."""

import pytest
from pyspark.sql.functions import col, count, count_if

from ledgerloom.llm.frames import split_by_bloom_filter
from tests.builders import make_df
from tests.comparison import get_physical_plan
from tests.llm.corpora import assert_no_udf_or_cross_join


@pytest.mark.parametrize(
    ("keys_per_cell", "most_let_through"), [(1, 0.001), (6, 0.025)]
)
def test_no_false_negatives_and_few_false_positives(
    spark, no_broadcasts, keys_per_cell, most_let_through
):
    n_rows, n_keys = 200_000, keys_per_cell * 2**10
    candidates_df, unmatched_df = split_by_bloom_filter(
        spark.range(n_rows), col("id"), spark.range(n_keys), bits=10
    )
    n_candidates, n_true_positives = candidates_df.agg(
        count("*"), count_if(col("id") < n_keys)
    ).first()
    assert n_true_positives == n_keys and n_candidates + unmatched_df.count() == n_rows
    assert n_candidates - n_true_positives <= most_let_through * n_rows
    for split_df in (candidates_df, unmatched_df):
        assert_no_udf_or_cross_join(split_df)
        assert "BroadcastHashJoin" in get_physical_plan(split_df)


def test_saturated_filter_matches_all_rows_and_empty_filter_matches_none(spark):
    df = spark.range(100)
    for n_keys, expected_counts in [(5000, [100, 0]), (0, [0, 100])]:
        splits = split_by_bloom_filter(
            df, col("id"), spark.range(100, 100 + n_keys), bits=1
        )
        assert [split_df.count() for split_df in splits] == expected_counts


def test_matches_null_keys_and_preserves_column_names(spark):
    df = make_df(
        spark, "cell string, marks int", [(None, 1), ("a", 2), ("a", 2), ("b", 3)]
    )
    candidates_df, unmatched_df = split_by_bloom_filter(
        df, col("cell"), df.filter("marks < 3").select("cell")
    )
    assert candidates_df.columns == unmatched_df.columns == df.columns
    assert sorted(row.marks for row in candidates_df.collect()) == [1, 2, 2]
    assert unmatched_df.collect() == [("b", 3)]

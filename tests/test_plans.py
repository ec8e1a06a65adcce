"""Tests for execution plan properties that determine whether the jobs scale."""

import re
from types import SimpleNamespace

import pytest

from ledgerloom.cli import discover_queries
from ledgerloom.ledger.postings import with_carry_flag
from ledgerloom.plans.lineage import cached, materialize, get_shared_root
from ledgerloom.plans.shaping import ensure_parallelism
from ledgerloom.session import session_settings
from ledgerloom.sources.tables import read_table
from ledgerloom.vouchers.reports import compare_with_chart
from tests.comparison import get_physical_plan, collect_sorted_rows

QUERIES = discover_queries()


def make_stub_session(master: str, checkpoint_dir: str | None) -> SimpleNamespace:
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": checkpoint_dir}
    )


def test_shared_root_requires_checkpoint_dir_on_cluster():
    assert (
        get_shared_root(make_stub_session("yarn", "hdfs:///shared/"))
        == "hdfs:///shared"
    )
    assert get_shared_root(make_stub_session("local[2]", None))
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_root(make_stub_session("yarn", None))


def test_materialized_result_is_read_from_shared_root(spark):
    materialized_df = materialize(spark.range(3).groupBy().count())
    assert collect_sorted_rows(materialized_df) == [
        (3,)
    ] and "Aggregate" not in get_physical_plan(materialized_df)
    assert all(
        get_shared_root(spark).removeprefix("file:") in file
        for file in materialized_df.inputFiles()
    )


def test_cached_unpersists_on_error(spark):
    with pytest.raises(RuntimeError), cached(spark.range(17)) as cached_df:
        raise RuntimeError
    assert not cached_df.storageLevel.useMemory


def test_ensure_parallelism_skips_repartition_with_enough_partitions(spark):
    df = spark.range(0, 100, 1, spark.sparkContext.defaultParallelism)
    assert ensure_parallelism(df) is df


@pytest.mark.parametrize(
    ("name", "most_shuffles"),
    [
        ("voucher_decode_items", 0),
        ("access_log_parse", 0),
        ("largest_voucher_items", 0),
        ("word_count", 1),
        ("access_log_rollup", 1),
        ("distinct_keys_approx", 1),
        ("ledger_hierarchy_differences", 1),
    ],
)
def test_large_input_plans_limit_shuffles_and_avoid_python_udfs(
    spark, small_tables, no_broadcasts, name, most_shuffles
):
    plan = get_physical_plan(QUERIES[name](spark, small_tables))
    assert plan.count("Exchange hashpartitioning") <= most_shuffles
    assert not re.search("Python|Broadcast|Cartesian|SinglePartition", plan)


def test_voucher_lines_are_shuffled_once_before_aggregation(
    spark, small_tables, no_broadcasts
):
    plan = get_physical_plan(
        QUERIES["ledger_monthly_postings"](spark, small_tables), "formatted"
    )
    exchange_inputs = re.findall(r"\) Exchange\nInput \[\d+\]: \[(.*)\]", plan)
    line_cols, total_cols = (cols for cols in exchange_inputs if "company_id" in cols)
    assert "subject_amount" in line_cols and "subject_amount" not in total_cols


@pytest.mark.parametrize("join", [with_carry_flag, compare_with_chart])
def test_aqe_splits_skewed_join_partitions(spark, small_tables, no_broadcasts, join):
    items_df = spark.range(0, 60_000, 1, 8).selectExpr(
        "id AS voucher_items_id",
        "IF(id % 3 = 0, 0, id) AS voucher_id",
        "voucher_id AS company_id",
        "string(voucher_id) AS subject_code",
        "IF(id % 10 = 0, '本年利润', sha(string(id))) AS subject_full_name",
        "1 AS lending_direction",
    )
    extra_args = (
        [read_table(spark, small_tables, "subject_info")]
        if join is compare_with_chart
        else []
    )
    skew_join_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    with session_settings(spark, skew_join_conf):
        joined_df = join(items_df, *extra_args)
        joined_df.toArrow()
        assert "skew=true" in get_physical_plan(joined_df)


@pytest.mark.parametrize(
    ("name", "parser"),
    [("access_log_rollup", "regexp_replace(")],
)
def test_text_is_parsed_once(spark, small_tables, name, parser):
    assert get_physical_plan(QUERIES[name](spark, small_tables)).count(parser) == 1

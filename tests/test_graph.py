"""Tests for PageRank and reachability."""

import logging

import pytest

from ledgerloom.graph import queries, sql
from ledgerloom.graph.ranking import rank_link_file, rank_pages
from ledgerloom.graph.reachability import reachable_pairs
from ledgerloom.operators import skew
from tests.builders import make_df, lines
from tests.comparison import assert_matches_sql, collect_sorted_rows


def links(spark, edges):
    return make_df(
        spark,
        "source_url string, target_url string",
        [tuple(map(str, edge)) for edge in edges],
    )


def test_page_rank_single_iteration_on_text_file(spark, tmp_path):
    (tmp_path / "links.txt").write_text("A B\nA\tC\n B A ignored\nC A\nC A\nalone\n")
    ranks = dict(
        collect_sorted_rows(
            rank_link_file(spark, str(tmp_path / "links.txt"), iterations=1)
        )
    )
    assert ranks == pytest.approx({"A": 1.85, "B": 0.575, "C": 0.575})


def test_page_rank_drops_pages_without_inbound_contributions_each_iteration(spark):
    chain_df = links(spark, ["ab", "bc", "cd"])
    remaining = [
        collect_sorted_rows(rank_pages(chain_df, iterations), "url")
        for iterations in (0, 2, 4)
    ]
    assert remaining == [[("a",), ("b",), ("c",)], [("c",), ("d",)], []]


def test_page_rank_with_salted_hot_key_matches_sql(
    spark, folder, monkeypatch, no_broadcasts
):
    monkeypatch.setattr(skew, "MIN_HOT_ROWS", 10)
    edges = [f"hub {n}" for n in range(90)] + [
        f"{n} {n * 7 % 50 or 'hub'}" for n in range(100)
    ]
    lines(spark, *edges).write.parquet(f"{folder}/page_links.parquet")
    assert_matches_sql(queries.page_rank(spark, folder), sql.PAGE_RANK, folder)


def test_only_pages_on_a_cycle_reach_themselves(spark):
    pairs = collect_sorted_rows(reachable_pairs(links(spark, ["ab", "bc", "ca", "xa"])))
    assert pairs == [(source, target) for source in "abcx" for target in "abc"]


def test_transitive_closure_of_long_chain_converges_quickly_and_logs_pair_count(
    spark, caplog
):
    caplog.set_level(logging.INFO, "ledgerloom")
    pairs = collect_sorted_rows(
        reachable_pairs(links(spark, [(n, n + 1) for n in range(64)]))
    )
    assert pairs == sorted((str(a), str(b)) for b in range(65) for a in range(b))
    assert len(caplog.messages) <= 8 and caplog.messages[-1].startswith("2080 pairs")


def test_empty_graph_returns_no_rows(spark):
    assert (
        reachable_pairs(links(spark, [])).isEmpty()
        and rank_pages(links(spark, [])).isEmpty()
    )

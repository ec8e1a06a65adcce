"""Tests for the predefined corpus queries on the sample tables."""

import zlib

import numpy as np
import pytest
from pyspark.sql.functions import expr

from ledgerloom.llm import queries, recipe, sql
from ledgerloom.llm.quality import grade_documents
from ledgerloom.sources.tables import read_table
from tests.builders import read_table_rows
from tests.comparison import assert_matches_sql, collect_sorted_rows


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.exact_duplicate_groups, sql.EXACT_DUPLICATE_GROUPS),
        (queries.near_duplicate_components, sql.NEAR_DUPLICATE_COMPONENTS),
        (queries.benchmark_contamination, sql.BENCHMARK_CONTAMINATION),
        (queries.licence_mentions, sql.LICENCE_FAMILY_MENTIONS),
    ],
    ids=["exact", "near", "benchmark", "licences"],
)
def test_query_matches_reference_sql(spark, medium_tables, query, statement):
    result_df = query(spark, medium_tables).drop("labels", "score")
    assert_matches_sql(result_df, statement, medium_tables)


def test_token_counts_and_shards_match_tokenizer(spark, small_tables, encode_whole):
    expected, start = [], 0
    for row in sorted(
        read_table_rows(small_tables, "documents"), key=lambda row: row["doc_id"]
    ):
        ids = np.array([*encode_whole(row["text"]).ids, 0], "<u4")
        expected.append((row["doc_id"], start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    assert (
        collect_sorted_rows(queries.token_store_round_trip(spark, small_tables))
        == expected
    )

    counts_df = queries.section_token_counts(spark, small_tables)
    totals_df = counts_df.selectExpr(
        "doc_id", "n_tokens", "lead_tokens + body_tokens + footer_tokens"
    )
    assert collect_sorted_rows(totals_df) == [
        (doc_id, n - 1, n - 1) for doc_id, _, n, _ in expected
    ]


def test_mix_matches_target_shares_by_ground_truth_language(spark, medium_tables):
    rates_df = queries.domain_mix_rates(spark, medium_tables)
    labelled_df = rates_df.join(read_table(spark, medium_tables, "documents"), "doc_id")
    token_counts = dict(
        labelled_df.groupBy("lang").agg(expr("sum(rate * n_tokens)")).collect()
    )
    shares = {
        language: count / sum(token_counts.values())
        for language, count in token_counts.items()
    }
    assert shares == pytest.approx(recipe.LANGUAGE_MIX.weights, abs=0.01)


def test_quality_model_generalises_to_another_corpus(spark, data_root, medium_tables):
    model = recipe.train_quality_model(spark, str(data_root / "sf0.1"))
    graded_df = grade_documents(
        read_table(spark, medium_tables, "documents"), model, recipe.CLEAN
    )
    labelled_df = graded_df.join(read_table(spark, medium_tables, "labels"), "doc_id")
    [accuracy] = labelled_df.selectExpr(
        "avg(int(keep = (quality = 1 AND toxic = 0)))"
    ).first()
    assert accuracy > 0.98

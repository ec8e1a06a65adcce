"""Tests for the corpus pipeline, using sample documents with injected synthetic cases."""

from collections import Counter

import corpus_pipeline
from ledgerloom.llm.frames import materialise
from ledgerloom.llm.recipe import TOKEN_STORE_SETTING
from ledgerloom.llm.token_store import read_token_store
from ledgerloom.session import session_settings
from tests.builders import read_table_rows
from tests.comparison import collect_sorted_rows
from tests.llm.corpora import documents, collect_retained_documents


def test_each_stage_removes_expected_documents(spark, medium_tables):
    texts = {
        row["doc_id"]: row["text"]
        for row in read_table_rows(medium_tables, "documents")
    }
    labels = read_table_rows(medium_tables, "labels")
    clean_rows = [
        (row["doc_id"], texts[row["doc_id"]])
        for row in labels
        if (row["quality"], row["toxic"]) == (1, 0) and len(texts[row["doc_id"]]) > 1000
    ]
    # Reversing the word order preserves quality but avoids passage overlap with any original.
    unique_texts = [" ".join(reversed(text.split())) for _, text in clean_rows[:4]]
    passage = read_table_rows(medium_tables, "benchmark")[0]["text"]
    valid_rows = [
        (2000, unique_texts[0]),
        (None, unique_texts[1]),
        (2001, " ".join([unique_texts[2]] * 300)),
    ]
    rejects_by_stage = {
        "quality": [(3000, None), (3001, ""), (3002, "spam " * 300)],
        "near_duplicates": [
            (2000, unique_texts[0]),
            (3003, unique_texts[0]),
            (3004, unique_texts[0] + " one more"),
        ],
        "decontamination": [(3005, f"{unique_texts[3]} {passage}")],
    }
    remaining = Counter(valid_rows) + sum(
        map(Counter, rejects_by_stage.values()), Counter()
    )
    docs_df = documents(spark, [*clean_rows, *remaining.elements()])

    stages = dict(corpus_pipeline.STAGES)
    for name, rejects in rejects_by_stage.items():
        docs_df = materialise(stages[name](spark, docs_df, medium_tables), name)
        retained = collect_retained_documents(docs_df)
        remaining -= Counter(rejects)
        assert retained - Counter(clean_rows) == remaining
        assert retained.total() > 0.9 * len(clean_rows)

    docs_df = materialise(stages["mixing"](spark, docs_df, medium_tables), "mixing")
    mixed = collect_retained_documents(docs_df)
    assert mixed.keys() < retained.keys() and max(mixed.values()) > 1
    stored_df = stages["token_ids"](spark, docs_df, medium_tables)
    assert Counter(collect_sorted_rows(stored_df, "doc_id")) == Counter(
        row[:1] for row in mixed.elements()
    )


def test_every_stage_handles_empty_input(spark, small_tables):
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, documents(spark, []), small_tables).collect() == []


def test_run_writes_shards_to_configured_directory(spark, small_tables, folder):
    with session_settings(spark, {TOKEN_STORE_SETTING: f"{folder}/store"}):
        output_rows = collect_sorted_rows(
            corpus_pipeline.run(spark, small_tables), "doc_id", "start", "n_tokens"
        )
    assert len(output_rows) > 100
    assert (
        collect_sorted_rows(read_token_store(spark, f"{folder}/store").drop("ids"))
        == output_rows
    )

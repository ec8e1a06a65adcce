"""Tests for exact deduplication using content-defined chunking. All texts are synthetic."""

import hashlib
from collections import Counter

import pytest

from ledgerloom.llm.exact_dedup import content_defined_chunks, exact_duplicates
from tests.comparison import collect_sorted_rows
from tests.llm.corpora import documents, random_text

pytestmark = pytest.mark.usefixtures("built_in_functions_only")

LONG_TEXT = ". ".join(random_text(seed, 12) for seed in range(20_000))
TEXTS = [
    None,
    "",
    " ",
    "a",
    "A",
    "a.b",
    "b.a",
    "a.b\n",
    "é",
    "é",
    "😀" * 2000,
    "a.b",
    "a",
]


@pytest.mark.parametrize(("chunk_bytes", "hash_bits"), [(2048, 64), (1, 1)])
def test_matches_only_identical_texts_despite_hash_collisions(
    spark, chunk_bytes, hash_bits
):
    rows = list(enumerate([*TEXTS, LONG_TEXT, LONG_TEXT + "!", LONG_TEXT]))
    rows += [(12, "a"), (12, "other"), (None, "a"), (None, "alone"), (None, "alone")]
    expected, seen = Counter(), set()
    for doc_id, text in rows:
        text = text or ""
        matching_ids = [
            other_id for other_id, other_text in rows if (other_text or "") == text
        ]
        keep_id = max(
            (other_id for other_id in matching_ids if other_id is not None),
            default=None,
        )
        is_kept = doc_id == keep_id and text not in seen
        seen |= {text} if is_kept else set()
        expected[
            doc_id,
            keep_id,
            len(matching_ids),
            is_kept,
            hashlib.sha256(text.encode()).hexdigest(),
        ] += 1

    result_df = exact_duplicates(documents(spark, rows), chunk_bytes, hash_bits)
    assert Counter(collect_sorted_rows(result_df.drop("n_chunks"))) == expected


def test_chunks_reconstruct_text_and_are_stable_after_prepending(spark):
    docs_df = documents(
        spark, [(0, LONG_TEXT), (1, "A new start. " + LONG_TEXT)]
    ).select("doc_id", "text")
    chunks = collect_sorted_rows(content_defined_chunks(docs_df, 1000))
    original, edited = (
        [chunk for doc_id, _, chunk in chunks if doc_id == target_id]
        for target_id in (0, 1)
    )
    assert "".join(original) == LONG_TEXT
    assert 800 < len(LONG_TEXT) / len(original) < 1250
    assert len(set(original) - set(edited)) == 1


def test_empty_input_returns_no_rows(spark):
    assert exact_duplicates(documents(spark, [])).collect() == []

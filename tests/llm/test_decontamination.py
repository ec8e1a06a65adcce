"""Tests comparing winnowing with a brute-force window search. All texts are synthetic."""

import random
from collections import Counter, defaultdict

import pytest

from ledgerloom.llm.decontamination import (
    Winnowing,
    drop_contaminated,
    find_contamination,
)
from tests.builders import make_df
from tests.comparison import collect_sorted_rows
from tests.llm.corpora import (
    documents,
    reference_tokenize_words,
    random_text,
    random_words,
    collect_retained_documents,
    with_conflicting_columns,
)

pytestmark = pytest.mark.usefixtures("built_in_functions_only")

QUESTION = "Which of the ÉTÉ rivers flows north through 3 lakes and one desert?"


def benchmark(spark, items):
    return with_conflicting_columns(
        make_df(spark, "item_id bigint, text string", items)
    )


def brute_force_contamination(text, items, window_size):
    item_ids_by_window = defaultdict(set)
    for item_id, item_text in items:
        words = reference_tokenize_words(item_text)
        for start in range(max(len(words) - window_size + 1, bool(words))):
            item_ids_by_window[tuple(words[start : start + window_size])].add(item_id)
    words = reference_tokenize_words(text)
    hit_positions = set()
    matched_ids = set()
    for length in set(map(len, item_ids_by_window)):
        for start in range(len(words) - length + 1):
            if ids := item_ids_by_window.get(tuple(words[start : start + length])):
                hit_positions.update(range(start, start + length))
                matched_ids |= ids
    return len(words), sorted(hit_positions), sorted(matched_ids - {None})


@pytest.mark.parametrize(
    "winnowing", [Winnowing(), Winnowing(10, 1, 1), Winnowing(8, 8)]
)
def test_contamination_matches_brute_force(spark, winnowing):
    rng = random.Random(1)
    # A two-word vocabulary produces many hash ties and near matches.
    items = [(i, " ".join(random_words(rng, 16, 2))) for i in range(8)]
    items += [
        (8, QUESTION),
        (8, QUESTION),
        (9, "Short; item"),
        (10, "lone"),
        (11, None),
        (12, "?"),
    ]
    items += [(None, random_text(5, 10)), (13, "ha " * 15)]
    texts = [" ".join(random_words(rng, rng.randrange(80), 2)) for _ in range(150)]
    texts += [
        None,
        "",
        "...",
        "short",
        "a SHORT-item, lone",
        random_text(5, 10),
        random_text(5, 7),
    ]
    texts += [
        "ha " * 500,
        QUESTION.upper(),
        QUESTION.lower(),
        f"{random_text(6, 100_000)}\n{QUESTION}",
    ]
    rows = [
        *enumerate(texts),
        (0, QUESTION),
        (0, QUESTION),
        (None, QUESTION),
        (None, "clean"),
    ]

    results = find_contamination(
        documents(spark, rows), benchmark(spark, items), winnowing
    ).collect()
    assert Counter((row.doc_id, row.text) for row in results) == Counter(rows)
    for row in results:
        n_words, hit_positions, item_ids = brute_force_contamination(
            row.text, items, winnowing.window_words
        )
        assert [
            position for span in row.hit_spans for position in range(*span)
        ] == hit_positions
        assert (row.n_words, row.n_hit, row.item_ids) == (
            n_words,
            len(hit_positions),
            item_ids,
        )
        assert (row.contaminated, row.key, row.finding) == (
            bool(hit_positions),
            "mine",
            "mine",
        )
    assert 20 < sum(row.contaminated for row in results) < len(results) - 20


def test_drops_only_contaminated_rows(spark, no_broadcasts):
    clean_rows = [(1, "fine"), (1, "fine"), (None, None), (2, "")]
    docs_df = documents(spark, [*clean_rows, (1, QUESTION), (None, f"so {QUESTION}")])
    assert collect_retained_documents(
        drop_contaminated(docs_df, benchmark(spark, [(0, QUESTION)]))
    ) == Counter(clean_rows)


def test_handles_empty_corpus_or_benchmark(spark):
    result_df = find_contamination(
        documents(spark, [(1, QUESTION)]), benchmark(spark, [])
    )
    assert collect_sorted_rows(
        result_df, "n_words", "n_hit", "item_ids", "contaminated"
    ) == [(13, 0, [], False)]
    assert (
        find_contamination(documents(spark, []), benchmark(spark, [(0, "a")])).collect()
        == []
    )


def test_rejects_ngram_longer_than_window():
    with pytest.raises(ValueError, match="gram"):
        Winnowing(4, 5)

"""Tests comparing the grouped prefix join with an all-pairs search. All texts are synthetic."""

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

from ledgerloom.llm import jaccard_join, shingles
from ledgerloom.llm.components import connected_components
from ledgerloom.llm.jaccard_join import (
    SimilarityConfig,
    drop_near_duplicates,
    near_duplicate_groups,
    similar_pairs,
)
from tests.builders import make_df
from tests.comparison import collect_sorted_rows
from tests.llm.corpora import (
    ascii_lower,
    documents,
    random_text,
    random_words,
    collect_retained_documents,
)


def shingle_set(text, shingle_size):
    words = ascii_lower(text).encode().split()
    starts = range(max(len(words) - shingle_size + 1, bool(words)))
    return frozenset(tuple(words[start : start + shingle_size]) for start in starts)


def brute_force_similar_pairs(shingle_sets, config):
    threshold = Fraction(str(config.threshold))
    return [
        (i, j)
        for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2)
        if (overlap := len(a & b))
        and overlap >= threshold * (len(a) + len(b) - overlap)
    ]


def brute_force_groups(rows, config):
    shingle_sets = [shingle_set(text, config.shingle_words) for _, text in rows]
    groups = [{i} for i in range(len(rows))]
    for left, right in brute_force_similar_pairs(shingle_sets, config):
        merged = groups[left] | groups[right]
        for i in merged:
            groups[i] = merged
    return Counter(
        (
            doc_id,
            len(doc_shingles),
            min({rows[i][0] for i in group} - {None}, default=None),
        )
        for (doc_id, _), doc_shingles, group in zip(rows, shingle_sets, groups)
    )


def generate_near_duplicate_texts(
    rng, n_clusters, n_variants, max_base_words, vocab_size
):
    """Generate clusters by mutating earlier texts, so that many pairs fall near any threshold."""
    texts = []
    for _ in range(n_clusters):
        cluster = [
            random_words(
                rng, rng.randint(max_base_words // 2, max_base_words), vocab_size
            )
        ]
        for _ in range(n_variants):
            words = list(rng.choice(cluster))
            for _ in range(rng.randrange(3)):
                position = rng.randrange(len(words) + 1)
                words[position : position + 1] = random_words(
                    rng, rng.randrange(3), vocab_size
                )
            cluster.append(words)
        texts += [" ".join(words) for words in cluster]
    rng.shuffle(texts)
    return texts


def test_groups_match_brute_force_with_edge_case_rows(
    spark, monkeypatch, no_broadcasts
):
    monkeypatch.setattr(shingles, "_SHINGLES_PER_BUCKET", 20_000)
    texts = generate_near_duplicate_texts(random.Random(1), 20, 15, 70, 300)
    texts += [None, None, "", " \t\n", "a b", "A\x0bB ", "b a", "a b", "É", "é"]
    texts += ["x " * 99, "x " * 5]
    # A Jaccard similarity of 3/4 is exactly at the threshold; 149/199 is just below it.
    texts += [
        random_text(1, 7),
        random_text(1, 8),
        random_text(2, 153),
        random_text(2, 203),
    ]
    texts += [
        random_text(3, 60_000),
        random_text(4, 3000) + " " + random_text(3, 60_000),
    ]
    rows = list(enumerate(texts, start=-5))
    rows += [
        rows[7],
        (7, random_text(5, 50)),
        (900, random_text(5, 51)),
        (None, random_text(2, 150)),
    ]
    rows += [(None, random_text(6, 30)), (None, random_text(6, 31))]

    groups_df = near_duplicate_groups(documents(spark, rows).repartition(3))
    assert Counter(collect_sorted_rows(groups_df)) == brute_force_groups(
        rows, SimilarityConfig()
    )


def test_finds_pairs_missed_by_hub_comparisons(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "_POSTINGS_PER_SLICE", 5)
    rows = list(
        enumerate(generate_near_duplicate_texts(random.Random(2), 80, 3, 9, 24))
    )
    config = SimilarityConfig(1, 0.6)
    groups_df = near_duplicate_groups(documents(spark, rows), config)
    assert Counter(collect_sorted_rows(groups_df)) == brute_force_groups(rows, config)


def test_returns_all_similar_pairs_of_distinct_shingle_sets(spark):
    texts = [None, *generate_near_duplicate_texts(random.Random(3), 40, 4, 10, 30)]
    config = SimilarityConfig(1, 0.5)
    shingle_sets = [shingle_set(text, 1) for text in texts]
    canonical_ids = [shingle_sets.index(doc_shingles) for doc_shingles in shingle_sets]
    pairs_df, members_df = similar_pairs(
        documents(spark, list(enumerate(texts))), config
    )
    assert collect_sorted_rows(members_df) == list(enumerate(canonical_ids))
    assert collect_sorted_rows(pairs_df) == [
        (
            a,
            b,
            len(shingle_sets[a] & shingle_sets[b])
            / len(shingle_sets[a] | shingle_sets[b]),
        )
        for a, b in brute_force_similar_pairs(shingle_sets, config)
        if (canonical_ids[a], canonical_ids[b]) == (a, b)
    ]


def test_deduplicates_large_cluster_with_few_comparisons(spark, monkeypatch):
    pair_counts = []
    original_verify = jaccard_join._verify

    def count_and_verify(pairs_df, *args):
        pair_counts.append(pairs_df.count())
        return original_verify(pairs_df, *args)

    monkeypatch.setattr(jaccard_join, "_verify", count_and_verify)
    base_words = random_text(1, 150).split()
    cluster = [
        (i, " ".join([*base_words[: i % 150], f"edit{i}", *base_words[i % 150 + 1 :]]))
        for i in range(10, 610)
    ]
    other_rows = [
        (1, None),
        (2, ""),
        (3, "short"),
        (3, "different"),
        (None, "nameless"),
    ]
    rows = [*cluster, *other_rows, cluster[0], (3, "short"), (None, "short")]
    assert collect_retained_documents(
        drop_near_duplicates(documents(spark, rows))
    ) == Counter([cluster[0], *other_rows])
    assert sum(pair_counts) < 10 * len(cluster)


def test_empty_input_returns_no_rows(spark):
    assert near_duplicate_groups(documents(spark, [])).collect() == []


def test_connected_components_of_shuffled_path_and_star_graphs(spark):
    path = random.Random(4).sample(range(60), 60)
    edges = [
        *zip(path, path[1:]),
        *((200, leaf) for leaf in range(100, 130)),
        (300, 300),
    ]
    components_df = connected_components(
        make_df(spark, "left bigint, right bigint", edges)
    )
    expected_star = [(node, 100) for node in [*range(101, 130), 200]]
    assert (
        collect_sorted_rows(components_df)
        == [(node, 0) for node in range(1, 60)] + expected_star
    )

"""Tests for soft-membership domain mixing, using synthetic texts with per-source vocabularies."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import struct

from ledgerloom.llm import mixing
from ledgerloom.llm.domains import DomainClassifier
from ledgerloom.llm.mixing import (
    MixTarget,
    fit_rates,
    mix_documents,
    compute_sampling_rates,
)
from tests.builders import make_df
from tests.llm.corpora import (
    assert_no_udf_or_cross_join,
    documents,
    collect_retained_documents,
)

pytestmark = pytest.mark.usefixtures("built_in_functions_only")

SOURCES = ("web", "code", "law")
TARGET = MixTarget({"web": 2, "code": 1, "law": 1})


def generate_text(rng, source, length):
    words = (f"{rng.choice([source, 'any'])}{rng.randrange(40)}" for _ in range(length))
    return " ".join(words)


@pytest.fixture(scope="module")
def classifier(spark):
    rng = random.Random(1)
    rows = [(source, generate_text(rng, source, 50)) for source in SOURCES * 20]
    rows += [(None, "web1"), ("news", "web1"), ("web", None), ("web", "")]
    return DomainClassifier.fit(
        make_df(spark, "source string, text string", rows), "source", SOURCES
    )


def expected_tokens(rate_rows):
    return sum(row.rate * row.n_tokens * np.array(row.posteriors) for row in rate_rows)


def rates_for(spark, rows, target):
    df = make_df(spark, "n_tokens bigint, posteriors array<double>", rows)
    membership = struct("n_tokens", "posteriors")
    rate = fit_rates(df, membership, target.shares(list(target.weights)), target)
    return df.withColumn("rate", rate).collect()


def test_classifies_unseen_texts_and_splits_membership_for_mixed_text(
    spark, classifier
):
    rng = random.Random(2)
    texts = [generate_text(rng, source, 20) for source in SOURCES * 10]
    texts += [
        generate_text(rng, "web", 50_000) + " " + generate_text(rng, "law", 50_000),
        None,
    ]
    docs_df = documents(spark, list(enumerate(texts))).orderBy("doc_id")
    *single_source, mixed, blank = (
        row[0] for row in docs_df.select(classifier.membership("text")).collect()
    )
    assert [
        SOURCES[np.argmax(membership.posteriors)] for membership in single_source
    ] == list(SOURCES * 10)
    assert mixed == (100_000, pytest.approx([0.5, 0, 0.5], abs=0.15))
    assert blank == (0, pytest.approx([1 / 3] * 3))


def test_skewed_corpus_is_resampled_to_target_mix(spark, classifier):
    rng = random.Random(3)
    sources = rng.choices(SOURCES, [8, 1, 1], k=1500)
    rows = list(
        enumerate(generate_text(rng, source, rng.randint(1, 30)) for source in sources)
    )
    rows += [(-1, None), (-2, " "), (None, "law1 law2"), (5, "code1"), (5, "code1")]
    rates_df = compute_sampling_rates(documents(spark, rows), classifier, TARGET)
    assert_no_udf_or_cross_join(rates_df)
    rate_rows = rates_df.collect()

    target_tokens = sum(row.n_tokens for row in rate_rows) * np.array([0.5, 0.25, 0.25])
    assert expected_tokens(rate_rows) == pytest.approx(target_tokens, rel=1e-3)
    sampled_tokens = sum(
        row.copies * row.n_tokens * np.array(row.posteriors) for row in rate_rows
    )
    assert sampled_tokens == pytest.approx(target_tokens, rel=0.1)
    assert all(
        0 <= row.rate <= 4 and abs(row.copies - row.rate) < 1 for row in rate_rows
    )
    assert [row.rate for row in rate_rows if row.doc_id in (-1, -2)] == [0, 0]

    mixed = collect_retained_documents(
        mix_documents(documents(spark, rows).repartition(5), classifier, TARGET)
    )
    assert Counter(doc_id for doc_id, _ in mixed.elements()) == Counter(
        row.doc_id for row in rate_rows for _ in range(row.copies)
    )


def test_fit_converges_across_snapshots_for_very_soft_memberships(spark, monkeypatch):
    monkeypatch.setattr(mixing, "_STEPS_PER_SNAPSHOT", 4)
    posteriors = np.random.default_rng(4).beta(2, 2, 300).tolist()
    rate_rows = rates_for(
        spark, [(10, [p, 1 - p]) for p in posteriors], MixTarget({"a": 7, "b": 3}, 0.5)
    )
    assert expected_tokens(rate_rows) == pytest.approx([1050, 450], abs=0.2)
    assert 0 <= min(row.rate for row in rate_rows) < 0.01


def test_infeasible_target_falls_back_to_nearest_mix(spark, caplog):
    rows = [(90, [1.0, 0.0, 0.0]), (10, [0.0, 1.0, 0.0])]
    rate_rows = rates_for(
        spark, rows, MixTarget({"a": 45, "b": 45, "absent": 10}, max_rate=2)
    )
    assert [row.rate for row in rate_rows] == pytest.approx([0.5, 2])
    assert "nearest mix" in caplog.text


def test_empty_inputs_return_uniform_posteriors_and_no_rows(spark):
    empty_df = make_df(spark, "source string, text string", [])
    uniform_classifier = DomainClassifier.fit(empty_df, "source", SOURCES)
    [row] = compute_sampling_rates(
        documents(spark, [(1, "a b")]), uniform_classifier, TARGET
    ).collect()
    assert (*row.posteriors, row.rate) == pytest.approx([1 / 3, 1 / 3, 1 / 3, 1])
    assert (
        collect_retained_documents(
            mix_documents(documents(spark, []), uniform_classifier, TARGET)
        )
        == Counter()
    )


def test_rejects_invalid_targets():
    for weights in ({}, {"a": 0}, {"a": -1, "b": 2}):
        with pytest.raises(ValueError, match="weights"):
            MixTarget(weights)
    with pytest.raises(ValueError, match="news"):
        MixTarget({"news": 1}).shares(SOURCES)

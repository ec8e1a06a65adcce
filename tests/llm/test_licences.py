"""Tests for licence detection on synthetic documents."""

from collections import Counter

import pytest

from ledgerloom.llm.licence_templates import DEFAULT_TEMPLATES, FAMILY_NAMES, Template
from ledgerloom.llm.licences import scan_licences
from tests.llm.corpora import documents, reference_tokenize_words, random_text

pytestmark = pytest.mark.usefixtures("built_in_functions_only")


def best_scores(spark, texts, *templates):
    scanned_df = scan_licences(documents(spark, list(enumerate(texts))), *templates)
    return [
        {
            match.label: match.score
            for match in sorted(row.licences, key=lambda match: match.score)
        }
        for row in scanned_df.orderBy("doc_id").collect()
    ]


def test_finds_all_occurrences_of_licence_names(spark):
    texts = [None, "", "license", "MIT", "by cc", "CC-BY", "cc cc by by"]
    texts += ["mit_license", "ümit license"]
    texts += ["GNU General\nPublic License; Apache License", "general public license"]
    texts += ["MIT License. " * 3000, random_text(1, 100_000) + " apache LICENSE"]
    rows = [*enumerate(texts), (5, "CC-BY"), (5, "none"), (None, "the mit license")]
    names = [
        (template.label, reference_tokenize_words(template.text))
        for template in FAMILY_NAMES
    ]
    expected = Counter()
    for doc_id, text in rows:
        words = reference_tokenize_words(text)
        matches = (
            (offset, label, 1.0)
            for offset in range(len(words))
            for label, name in names
            if words[offset : offset + len(name)] == name
        )
        expected[(doc_id, len(words), *matches)] += 1

    actual = scan_licences(documents(spark, rows), FAMILY_NAMES).collect()
    assert (
        Counter((row.doc_id, row.n_words, *row.licences) for row in actual) == expected
    )


def test_each_template_matches_its_own_text_fully(spark):
    texts = [
        f"{random_text(2, 30)} {template.text} {random_text(3, 30)}"
        for template in DEFAULT_TEMPLATES
    ]
    doc_scores = best_scores(spark, texts)
    assert [
        scores[template.label]
        for template, scores in zip(DEFAULT_TEMPLATES, doc_scores)
    ] == [1.0] * len(texts)
    assert not any({"gpl-2.0", "gpl-3.0"} <= scores.keys() for scores in doc_scores)


def test_match_requires_key_phrases_and_enough_aligned_rare_words(spark):
    text = "anyone may copy this peculiar artefact provided its quaint notice stays wholly intact"
    template = Template("quaint", text, ("may copy", "wholly intact"))
    texts = [
        text.replace("this", "this very old"),
        text.replace("peculiar", "odd"),
        text.replace("may copy", "may not copy"),
        text.replace("wholly intact", "intact wholly"),
        text.replace("provided", random_text(4, 30)),
        f"x may copy {random_text(5, 8)} wholly intact",
    ]
    shifted, reworded, *unmatched = best_scores(spark, texts, [template])
    assert shifted == {"quaint": 1.0}
    assert 0.8 < reworded["quaint"] < 1
    assert unmatched == [{}] * 4


def test_empty_input_returns_no_rows_and_invalid_key_phrase_raises(spark):
    assert scan_licences(documents(spark, [])).collect() == []
    with pytest.raises(ValueError, match="key phrase"):
        scan_licences(
            documents(spark, []), [Template("odd", "some words", ("others",))]
        )

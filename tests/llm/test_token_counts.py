"""Tests for per-section token counts against a character-level reference, using synthetic texts."""

import random
from collections import Counter

import pytest
from pyspark.sql.functions import col

from ledgerloom.llm.token_counts import (
    SectionBoundaryRule,
    count_tokens,
    concat_fields,
    split_prose_sections,
)
from tests.builders import make_df
from tests.comparison import get_physical_plan, collect_sorted_rows
from tests.llm.corpora import documents, random_text, with_conflicting_columns

SECTIONED_DOCS_SCHEMA = "doc_id bigint, text string, layout array<struct<name: string, start: int, end: int>>"


def reference_section_token_counts(offsets, layout, rule):
    valid_indices = [
        index for index, section in enumerate(layout) if section and None not in section
    ]
    valid_indices.sort(key=lambda index: layout[index][1])
    counts, n_crossing = Counter(), 0
    for start, end in offsets:
        char_sections = [
            next(
                (
                    index
                    for index in valid_indices
                    if layout[index][1] <= pos < layout[index][2]
                ),
                None,
            )
            for pos in range(start, end)
        ]
        if char_sections := [index for index in char_sections if index is not None]:
            n_crossing += len(set(char_sections)) > 1
            candidates = (
                char_sections[0],
                char_sections[-1],
                max(char_sections, key=char_sections.count),
            )
            counts[dict(zip(SectionBoundaryRule, candidates))[rule]] += 1
    return (
        len(offsets) - counts.total(),
        n_crossing,
        [counts[index] for index in range(len(layout))],
    )


@pytest.mark.parametrize("rule", SectionBoundaryRule)
def test_counts_each_token_once_using_boundary_rule(spark, encoder, encode_whole, rule):
    rng = random.Random(1)
    rows = []
    for doc_id in range(120):
        text = " ".join(
            rng.choices(["international", "the", "世界", "😀", "é\n"], k=12)
        )
        starts = [rng.randint(-3, len(text) + 3) for _ in range(rng.randrange(9))]
        rows.append(
            (
                doc_id,
                text,
                [("s", start, start + rng.randint(-2, 25)) for start in starts],
            )
        )
    rows += [(120, None, [("s", 0, 5)]), (121, "", []), (122, "no layout", None)]
    rows += [
        (123, "odd sections", [None, ("s", None, 4), ("s", 0, None), ("s", 3, 99)])
    ]
    rows += [(124, random_text(2, 40_000), [("s", 0, 100_001), ("s", 100_001, 10**9)])]

    docs_df = with_conflicting_columns(make_df(spark, SECTIONED_DOCS_SCHEMA, rows))
    counts_df = count_tokens(docs_df, col("layout"), encoder, rule)
    assert "Exchange" not in get_physical_plan(counts_df)
    for actual, (_, text, layout) in zip(
        counts_df.orderBy("doc_id").collect(), rows, strict=True
    ):
        offsets = encode_whole(text).offsets
        section_counts = [
            section.n_tokens if section else 0 for section in actual.sections
        ]
        assert actual.n_tokens == len(offsets)
        assert (
            actual.n_outside,
            actual.n_crossing,
            section_counts,
        ) == reference_section_token_counts(offsets, layout or [], rule)


def test_concatenated_fields_are_encoded_as_one_text(spark, encoder):
    rows = [
        (1, "Hello", "world again"),
        (1, "Hello", "world again"),
        (None, None, "world"),
    ]
    text, sections = concat_fields({name: col(name) for name in ("title", "body")}, " ")
    docs_df = make_df(
        spark, "doc_id bigint, title string, body string", rows
    ).withColumn("text", text)
    counts_df = count_tokens(docs_df, sections, encoder)
    assert collect_sorted_rows(
        counts_df, "doc_id", "n_outside", "sections.n_tokens"
    ) == [
        (None, 0, [0, 1]),
        (1, 0, [1, 2]),
        (1, 0, [1, 2]),
    ]


def test_splits_prose_into_lead_body_and_footer(spark, encoder):
    cases = [("One. ", "Two.\nThree\n", "End"), ("Title\n", "", "Rest")]
    cases += [("a. ", "b", ""), ("", "", "")]
    docs_df = documents(
        spark, [(doc_id, "".join(parts) or None) for doc_id, parts in enumerate(cases)]
    )
    for (_, sections), parts in zip(
        collect_sorted_rows(docs_df.select("doc_id", split_prose_sections("text"))),
        cases,
    ):
        assert tuple("".join(parts)[start:end] for _, start, end in sections) == parts
    assert (
        count_tokens(
            documents(spark, []), split_prose_sections("text"), encoder
        ).collect()
        == []
    )

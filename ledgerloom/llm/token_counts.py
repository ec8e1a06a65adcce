"""Token counts per field or section, computed by encoding each full document once.

Encoding sections separately produces different tokens from those a model will see, and counts that
do not sum to the document total. Instead, each token's character span is joined to the sections it
overlaps, and a boundary rule assigns a token that overlaps several to exactly one of them.
"""

from collections.abc import Iterator, Mapping
from enum import Enum

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    concat_ws,
    greatest,
    length,
    lit,
    regexp_extract,
    struct,
    substring_index,
    when,
    zip_with,
)

from ledgerloom.llm.batches import text_slices
from ledgerloom.llm.encoding import TextEncoder, broadcast_encoder
from ledgerloom.llm.frames import let
from ledgerloom.llm.words import null_to_empty

_SECTIONS_TYPE = "array<struct<name: string, start: bigint, end: bigint>>"
_COUNTS_SCHEMA = (
    "n_tokens bigint, n_outside bigint, n_crossing bigint, by_section array<bigint>"
)


class SectionBoundaryRule(Enum):
    """Rule for assigning a token that overlaps multiple sections."""

    FIRST = "first"
    LAST = "last"
    MOST_CHARACTERS = "most characters, and the first of equals"


def count_tokens(
    documents: DataFrame,
    sections: Column,
    encoder: TextEncoder,
    rule: SectionBoundaryRule = SectionBoundaryRule.MOST_CHARACTERS,
) -> DataFrame:
    """Return doc_id, n_tokens, n_outside, n_crossing and sections with counts for each input row.

    ``sections`` is an array of (name, start, end) with zero-based, end-exclusive character offsets.
    Each token is counted once: in a section, or in ``n_outside`` if it overlaps none.
    ``n_crossing`` is the number of tokens that overlap multiple sections. Where sections overlap,
    the shared characters belong to the one that starts first. A section that is empty, out of range
    or has a null bound gets a count of 0.

    Null and empty texts have no tokens, and a null array has no sections. Duplicate rows and null
    ids are preserved, other columns are ignored, and empty input returns no rows. No shuffle is
    needed because the interval join is local to each document.
    """
    get_encoder = broadcast_encoder(documents.sparkSession, encoder)

    @arrow_udf(_COUNTS_SCHEMA)
    def count_section_tokens(texts: pa.Array, section_lists: pa.Array) -> pa.Array:
        fields = [
            (name, pa.int64()) for name in ("n_tokens", "n_outside", "n_crossing")
        ]
        counts = list(_iter_token_counts(get_encoder(), texts, section_lists, rule))
        return pa.array(
            counts, pa.struct([*fields, ("by_section", pa.list_(pa.int64()))])
        )

    sections_col = coalesce(sections.cast(_SECTIONS_TYPE), array()).alias("sections")
    token_counts = documents.select("doc_id", "text", sections_col).withColumn(
        "counts", count_section_tokens("text", "sections")
    )
    sections_with_counts = zip_with(
        "sections",
        "counts.by_section",
        lambda section, count: section.withField("n_tokens", count),
    )
    return token_counts.select(
        "doc_id",
        "counts.n_tokens",
        "counts.n_outside",
        "counts.n_crossing",
        sections_with_counts.alias("sections"),
    )


def concat_fields(
    fields: Mapping[str, Column], separator: str = "\n"
) -> tuple[Column, Column]:
    """Concatenate ``fields`` and return the text and its sections, treating nulls as empty."""
    values = [null_to_empty(value) for value in fields.values()]
    sections, start = [], lit(0)
    for name, value in zip(fields, values):
        sections.append(_section_struct(name, start, start + length(value)))
        start = start + length(value) + len(separator)
    return concat_ws(separator, *values), array(*sections)


def split_prose_sections(text: Column | str) -> Column:
    """Split a text into ``lead`` (first sentence or line), ``body`` and ``footer`` (last line)."""
    text = null_to_empty(text)
    lead_length = length(regexp_extract(text, r"^[^.!?\n]*+[.!?]*+\s*+", 0))
    last_line = when(text.contains("\n"), substring_index(text, "\n", -1)).otherwise("")

    def build_sections(lengths: Column) -> Column:
        footer_start = greatest(lengths["lead"], lengths["end"] - lengths["last_line"])
        return array(
            _section_struct("lead", lit(0), lengths["lead"]),
            _section_struct("body", lengths["lead"], footer_start),
            _section_struct("footer", footer_start, lengths["end"]),
        )

    length_cols = [lead_length.alias("lead"), length(last_line).alias("last_line")]
    return let(struct(*length_cols, length(text).alias("end")), build_sections)


def assign_tokens_to_sections(
    starts: np.ndarray,
    ends: np.ndarray,
    sections: list[tuple[int, int]],
    rule: SectionBoundaryRule,
) -> tuple[list[int], int]:
    """Count the tokens per section and those spanning several, given sorted token spans."""
    assignments = np.full(len(starts), len(sections))
    best_overlap = np.zeros(len(starts), np.int64)
    is_crossing = np.zeros(len(starts), bool)
    prev_end = 0
    for index in sorted(range(len(sections)), key=lambda index: sections[index][0]):
        start = max(sections[index][0], prev_end)
        end = sections[index][1]
        if start >= end:
            continue
        prev_end = end
        token_slice = slice(ends.searchsorted(start, "right"), starts.searchsorted(end))
        overlap = np.minimum(ends[token_slice], end) - np.maximum(
            starts[token_slice], start
        )
        is_assigned = assignments[token_slice] < len(sections)
        should_assign = ~is_assigned
        if rule is not SectionBoundaryRule.FIRST:
            should_assign |= (
                rule is SectionBoundaryRule.LAST or overlap > best_overlap[token_slice]
            )
        is_crossing[token_slice] |= is_assigned
        np.copyto(assignments[token_slice], index, where=should_assign)
        np.copyto(best_overlap[token_slice], overlap, where=should_assign)
    counts = np.bincount(assignments, minlength=len(sections) + 1)
    return counts[:-1].tolist(), int(np.count_nonzero(is_crossing))


def _iter_token_counts(
    encoder: TextEncoder,
    texts: pa.Array,
    section_lists: pa.Array,
    rule: SectionBoundaryRule,
) -> Iterator[tuple]:
    for offset, text_slice in text_slices(texts):
        spans = encoder.spans(text_slice)
        for row, sections in enumerate(
            section_lists.slice(offset, len(text_slice)).to_pylist()
        ):
            token_slice = slice(*spans.bounds[row : row + 2].tolist())
            bounds = [_section_bounds(section) for section in sections]
            counts, n_crossing = assign_tokens_to_sections(
                spans.starts[token_slice], spans.ends[token_slice], bounds, rule
            )
            n_tokens = token_slice.stop - token_slice.start
            yield n_tokens, n_tokens - sum(counts), n_crossing, counts


def _section_bounds(section: dict | None) -> tuple[int, int]:
    if section is None or section["start"] is None or section["end"] is None:
        return 0, 0
    return section["start"], section["end"]


def _section_struct(name: str, start: Column, end: Column) -> Column:
    return struct(lit(name).alias("name"), start.alias("start"), end.alias("end"))

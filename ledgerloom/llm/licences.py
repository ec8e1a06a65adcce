"""Detect licence notices using a positional index of their rarest words.

Template words are ranked by inverse document frequency (IDF) over the corpus, and only the rarest
in each template are indexed. A first pass records each document's licence words; only documents
containing the rarest word of a key phrase are rescanned. Each occurrence of an indexed word votes
for the template start position it implies. Votes that agree on a position form a match, provided
that every key phrase of the template appears there verbatim.
"""

import math
from collections.abc import Iterator, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    arrays_overlap,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    flatten,
    posexplode_outer,
    size,
    sort_array,
    struct,
    when,
)

from ledgerloom.llm.frames import (
    nested_literal,
    literal_table,
    document_key,
    split_by_bloom_filter,
    materialise,
    total,
)
from ledgerloom.llm.licence_templates import DEFAULT_TEMPLATES, Template
from ledgerloom.llm.words import tokenize_words, tokenize_string

_POSTING_FIELDS = (
    "word: string, template: int, label: string, n_phrases: int, offset: int, weight: double, "
    "phrase_no: int, phrase_offset: int, phrase: array<string>"
)


def scan_licences(
    documents: DataFrame,
    templates: Sequence[Template] = DEFAULT_TEMPLATES,
    rare_words: int = 12,
    slack_words: int = 4,
    min_score: float = 0.5,
) -> DataFrame:
    """Return doc_id, n_words and ``licences`` (start, label, score) for each input row.

    ``start`` is the zero-based word position of a match's first key phrase; each occurrence is a
    separate match. ``score`` is the IDF-weighted fraction of the template's ``rare_words`` rarest
    words found within ``slack_words`` of their expected position. Matches scoring below
    ``min_score`` are dropped.

    Null and empty texts have no words and no matches. Each row is matched on its own full text,
    including duplicate rows and rows with a null id. Other columns are ignored, and empty input
    produces empty output. The index is broadcast; it has at most ``rare_words`` rows per template
    plus one per key phrase.
    """
    vocabulary = sorted(
        {word for template in templates for word in tokenize_string(template.text)}
    )
    profiles = _tokenise(documents).select(
        "key",
        size("words").cast("long").alias("n_words"),
        array_intersect("words", nested_literal(vocabulary, "array<string>")).alias(
            "licence_words"
        ),
    )
    profiles = materialise(profiles, "licence-words")
    idf = _compute_idf(profiles, vocabulary)
    postings = [
        {"template": template_id, "label": template.label, **posting}
        for template_id, template in enumerate(templates)
        for posting in _template_postings(template, idf, rare_words)
    ]
    index = literal_table(documents.sparkSession, postings, _POSTING_FIELDS)
    anchor_words = sorted(
        {posting["word"] for posting in postings if posting.get("phrase_no") == 0}
    )
    has_anchor = arrays_overlap(
        "licence_words", nested_literal(anchor_words, "array<string>")
    )
    candidates, _ = split_by_bloom_filter(
        documents, document_key(), profiles.filter(has_anchor).select("key")
    )
    scored_positions = _score_match_positions(
        _aggregate_template_hits(_tokenise(candidates), index), slack_words
    )
    matches = (
        scored_positions.filter(col("score") >= min_score)
        .groupBy("key")
        .agg(
            sort_array(collect_list(struct("start", "label", "score"))).alias(
                "licences"
            )
        )
    )
    return profiles.join(materialise(matches, "licences"), "key", "left").select(
        "key.doc_id", "n_words", coalesce("licences", array()).alias("licences")
    )


def _tokenise(documents: DataFrame) -> DataFrame:
    return documents.select(
        document_key().alias("key"), tokenize_words("text").alias("words")
    )


def _compute_idf(profiles: DataFrame, vocabulary: Sequence[str]) -> dict[str, float]:
    """Compute a smoothed, positive IDF for each vocabulary word over all documents."""
    doc_words = profiles.select(explode("licence_words").alias("word"))
    doc_freqs = dict(doc_words.groupBy("word").count().collect())
    n_docs = profiles.count()
    return {
        word: 1 + math.log((n_docs + 1) / (doc_freqs.get(word, 0) + 1))
        for word in vocabulary
    }


def _template_postings(
    template: Template, idf: Mapping[str, float], rare_words: int
) -> Iterator[dict]:
    """Yield weighted postings for a template's rarest words, then one anchor per key phrase.

    An anchor is the phrase's rarest word; its posting does not contribute to the score.
    """
    words = tokenize_string(template.text)
    phrases = [tokenize_string(phrase) for phrase in template.key_phrases] or [words]

    def rank_by_idf(offsets: range) -> list[int]:
        return sorted(offsets, key=lambda offset: -idf[words[offset]])

    def make_posting(offset: int, **fields) -> dict:
        return {
            "word": words[offset],
            "offset": offset,
            "n_phrases": len(phrases),
            **fields,
        }

    rare_offsets = rank_by_idf(range(len(words)))[:rare_words]
    total_idf = sum(idf[words[offset]] for offset in rare_offsets)
    for offset in rare_offsets:
        yield make_posting(offset, weight=idf[words[offset]] / total_idf)
    for phrase_no, phrase in enumerate(phrases):
        starts = [i for i in range(len(words)) if words[i : i + len(phrase)] == phrase]
        if not phrase or not starts:
            raise ValueError(
                f"key phrase {phrase_no} of {template.label} is not in its text"
            )
        anchor_offset = rank_by_idf(range(starts[0], starts[0] + len(phrase)))[0]
        yield make_posting(
            anchor_offset,
            weight=0,
            phrase_no=phrase_no,
            phrase_offset=starts[0],
            phrase=phrase,
        )


def _aggregate_template_hits(tokenised_docs: DataFrame, index: DataFrame) -> DataFrame:
    """Collect matched postings and verified phrases per document, template and ``origin``."""
    origin = col("position") - col("offset")
    start = origin + col("phrase_offset")
    is_phrase_match = when(
        start >= 0, F.slice("words", start + 1, size("phrase")) == col("phrase")
    )
    hits = (
        tokenised_docs.select("*", posexplode_outer("words").alias("position", "word"))
        .join(broadcast(index), "word")
        .select(
            "key",
            "template",
            "label",
            "n_phrases",
            origin.alias("origin"),
            struct("offset", "weight").alias("posting"),
            when(is_phrase_match, col("phrase_no")).alias("verified"),
            start.alias("start"),
        )
    )
    return hits.groupBy("key", "template", "label", "n_phrases", "origin").agg(
        collect_set("posting").alias("postings"),
        collect_set("verified").alias("phrases"),
        F.min(when(col("verified") == 0, col("start"))).alias("start"),
    )


def _score_match_positions(hits: DataFrame, slack_words: int) -> DataFrame:
    """Score each occurrence of a first key phrase that has all the other key phrases nearby."""
    proximity_window = (
        Window.partitionBy("key", "template")
        .orderBy("origin")
        .rangeBetween(-slack_words, slack_words)
    )

    def union_over_window(name: str) -> Column:
        return array_distinct(flatten(collect_list(name).over(proximity_window)))

    score = F.round(total(col("postings"), lambda posting: posting["weight"]), 6)
    return (
        hits.withColumns(
            {name: union_over_window(name) for name in ("postings", "phrases")}
        )
        .filter(col("start").isNotNull() & (size("phrases") == col("n_phrases")))
        .select("key", col("start").cast("long"), "label", score.alias("score"))
    )

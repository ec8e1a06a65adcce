"""Secret detection in text, with a random forest to filter out false positives.

A broad regex extracts candidates. A random forest trained on manually labelled findings then scores
each candidate by its length, character class transitions, dictionary word coverage, file path and
surrounding words.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    avg,
    col,
    concat,
    concat_ws,
    count,
    desc,
    explode,
    expr,
    get,
    greatest,
    inline,
    lit,
    lower,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    reverse,
    split,
    struct,
    substr,
    substring,
    transform,
    when,
)

from ledgerloom.llm.forest import Forest
from ledgerloom.llm.frames import bounded_sample, document_key, materialise
from ledgerloom.llm.words import matches, null_to_empty

# A candidate is a private key block, an assigned value, or a long run of key-like characters.
_ASSIGNMENT_PATTERN = r"""[=:][ \t]{0,3}+["']?+"""
_CANDIDATE_PATTERN = "|".join(
    [
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[^-]*+(?:-----END [A-Z ]{0,40}-----)?",
        _ASSIGNMENT_PATTERN + r"""(?!//)[^\s"']{8,}+""",
        r"(?<![\w+/-])[\w+/-]{16,}+(?:={1,2}+(?![^\s,;]{8}))?",
    ]
)
# Character bigrams whose relative frequency distinguishes random strings from words and numbers.
_TRANSITION_PATTERNS = (
    "[a-z](?=[a-z])",
    "[A-Z](?=[A-Z])",
    "[0-9](?=[0-9])",
    "[a-z](?=[A-Z])",
    "[A-Za-z](?=[0-9])|[0-9](?=[A-Za-z])",
    "[A-Za-z0-9](?=[^A-Za-z0-9])|[^A-Za-z0-9](?=[A-Za-z0-9])",
    r"(.)(?=\1)",
)
_CONTEXT_CHARS = 32
_SHORTEST_WORD, _LONGEST_WORD = 3, 10
_FINDING_COLUMNS = ("path", "before", "candidate", "after")
_MIN_CUE_FINDINGS = 5
_MIN_CUE_PURITY = 0.9
_MAX_CUES = 1000


def find_candidates(documents: DataFrame, path_col: str = "source") -> DataFrame:
    """Extract candidate secrets as rows of doc_id, start, path, before, candidate and after.

    ``start`` is a zero-based character offset. Add an ``is_secret`` column to use these rows as
    training data for ``SecretModel.fit``.
    """
    gaps = col("gaps")

    def build_candidate(match: Column, index: Column) -> Column:
        prefix = regexp_extract(match, f"^{_ASSIGNMENT_PATTERN}", 0)
        preceding_text = concat(
            null_to_empty(get("found", index - 1)), gaps[index], prefix
        )
        return struct(
            index.alias("number"),
            (F.length(gaps[index]) + F.length(match)).alias("advance"),
            substring(preceding_text, -_CONTEXT_CHARS, _CONTEXT_CHARS).alias("before"),
            substr(match, F.length(prefix) + 1).alias("candidate"),
            substring(gaps[index + 1], 1, _CONTEXT_CHARS).alias("after"),
        )

    with_matches = documents.select(
        document_key().alias("key"),
        col(path_col).cast("string").alias("path"),
        "text",
        matches("text", _CANDIDATE_PATTERN).alias("found"),
    )
    candidates = (
        with_matches.withColumn(
            "gaps", when(F.size("found") > 0, split("text", _CANDIDATE_PATTERN))
        )
        .select("key", "path", inline(transform("found", build_candidate)))
        .distinct()
    )
    end_offset = F.sum("advance").over(
        Window.partitionBy("key", "path").orderBy("number")
    )
    return candidates.select(
        "key.doc_id",
        (end_offset - F.length("candidate")).alias("start"),
        *_FINDING_COLUMNS,
    )


def get_most_frequent_words(documents: DataFrame, size: int = 2000) -> list[str]:
    """Return the ``size`` most frequent words across the corpus, for use as a dictionary."""
    pattern = f"(?<![a-z])[a-z]{{{_SHORTEST_WORD},{_LONGEST_WORD}}}+(?![a-z])"
    words = documents.select(explode(matches(lower("text"), pattern)).alias("word"))
    ranked = words.groupBy("word").count().orderBy(desc("count"), "word")
    return [row.word for row in ranked.limit(size).collect()]


@dataclass(frozen=True)
class SecretFeatures:
    """A dictionary, plus path and context cue words that indicate secrets or false positives."""

    dictionary: Sequence[str]
    alarming: Sequence[str]
    calming: Sequence[str]

    @classmethod
    def fit(cls, findings: DataFrame, dictionary: Sequence[str]) -> "SecretFeatures":
        """Select cue words: the most frequent words that almost always occur with one label."""
        context = concat_ws(" ", "path", "before", "after")
        positive_rate = avg(col("is_secret").cast("double"))
        cues = (
            findings.select(
                "is_secret",
                explode(array_distinct(_split_words(context))).alias("word"),
            )
            .groupBy("word")
            .agg(count("*").alias("seen"), positive_rate.alias("share"))
            .filter(col("seen") >= _MIN_CUE_FINDINGS)
            .filter(greatest("share", 1 - col("share")) >= _MIN_CUE_PURITY)
            .orderBy(desc("seen"), "word")
            .limit(_MAX_CUES)
            .collect()
        )
        return cls(
            list(dictionary),
            [cue.word for cue in cues if cue.share > 0.5],
            [cue.word for cue in cues if cue.share < 0.5],
        )

    def add_to(self, findings: DataFrame) -> DataFrame:
        """Add a ``features`` column (array of doubles). Null strings are treated as empty."""
        candidate = null_to_empty("candidate")
        before = null_to_empty("before")
        length = greatest(F.length(candidate), lit(1))
        word_lists = {
            "path_words": _split_words("path"),
            "nearest_word": F.slice(reverse(_split_words("before")), 1, 1),
            "words_before": _split_words("before"),
            "words_after": _split_words("after"),
        }
        lookahead = regexp_extract_all(
            lower(candidate), lit(f"(?s)(?=([a-z]{{0,{_LONGEST_WORD}}})).")
        )
        features = [
            F.length(candidate),
            F.size(array_distinct(split(candidate, ""))),
            *(
                regexp_count(candidate, lit(regex)) / length
                for regex in _TRANSITION_PATTERNS
            ),
            self._covered_characters("letters_ahead") / length,
            before.rlike(f"{_ASSIGNMENT_PATTERN}$"),
            *(
                expr(f"size(filter({name}, word -> word IN {_sql_in_list(cues)}))")
                for name in word_lists
                for cues in (self.alarming, self.calming)
            ),
        ]
        return findings.withColumns({**word_lists, "letters_ahead": lookahead}).select(
            *findings.columns,
            array(*(feature.cast("double") for feature in features)).alias("features"),
        )

    def _covered_characters(self, lookahead_col: str) -> Column:
        """Count the characters covered by dictionary words, given each position's lookahead."""
        word_lengths = expr(
            f"""transform({lookahead_col}, letters -> array_max(filter(
                sequence({_SHORTEST_WORD}, {_LONGEST_WORD}),
                n -> n <= length(letters) AND left(letters, n) IN {_sql_in_list(self.dictionary)})))"""
        )

        def update_coverage(acc: Column, word_length: Column) -> Column:
            remaining = greatest(acc["reach"] - 1, word_length)
            covered = acc["covered"] + (remaining > 0).cast("int")
            return struct(remaining.alias("reach"), covered.alias("covered"))

        initial = struct(lit(0).alias("reach"), lit(0).alias("covered"))
        return aggregate(word_lengths, initial, update_coverage)["covered"]


@dataclass(frozen=True)
class SecretModel:
    """A feature extractor and a random forest for classifying findings."""

    features: SecretFeatures
    forest: Forest

    @classmethod
    def fit(
        cls,
        findings: DataFrame,
        dictionary: Sequence[str],
        max_examples: int = 20_000,
        n_trees: int = 32,
        max_depth: int = 8,
    ) -> "SecretModel":
        """Train on up to ``max_examples`` rows of path, before, candidate, after and is_secret.

        Unlabelled rows are dropped. A model trained on no examples treats every candidate as a
        secret.
        """
        labelled = findings.select(*_FINDING_COLUMNS, col("is_secret").cast("boolean"))
        sample = bounded_sample(labelled.dropna(subset="is_secret"), max_examples)
        sample = materialise(sample, "labelled-findings")
        features = SecretFeatures.fit(sample, dictionary)
        examples = features.add_to(sample).select(
            "features", col("is_secret").alias("positive")
        )
        return cls(features, Forest.fit(examples, n_trees, max_depth))


def scan_secrets(
    documents: DataFrame,
    model: SecretModel,
    path_col: str = "source",
    threshold: float = 0.5,
) -> DataFrame:
    """Return doc_id, path, start, length, preview, score and is_secret for each candidate.

    ``start`` is a zero-based character offset. ``preview`` shows only the first two characters so
    that the report does not leak secrets. Texts are scanned in full; null and empty texts have no
    candidates. Null ids and paths are preserved. Rows are deduplicated on id, path and text. Other
    columns are ignored, and empty input returns no rows.
    """
    scored = model.features.add_to(find_candidates(documents, path_col)).select(
        "doc_id",
        "path",
        "start",
        F.length("candidate").cast("long").alias("length"),
        concat(substring("candidate", 1, 2), lit("...")).alias("preview"),
        model.forest.probability(col("features")).alias("score"),
    )
    return scored.withColumn("is_secret", col("score") >= threshold)


def _split_words(text: Column | str) -> Column:
    """Split text into lowercase words, also splitting at camelCase boundaries."""
    return matches(lower(regexp_replace(text, "(?<=[a-z])(?=[A-Z])", " ")), "[a-z]+")


def _sql_in_list(words: Sequence[str]) -> str:
    """Format a SQL IN list; one string is much faster to build than thousands of literals."""
    valid_words = [word.lower() for word in words if re.fullmatch("[A-Za-z]+", word)]
    return "('" + "', '".join(valid_words) + "')"

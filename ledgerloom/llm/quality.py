"""Document quality scoring with ordinal regression on hashed text features.

The features of a text are its words, their stems and the relative frequencies of its word shapes
(case, length, punctuation, repetition), all hashed into one vector. A single weight vector produces
a score, and ordered thresholds convert the score into a probability distribution over the grades.
"""

from dataclasses import dataclass
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, coalesce, col, exp, lit

from ledgerloom.llm.batches import (
    SplitTexts,
    run_start_mask,
    hash_strings,
    sorted_distinct,
    text_slices,
)
from ledgerloom.llm.frames import bounded_sample
from ledgerloom.llm.ordinal import SparseRows, fit_cumulative_link

_FEATURE_BITS = 20
# Word prefixes act as stems, so learned weights generalise across inflections.
_STEM_LENGTHS = (4, 6)
_MAX_SHAPE_LENGTH = 12
# A shape shared by every word in a text has the same weight as this many words.
_SHAPE_WEIGHT = 20.0
_PUNCTUATION = "".join(chr(code) for code in range(33, 127) if not chr(code).isalnum())


@dataclass(frozen=True)
class QualityModel:
    """Ordinal model: ascending ``grades``, the ``thresholds`` between them and non-zero weights."""

    grades: tuple[float, ...]
    thresholds: tuple[float, ...]
    weights: dict[int, float]

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        ratings: DataFrame,
        max_examples: int = 10_000,
        penalty: float = 1.0,
    ) -> "QualityModel":
        """Train on at most ``max_examples`` rows of ``ratings`` (doc_id, grade).

        Rows are sampled by hash, and features are extracted on the executors so that no text is
        collected. Ratings that contain a null or refer to a missing or blank text are ignored.
        Duplicate ratings count once, while conflicting ratings each count. If several texts share
        an id, the lexicographically greatest is used. A model trained on a single grade always
        predicts it; one trained on no grades predicts null and rejects only blank texts.
        """
        if penalty <= 0:
            raise ValueError("the penalty must be positive")
        labels = (
            ratings.select("doc_id", col("grade").cast("double")).dropna().distinct()
        )
        examples = (
            documents.select("doc_id", "text")
            .filter(col("text").rlike(r"\S"))
            .join(broadcast(bounded_sample(labels, max_examples)), "doc_id")
            .groupBy("doc_id", "grade")
            .agg(F.max("text").alias("text"))
        )
        features, example_grades = _collect_examples(examples)
        grades, ranks = np.unique(example_grades, return_inverse=True)
        if len(grades) < 2:
            return cls(tuple(grades.tolist()), (), {})
        weights, thresholds = fit_cumulative_link(features, ranks, penalty)
        nonzero_indices = np.flatnonzero(weights)
        weights_by_feature = dict(
            zip(nonzero_indices.tolist(), weights[nonzero_indices].tolist())
        )
        return cls(
            tuple(grades.tolist()), tuple(thresholds.tolist()), weights_by_feature
        )

    def score(self, text: Column | str) -> Column:
        """Return the text's score on the threshold scale, or null if it has no words."""
        indices = list(self.weights)
        values = list(self.weights.values())

        @arrow_udf("double")
        def quality_score(texts: pa.Array) -> pa.Array:
            weights = np.zeros(1 << _FEATURE_BITS)
            weights[indices] = values
            scores = np.zeros(len(texts))
            is_blank = np.ones(len(texts), bool)
            for offset, text_slice in text_slices(texts):
                features = hashed_features(text_slice)
                scores[offset : offset + len(text_slice)] = features.times(weights)
                is_blank[offset + features.rows] = False
            return pa.array(scores, mask=is_blank)

        return quality_score(text)

    def tail_probability(self, score: Column, min_grade: float) -> Column:
        """Return the probability of ``min_grade`` or higher, or 0 for a text with no words."""
        n_below = sum(grade < min_grade for grade in self.grades)
        threshold = (-np.inf, *self.thresholds, np.inf)[n_below]
        return coalesce(_sigmoid(score - threshold), lit(0.0))

    def expected_grade(self, score: Column) -> Column:
        """Return the mean predicted grade, or the lowest grade for a text with no words."""
        lowest_grade = lit(self.grades[0] if self.grades else None).cast("double")
        increments = (
            (higher - lower) * self.tail_probability(score, higher)
            for lower, higher in pairwise(self.grades)
        )
        return sum(increments, lowest_grade)


def grade_documents(
    documents: DataFrame,
    model: QualityModel,
    min_grade: float,
    min_probability: float = 0.5,
) -> DataFrame:
    """Return doc_id, expected_grade, tail_probability and keep for each input row.

    ``keep`` is true if the probability of ``min_grade`` or higher is at least ``min_probability``.
    Texts are not truncated. Null and blank texts get the lowest grade and probability 0. Duplicate
    rows and null ids are preserved, other columns are ignored, and empty input returns no rows.
    """
    scored = documents.select("doc_id", model.score("text").alias("score"))
    tail_probability = model.tail_probability(col("score"), min_grade)
    return scored.select(
        "doc_id",
        model.expected_grade(col("score")).alias("expected_grade"),
        tail_probability.alias("tail_probability"),
        (tail_probability >= min_probability).alias("keep"),
    )


def drop_low_grades(
    documents: DataFrame,
    model: QualityModel,
    min_grade: float,
    min_probability: float = 0.5,
) -> DataFrame:
    """Filter to the rows that ``grade_documents`` flags as ``keep``, preserving all columns."""
    tail_probability = model.tail_probability(model.score("text"), min_grade)
    return documents.filter(tail_probability >= min_probability)


def hashed_features(texts: pa.Array) -> SparseRows:
    """Build one row per text of binary word and stem features and weighted shape frequencies."""
    split = SplitTexts.of(texts)
    n_words = np.diff(split.bounds)
    row_keys = np.repeat(np.arange(len(texts)) << _FEATURE_BITS, n_words)
    trimmed = pc.ascii_trim(split.vocabulary, _PUNCTUATION)
    lowercased = pc.utf8_lower(trimmed)
    words = _feature_indices(lowercased)[split.codes]
    stems = (
        _stem_features(lowercased, length)[split.codes] for length in _STEM_LENGTHS
    )
    key_arrays = [
        sorted_distinct(row_keys | indices) for indices in chain([words], stems)
    ]
    term_keys = sorted_distinct(np.concatenate(key_arrays))

    is_repeat = ~run_start_mask(row_keys | words)
    kinds, lengths = _shape_features(split.vocabulary, trimmed)
    shapes = [
        row_keys | kinds[split.codes],
        row_keys | lengths[split.codes],
        row_keys[is_repeat] | _feature_indices(pa.array(["same as before"])),
    ]
    shapes, counts = np.unique(np.concatenate(shapes), return_counts=True)
    freqs = (
        _SHAPE_WEIGHT
        * counts
        / np.maximum(n_words[shapes >> _FEATURE_BITS], _SHAPE_WEIGHT)
    )

    rows, columns = np.divmod(np.concatenate([term_keys, shapes]), 1 << _FEATURE_BITS)
    values = np.concatenate([np.ones(len(term_keys)), freqs])
    return SparseRows(rows, columns, values, (len(texts), 1 << _FEATURE_BITS))


def _stem_features(words: pa.Array, length: int) -> np.ndarray:
    """Return the feature index of each word's prefix; short words map to their own index."""
    stems = pc.utf8_slice_codeunits(words, 0, length).dictionary_encode()
    return _feature_indices(stems.dictionary)[stems.indices.to_numpy()]


def _shape_features(
    words: pa.Array, trimmed: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return two feature indices per word: one for case and punctuation, and one for length."""
    length = pc.utf8_length(trimmed).to_numpy()
    kind = np.minimum(pc.utf8_length(words).to_numpy() - length, 2)
    for predicate in (pc.utf8_is_upper, pc.utf8_is_title, pc.utf8_is_alpha):
        kind = 2 * kind + predicate(trimmed).to_numpy(zero_copy_only=False)

    def hash_categorical(name: str, values: np.ndarray) -> np.ndarray:
        names = [f"{name} {value}" for value in range(values.max(initial=0) + 1)]
        return _feature_indices(pa.array(names))[values]

    return hash_categorical("kind", kind), hash_categorical(
        "length", np.minimum(length, _MAX_SHAPE_LENGTH)
    )


def _feature_indices(names: pa.Array) -> np.ndarray:
    return (hash_strings(names) >> (64 - _FEATURE_BITS)).astype(np.int64)


def _collect_examples(examples: DataFrame) -> tuple[SparseRows, np.ndarray]:
    @arrow_udf("columns array<int>, values array<float>")
    def extract_features(texts: pa.Array) -> pa.Array:
        vectors = []
        for _, text_slice in text_slices(texts):
            matrix = hashed_features(text_slice)
            order = np.argsort(matrix.rows, kind="stable")
            for idx in np.split(
                order, np.searchsorted(matrix.rows[order], range(1, len(text_slice)))
            ):
                vectors.append(
                    (matrix.columns[idx].astype("i4"), matrix.values[idx].astype("f4"))
                )
        fields = [("columns", pa.list_(pa.int32())), ("values", pa.list_(pa.float32()))]
        return pa.array(vectors, pa.struct(fields))

    with_features = examples.withColumn("features", extract_features("text"))
    table = with_features.select("doc_id", "grade", "features.*").toArrow()
    table = table.sort_by([("doc_id", "ascending"), ("grade", "ascending")])
    pa.default_memory_pool().release_unused()
    lengths = pc.list_value_length(table["columns"]).to_numpy()
    rows = np.repeat(np.arange(len(table), dtype=np.int32), lengths)
    columns, values = (
        pc.list_flatten(table[name]).to_numpy() for name in ("columns", "values")
    )
    features = SparseRows(rows, columns, values, (len(table), 1 << _FEATURE_BITS))
    return features, table["grade"].to_numpy()


def _sigmoid(value: Column) -> Column:
    return 1 / (1 + exp(-value))

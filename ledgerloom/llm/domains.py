"""A naive Bayes classifier that gives each text a soft membership in a few domains."""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_max,
    array_repeat,
    col,
    count_if,
    exp,
    explode,
    lit,
    lower,
    pmod,
    posexplode,
    regexp_extract_all,
    size,
    struct,
    transform,
    when,
    zip_with,
)

from ledgerloom.llm.frames import nested_literal, let, total
from ledgerloom.llm.words import matches

_LOG_ZERO = -1e9
# Matches a whitespace-delimited word; the capture group excludes surrounding punctuation.
_BARE_WORD = r"(?=\S)\p{Punct}*+([^\s\p{Punct}]*+)\S*+"


@dataclass(frozen=True)
class DomainClassifier:
    """Naive Bayes model with a log prior per domain and log likelihoods per hashed word bucket.

    Naive Bayes is overconfident on long texts, so a text is scored in passages of ``passage_words``
    and their posteriors are averaged, weighted by length. A mixed-domain text then belongs to each
    domain roughly in proportion to its word count. Each word counts once per passage, so
    repetition does not inflate the score.
    """

    domains: tuple[str, ...]
    log_priors: list[float]
    log_likelihoods: list[list[float]]
    passage_words: int

    @classmethod
    def fit(
        cls,
        examples: DataFrame,
        label_col: str,
        domains: Sequence[str],
        n_buckets: int = 8192,
        passage_words: int = 64,
    ) -> "DomainClassifier":
        """Fit the model on hashed word counts of the ``text`` column, labelled by ``label_col``.

        Rows without words, and rows whose label is null or not in ``domains``, are ignored.
        A domain without examples is never predicted; if none has any, all are equally likely.
        At most ``n_buckets`` rows of counts per domain are collected to the driver.
        """
        bucket_counts = (
            examples.select(col(label_col).alias("domain"), "text")
            .filter(col("domain").isin(*domains))
            .select(
                "domain",
                explode(_split_passages("text", passage_words)).alias("passage"),
            )
            .select(
                "domain",
                posexplode(array_distinct(_hash_word_buckets("passage", n_buckets))),
            )
            .groupBy("domain", col("col").alias("bucket"))
            .agg(
                F.count("*").alias("words"), count_if(col("pos") == 0).alias("passages")
            )
        )
        passage_counts = dict.fromkeys(domains, 0)
        word_counts = {domain: [1] * n_buckets for domain in domains}
        for row in bucket_counts.collect():
            passage_counts[row.domain] += row.passages
            word_counts[row.domain][row.bucket] += row.words
        log_likelihoods = [
            _log_probabilities(word_counts[domain]) for domain in domains
        ]
        return cls(
            tuple(domains),
            _log_probabilities(list(passage_counts.values())),
            log_likelihoods,
            passage_words,
        )

    def membership(self, text: Column | str, *extra_fields: Column) -> Column:
        """Return a struct of ``n_tokens``, ``posteriors`` and any ``extra_fields``.

        ``n_tokens`` counts whitespace-delimited words. The posteriors are in the order of
        ``domains``. A null or blank text falls back to the priors.
        """
        log_priors = nested_literal(self.log_priors, "array<double>")
        log_likelihoods = nested_literal(self.log_likelihoods, "array<array<double>>")

        def score_domains(buckets: Column) -> Column:
            return zip_with(
                log_priors,
                log_likelihoods,
                lambda log_prior, weights: log_prior
                + total(buckets, lambda bucket: weights[bucket]),
            )

        def add_passage(token_counts: Column, buckets: Column) -> Column:
            posteriors = let(let(array_distinct(buckets), score_domains), _softmax)
            return zip_with(
                token_counts, posteriors, lambda acc, p: acc + p * size(buckets)
            )

        def build_result(token_counts: Column) -> Column:
            proportions = transform(
                token_counts, lambda count: count / total(token_counts)
            )
            return struct(
                F.round(total(token_counts)).cast("long").alias("n_tokens"),
                when(total(token_counts) > 0, proportions)
                .otherwise(_softmax(log_priors))
                .alias("posteriors"),
                *extra_fields,
            )

        n_buckets = len(self.log_likelihoods[0])
        return aggregate(
            _split_passages(text, self.passage_words),
            array_repeat(lit(0.0), len(self.domains)),
            lambda acc, passage: let(
                _hash_word_buckets(passage, n_buckets), partial(add_passage, acc)
            ),
            build_result,
        )


def _split_passages(text: Column | str, max_words: int) -> Column:
    return matches(text, rf"(?:\S++\s*+){{1,{max_words}}}+")


def _hash_word_buckets(text: Column | str, n_buckets: int) -> Column:
    words = regexp_extract_all(lower(text), lit(_BARE_WORD), 1)
    return transform(words, lambda word: pmod(F.hash(word), n_buckets))


def _log_probabilities(counts: Sequence[int]) -> list[float]:
    total_count = sum(counts)
    return [
        round(math.log(count / total_count), 4) if count else _LOG_ZERO
        for count in counts
    ]


def _softmax(scores: Column) -> Column:
    exp_scores = transform(scores, lambda score: exp(score - array_max(scores)))
    return let(
        exp_scores, lambda values: transform(values, lambda x: x / total(values))
    )

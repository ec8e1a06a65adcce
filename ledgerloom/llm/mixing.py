"""Resample a corpus to target domain weights using soft domain assignments.

A document with n tokens, posterior p for a domain and sampling rate r contributes an expected
``r * n * p`` tokens to that domain. The rates are fitted so that these totals match the targets, by
least squares subject to ``0 <= r <= max_rate``. Each step of accelerated projected gradient descent
is a single aggregation over all documents that returns one value per domain.
"""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    col,
    explode,
    floor,
    greatest,
    least,
    lit,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from ledgerloom.llm.domains import DomainClassifier
from ledgerloom.llm.frames import (
    nested_literal,
    indexes,
    materialise,
    total,
    unique_column_name,
)

log = logging.getLogger(__name__)

_STEPS_PER_SNAPSHOT = 16


@dataclass(frozen=True)
class MixTarget:
    """Target token share per domain, for a mix of ``size`` times the corpus's token count.

    No document is sampled more than ``max_rate`` times. Fitting stops when every domain is within
    ``tolerance`` of its share or, if the target is infeasible, when the loss stops improving.
    """

    weights: Mapping[str, float]
    size: float = 1.0
    max_rate: float = 4.0
    tolerance: float = 1e-4

    def __post_init__(self):
        if min(self.weights.values(), default=0) < 0 or sum(self.weights.values()) <= 0:
            raise ValueError("weights must not be negative, and one must be positive")
        if min(self.size, self.max_rate, self.tolerance) <= 0:
            raise ValueError("size, max_rate and tolerance must be positive")

    def shares(self, domains: Sequence[str]) -> np.ndarray:
        """Return the weights of ``domains``, normalised to sum to 1; missing weights are 0."""
        if unknown := self.weights.keys() - set(domains):
            raise ValueError(
                f"the classifier does not know the domains {sorted(unknown)}"
            )
        weights = np.array([self.weights.get(domain, 0.0) for domain in domains])
        return weights / weights.sum()


def compute_sampling_rates(
    documents: DataFrame, classifier: DomainClassifier, target: MixTarget, seed: int = 0
) -> DataFrame:
    """Return doc_id, n_tokens, per-domain posteriors, rate and copies for each input row.

    ``copies`` is the rate stochastically rounded using a hash of id, text and ``seed``, so it is
    unbiased and reproducible. Null and blank texts have no tokens and rate 0. Duplicate rows are
    each counted and get the same result, and null ids are treated like any other id. A domain with
    no documents stays empty. Other columns are ignored, and empty input produces empty output.
    """
    profiled_df = materialise(
        documents.select("doc_id", _domain_profile(classifier, seed).alias("profile")),
        "domains",
    )
    profile = col("profile")
    rate = fit_rates(profiled_df, profile, target.shares(classifier.domains), target)
    posteriors = [
        profile["posteriors"][i].alias(domain)
        for i, domain in enumerate(classifier.domains)
    ]
    return profiled_df.withColumn("rate", rate).select(
        "doc_id",
        "profile.n_tokens",
        struct(*posteriors).alias("posteriors"),
        "rate",
        _copy_count(col("rate"), profile).alias("copies"),
    )


def mix_documents(
    documents: DataFrame, classifier: DomainClassifier, target: MixTarget, seed: int = 0
) -> DataFrame:
    """Emit each row ``copies`` times (see ``compute_sampling_rates``), with columns unchanged."""
    profile_col = unique_column_name(documents, "profile")
    copy_col = unique_column_name(documents, "copy")
    profiled_df = materialise(
        documents.withColumn(profile_col, _domain_profile(classifier, seed)), "domains"
    )
    rate = fit_rates(
        profiled_df, col(profile_col), target.shares(classifier.domains), target
    )
    copies = array_repeat(lit(0), _copy_count(rate, col(profile_col)))
    return profiled_df.withColumn(copy_col, explode(copies)).drop(profile_col, copy_col)


def fit_rates(
    df: DataFrame, membership: Column, shares: np.ndarray, target: MixTarget
) -> Column:
    """Fit each row's sampling rate, given a struct of its n_tokens and posteriors.

    A row's gradient updates depend only on its posteriors and each step's residuals. The result is
    therefore an expression that replays the steps, which avoids joining the rates back.
    """
    uniform_rate = lit(float(min(target.size, target.max_rate)))
    initial_state = struct(uniform_rate.alias("rate"), uniform_rate.alias("previous"))
    snapshot = df.select(
        membership["n_tokens"].alias("n_tokens"),
        membership["posteriors"].alias("posteriors"),
        initial_state.alias("state"),
    )
    corpus_totals = _expected_tokens(snapshot, lit(1.0), len(shares))
    target_totals = shares * target.size * corpus_totals.sum()
    # Scaling residuals by 1 / corpus_totals bounds the curvature by 1, allowing a step size of 1.
    scale = np.divide(
        1, corpus_totals, out=np.zeros(len(shares)), where=corpus_totals > 0
    )

    steps, steps_since_restart = [], 0
    totals = prev_totals = corpus_totals * min(target.size, target.max_rate)
    while np.any(
        np.abs(target_totals - totals)[corpus_totals > 0]
        > target.tolerance * target_totals.sum()
    ):
        momentum = steps_since_restart / (steps_since_restart + 3)
        scaled_residuals = scale * (
            target_totals - totals - momentum * (totals - prev_totals)
        )
        steps.append({"momentum": momentum, "pull": scaled_residuals.tolist()})
        pending_steps = steps[-((len(steps) - 1) % _STEPS_PER_SNAPSHOT + 1) :]
        updated_df = snapshot.withColumn(
            "state",
            _replay_descent_steps(
                col("state"), col("posteriors"), pending_steps, target.max_rate
            ),
        )
        if len(pending_steps) == _STEPS_PER_SNAPSHOT:
            snapshot = updated_df = materialise(updated_df, "rates")
        prev_totals, totals = totals, _expected_tokens(
            updated_df, col("state.rate"), len(shares)
        )
        prev_loss, loss = (
            scale @ (target_totals - actual) ** 2 for actual in (prev_totals, totals)
        )
        stalled = prev_loss - loss <= target.tolerance * prev_loss
        if stalled and not steps_since_restart:
            log.warning(
                "wanted %s tokens per domain; the nearest mix has %s",
                target_totals,
                totals,
            )
            break
        steps_since_restart = 0 if stalled else steps_since_restart + 1

    rate = _replay_descent_steps(
        initial_state, membership["posteriors"], steps, target.max_rate
    )["rate"]
    return when(membership["n_tokens"] > 0, rate).otherwise(0.0)


def _replay_descent_steps(
    state: Column, posteriors: Column, steps: Sequence[dict], max_rate: float
) -> Column:
    def apply_step(acc: Column, step: Column) -> Column:
        lookahead = acc["rate"] + step["momentum"] * (acc["rate"] - acc["previous"])
        update = total(
            indexes(F.size(posteriors)), lambda i: posteriors[i] * step["pull"][i]
        )
        projected = least(greatest(lookahead + update, lit(0.0)), lit(float(max_rate)))
        return struct(projected.alias("rate"), acc["rate"].alias("previous"))

    steps_array = nested_literal(
        steps, "array<struct<momentum: double, pull: array<double>>>"
    )
    return aggregate(steps_array, state, apply_step)


def _expected_tokens(df: DataFrame, rate: Column, n_domains: int) -> np.ndarray:
    weighted_df = df.select((rate * col("n_tokens")).alias("tokens"), "posteriors")
    sums = [F.sum(col("tokens") * col("posteriors")[i]) for i in range(n_domains)]
    return np.array([value or 0.0 for value in weighted_df.agg(*sums).first()])


def _domain_profile(classifier: DomainClassifier, seed: int) -> Column:
    uniform_draw = (
        shiftrightunsigned(xxhash64(lit(seed), "doc_id", "text"), 32) / 2.0**32
    )
    return classifier.membership("text", uniform_draw.alias("draw"))


def _copy_count(rate: Column, profile: Column) -> Column:
    return floor(rate + profile["draw"]).cast("int")

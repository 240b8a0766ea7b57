"""Detect and redact PII using weak supervision (Ratner et al., "Data programming", 2016).

Regex, gazetteer and context labelers vote on every candidate span in the corpus. Expectation-
maximisation over the vote pattern counts estimates each labeler's reliability for each span kind.
The resulting soft labels train a logistic span classifier, so no manual labelling is needed. The
classifier is initialised from the weighted vote, so votes unseen in training still affect scores.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zoneflow.llm.pii_candidates import KINDS, Span, find_candidate_spans, replace_spans
from zoneflow.llm.pii_labelers import LABELERS, N_FEATURES, Mention, vote_feature_index
from zoneflow.llm.texts import temp_column_name, valid_utf8_text, with_computed_columns
from zoneflow.llm.training import minimize, sample_rows, sigmoid
from zoneflow.workspace import materialize

# Prior probability that a candidate is PII, which applies when all labelers abstain.
PRIOR = 0.25
# Smoothing prior for each labeler: its assumed accuracy and the number of pseudo-votes behind it.
_PRIOR_RELIABILITY, _PRIOR_VOTES = 0.85, 20

_WEIGHT_DECAY = 0.3
_SPANS_SCHEMA = "spans array<struct<kind string, start int, end int, is_base boolean, score double>>"


@dataclass(frozen=True)
class PiiDetector:
    """A fitted PII model: estimated labeler reliabilities per kind, and classifier weights."""

    reliabilities: dict[str, dict[str, float]]
    weights: np.ndarray

    @classmethod
    def fit(cls, docs: DataFrame, max_examples: int = 50_000) -> "PiiDetector":
        """Fit the detector on the unlabelled ``text`` column.

        Mentions are deduplicated on votes and features so that repeated text does not dominate.
        All distinct mentions are used to estimate reliabilities, and at most ``max_examples`` to
        train the classifier. If there are no candidates, all labelers get the same reliability.
        """
        schema = "mentions array<struct<kind string, votes array<tinyint>, features array<int>>>"
        mentions = with_computed_columns(
            docs.select("text"), _describe, valid_utf8_text(), schema
        )
        mentions = materialize(mentions.select(F.inline("mentions")).distinct())
        # Safe to collect: at most 3 ** len(LABELERS) rows per kind.
        patterns = mentions.groupBy("kind", "votes").count().toArrow()
        sample = sample_rows(
            mentions, F.struct("votes", "features"), max_examples
        ).toArrow()
        reliabilities = {}
        initial_weights = np.zeros(N_FEATURES)
        soft_labels = np.zeros(len(sample))
        for kind in KINDS:
            kind_patterns = patterns.filter(pc.field("kind") == kind)
            kind_mask = pc.equal(sample["kind"], kind)
            estimates = estimate_reliabilities(
                _vote_matrix(kind_patterns), kind_patterns["count"].to_numpy()
            )
            soft_labels[kind_mask.to_numpy()] = compute_posteriors(
                _vote_matrix(sample.filter(kind_mask)), estimates
            )
            for i, log_odds in enumerate(_log_odds(estimates)):
                initial_weights[
                    [vote_feature_index(kind, i, vote) for vote in (1, -1)]
                ] = (log_odds, -log_odds)
            reliabilities[kind] = {
                f.__name__: float(estimate) for f, estimate in zip(LABELERS, estimates)
            }
        return cls(
            reliabilities,
            _fit_classifier(sample["features"], soft_labels, initial_weights),
        )

    def find(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Add a ``spans`` column: all base spans, plus loose spans with ``score >= threshold``.

        Offsets are zero-based, end-exclusive and in code points. Spans are sorted by start, then
        by kind, and may overlap. All rows are kept; null or empty texts have no spans, and long
        texts are not truncated. An existing ``spans`` column is overwritten.
        """
        batch_fn = partial(_find, weights=self.weights, threshold=threshold)
        return with_computed_columns(docs, batch_fn, valid_utf8_text(), _SPANS_SCHEMA)

    def redact(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Replace each span that :meth:`find` detects in ``text`` with a tag such as ``[EMAIL]``.

        Texts without spans (including nulls) and all other columns are left unchanged.
        """
        batch_fn = partial(_redact, weights=self.weights, threshold=threshold)
        redacted_col = temp_column_name()
        redacted = with_computed_columns(
            docs, batch_fn, valid_utf8_text(), f"{redacted_col} string"
        )
        return redacted.withColumn("text", F.coalesce(redacted_col, "text")).drop(
            redacted_col
        )


def estimate_reliabilities(
    votes: np.ndarray, counts: np.ndarray, steps: int = 200
) -> np.ndarray:
    """Estimate each labeler's accuracy when it does not abstain, using EM on vote pattern counts.

    Assumes that labelers make independent errors and are no worse than chance.
    """
    reliabilities = np.full(votes.shape[1], _PRIOR_RELIABILITY)
    n_votes = counts @ (votes != 0) + _PRIOR_VOTES
    for _ in range(steps):
        posteriors = compute_posteriors(votes, reliabilities)[:, None]
        n_correct = counts @ (posteriors * (votes > 0) + (1 - posteriors) * (votes < 0))
        reliabilities = np.clip(
            (n_correct + _PRIOR_RELIABILITY * _PRIOR_VOTES) / n_votes, 0.5, 0.99
        )
    return reliabilities.round(9)


def compute_posteriors(votes: np.ndarray, reliabilities: np.ndarray) -> np.ndarray:
    """Return the posterior probability of PII for each row of votes."""
    return sigmoid(_log_odds(PRIOR) + votes @ _log_odds(reliabilities))


def _log_odds(probability):
    return np.log(probability / (1 - probability))


def _describe(texts: pa.Array) -> list:
    mentions = (
        [Mention.of(text, span) for span in find_candidate_spans(text)]
        for text in texts.to_pylist()
    )
    return [
        [
            [(m.span.kind, m.votes, m.features()) for m in doc_mentions]
            for doc_mentions in mentions
        ]
    ]


def _select_spans(
    text: str, weights: np.ndarray, threshold: float
) -> dict[Span, float]:
    accepted = {}
    for span in find_candidate_spans(text):
        score = sigmoid(
            _log_odds(PRIOR) + weights[Mention.of(text, span).features()].sum()
        )
        if span.is_base or score >= threshold:
            accepted[span] = float(score)
    return accepted


def _find(texts: pa.Array, weights: np.ndarray, threshold: float) -> list:
    spans_per_text = (
        _select_spans(text, weights, threshold) for text in texts.to_pylist()
    )
    return [
        [[(*span, score) for span, score in spans.items()] for spans in spans_per_text]
    ]


def _redact(texts: pa.Array, weights: np.ndarray, threshold: float) -> list:
    """Redact a batch, returning null for unchanged texts to avoid sending them back to the JVM."""

    def redact_text(text: str) -> str | None:
        spans = list(_select_spans(text, weights, threshold))
        return (
            replace_spans(text, spans, lambda kind, _: f"[{kind.upper()}]")
            if spans
            else None
        )

    return [list(map(redact_text, texts.to_pylist()))]


def _vote_matrix(table: pa.Table) -> np.ndarray:
    return pc.list_flatten(table["votes"]).to_numpy().reshape(-1, len(LABELERS))


def _fit_classifier(
    features: pa.ChunkedArray, soft_labels: np.ndarray, initial_weights: np.ndarray
) -> np.ndarray:
    """Fit a logistic regression on sparse features, L2-regularised towards ``initial_weights``."""
    row_indices = pc.list_parent_indices(features.combine_chunks()).to_numpy()
    active_features, col_indices = np.unique(
        pc.list_flatten(features).to_numpy(), return_inverse=True
    )

    def gradient(weights: np.ndarray) -> np.ndarray:
        logits = np.bincount(row_indices, weights[col_indices], len(soft_labels))
        errors = sigmoid(_log_odds(PRIOR) + logits) - soft_labels
        l2_gradient = _WEIGHT_DECAY * (weights - initial_weights[active_features])
        return (
            np.bincount(col_indices, errors[row_indices], len(active_features))
            + l2_gradient
        )

    weights = initial_weights.copy()
    weights[active_features] = minimize(
        gradient, initial_weights[active_features], steps=200, rate=0.1
    )
    return weights

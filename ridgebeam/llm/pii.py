"""Weakly supervised PII detection and redaction in plain Spark SQL.

Patterns extract candidate spans, and three labelers (regex, gazetteer and context) each vote
positive, vote negative or abstain. A single aggregation over the corpus counts the combinations of
votes and shape features, of which there are at most a few thousand. From those counts,
expectation-maximisation estimates each labeler's accuracy per PII kind, and its posteriors train
a logistic span classifier. The classifier then runs as a SQL expression, without a shuffle.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from itertools import batched, product

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, inline_outer, struct

from ridgebeam.functions import sql
from ridgebeam.llm.expressions import let, bind_text, prefix_scan
from ridgebeam.llm.optimize import minimize, sigmoid
from ridgebeam.llm.pii_kinds import KINDS, LABELERS, PiiKind
from ridgebeam.llm.tables import column, expand_struct

# Classifier features used in addition to the labeler votes.
_SHAPE_FEATURES = (
    "length(c.value) > 12",
    "c.value RLIKE '[ ().-]'",
    "c.before RLIKE '[:=] ?.?$'",
)
# Prior vote probabilities (negative, abstain, positive), with rows for non-PII and PII spans.
# These and the prior positive rate carry the weight of _PRIOR_PSEUDOCOUNT candidates.
_PRIOR_VOTE_PROBS = np.array([[0.32, 0.58, 0.10], [0.02, 0.43, 0.55]])
_PRIOR_POSITIVE_RATE = 0.2
_PRIOR_PSEUDOCOUNT = 50
_EM_STEPS = 200
_L2_PENALTY = 0.1


@dataclass(frozen=True)
class KindModel:
    """Fitted label model and classifier for one PII kind.

    ``votes[labeler, label, vote + 1]`` is the probability of a vote given a non-PII (0) or PII (1)
    span. ``weights`` holds a classifier weight per labeler and vote, then one per shape feature.
    """

    share: float
    votes: np.ndarray
    weights: np.ndarray

    @property
    def reliabilities(self) -> dict[str, float]:
        """Each labeler's accuracy when it doesn't abstain."""
        joint = self.votes * np.array([1 - self.share, self.share])[:, None]
        correct = joint[:, 0, 0] + joint[:, 1, 2]
        incorrect = joint[:, 0, 2] + joint[:, 1, 0]
        return dict(zip(LABELERS, (correct / (correct + incorrect)).tolist()))


def fit(docs: DataFrame, text_column: str = "text") -> dict[str, KindModel]:
    """Fit a model per PII kind on all candidates. Kinds with no candidates fall back to the priors."""
    candidates_expr = _candidates(
        lambda kind: f"'features', array({', '.join(_feature_exprs(kind))})"
    )
    candidates = docs.select(inline_outer(bind_text(text_column, candidates_expr)))
    feature_counts = candidates.groupBy("kind", "features", "certain").count().collect()
    models = {}
    for kind in KINDS:
        kind_rows = sorted(
            [*features, *rest]
            for name, features, *rest in feature_counts
            if name == kind.name
        )
        table = np.array(kind_rows, np.int64).reshape(
            -1, len(LABELERS) + len(_SHAPE_FEATURES) + 2
        )
        models[kind.name] = fit_kind(table[:, :-2], table[:, -2] == 1, table[:, -1])
    return models


def fit_kind(
    features: np.ndarray, is_certain: np.ndarray, counts: np.ndarray
) -> KindModel:
    """Fit the label model, then the classifier, on count-weighted rows of votes then shape features."""
    one_hot_votes = np.eye(3)[features[:, : len(LABELERS)] + 1]
    positive_rate = _PRIOR_POSITIVE_RATE
    vote_probs = np.tile(_PRIOR_VOTE_PROBS, (len(LABELERS), 1, 1))
    for _ in range(_EM_STEPS):
        posterior = np.where(
            is_certain,
            1.0,
            _compute_posterior(one_hot_votes, positive_rate, vote_probs),
        )
        soft_counts = counts[:, None] * np.column_stack((1 - posterior, posterior))
        vote_probs = (
            np.einsum("ct,clv->ltv", soft_counts, one_hot_votes)
            + _PRIOR_PSEUDOCOUNT * _PRIOR_VOTE_PROBS
        )
        vote_probs /= vote_probs.sum(axis=2, keepdims=True)
        # Spans marked certain inform the vote probabilities, but not the positive rate of the rest.
        expected_positives = (
            soft_counts[~is_certain, 1].sum()
            + _PRIOR_PSEUDOCOUNT * _PRIOR_POSITIVE_RATE
        )
        positive_rate = expected_positives / (
            counts[~is_certain].sum() + _PRIOR_PSEUDOCOUNT
        )

    # Add a small pseudocount for every feature combination so unseen ones get sensible scores.
    feature_grid = np.array(
        list(product(*[(-1, 0, 1)] * len(LABELERS), *[(0, 1)] * len(_SHAPE_FEATURES)))
    )
    features = np.concatenate((features[~is_certain], feature_grid))
    counts = np.concatenate((counts[~is_certain], np.full(len(feature_grid), 0.25)))
    one_hot_votes = np.eye(3)[features[:, : len(LABELERS)] + 1]
    inputs = np.hstack(
        (one_hot_votes.reshape(len(one_hot_votes), -1), features[:, len(LABELERS) :])
    )
    # Require at least one positive vote, regardless of the prior.
    targets = _compute_posterior(
        one_hot_votes, positive_rate, vote_probs
    ) * one_hot_votes[:, :, 2].any(axis=1)

    def objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
        logits = inputs @ weights
        loss = counts @ (np.logaddexp(0, logits) - targets * logits)
        gradient = (counts * (sigmoid(logits) - targets)) @ inputs
        return (
            loss + _L2_PENALTY * weights @ weights / 2,
            gradient + _L2_PENALTY * weights,
        )

    return KindModel(
        float(positive_rate),
        vote_probs,
        minimize(objective, np.zeros(inputs.shape[1]), 300),
    )


def find_spans(
    docs: DataFrame,
    models: dict[str, KindModel],
    text_column: str = "text",
    threshold: float = 0.5,
) -> DataFrame:
    """Add a ``spans`` column of PII spans marked certain or with probability at least ``threshold``.

    Each span has ``kind``, ``start``, ``end``, ``certain`` and ``probability``. Spans are sorted by
    kind in ``KINDS`` order, then by start. Offsets are zero-based, end-exclusive and in code points.
    Only spans of different kinds can overlap. Each row is scored independently on its full text, so
    duplicate rows get identical results. Null or empty text has no spans. An existing ``spans``
    column is overwritten.
    """
    candidates_expr = _candidates(
        lambda kind: f"'probability', {_probability_expr(kind, models[kind.name])}"
    )
    spans_expr = f"filter({candidates_expr}, span -> span.probability >= {sql.double(threshold)})"
    return expand_struct(
        docs, bind_text(text_column, f"named_struct('spans', {spans_expr})")
    )


def redact(
    docs: DataFrame,
    models: dict[str, KindModel],
    text_column: str = "text",
    threshold: float = 0.5,
) -> DataFrame:
    """Replace the spans detected by :func:`find_spans` with placeholders such as ``[EMAIL]``.

    Overlapping spans are merged and use the placeholder of the earliest span. Texts without spans
    (including nulls) and all other columns are unchanged.
    """
    gap = _substring_expr("done", "span.start")
    segment = f"if(span.start < done, '', concat({gap}, '[', upper(span.kind), ']'))"
    segment = let("done", "coalesce(get(reached, i - 1), 0)", segment)
    suffix = _substring_expr("element_at(reached, -1)", "length(text)")
    masked = (
        f"concat(array_join(transform(ordered, (span, i) -> {segment}), ''), {suffix})"
    )
    masked = let("reached", prefix_scan("ordered.end", "greatest({}, {})"), masked)
    masked = let("blocks", "regexp_extract_all(text, '(?s).{1,1024}', 0)", masked)
    sort_key = "named_struct('start', span.start, 'place', i, 'end', span.end, 'kind', span.kind)"
    masked = let(
        "ordered", f"sort_array(transform(spans, (span, i) -> {sort_key}))", masked
    )

    wrapped = docs.select(column(text_column).cast("string"), struct("*")).toDF(
        "text", "row"
    )
    redacted_col = expr(f"if(size(spans) = 0, text, {masked})").alias(text_column)
    output_cols = (
        redacted_col if name == text_column else col("row")[name].alias(name)
        for name in docs.columns
    )
    return find_spans(wrapped, models, "text", threshold).select(*output_cols)


def _compute_posterior(
    one_hot_votes: np.ndarray, positive_rate: float, vote_probs: np.ndarray
) -> np.ndarray:
    log_likelihood_ratio = np.einsum(
        "clv,lv->c", one_hot_votes, np.log(vote_probs[:, 1] / vote_probs[:, 0])
    )
    return sigmoid(np.log(positive_rate / (1 - positive_rate)) + log_likelihood_ratio)


def _feature_exprs(kind: PiiKind) -> list[str]:
    return [getattr(kind, name) for name in LABELERS] + [
        f"int({shape})" for shape in _SHAPE_FEATURES
    ]


def _probability_expr(kind: PiiKind, model: KindModel) -> str:
    features = _feature_exprs(kind)
    weights = list(map(sql.double, model.weights))
    votes = features[: len(LABELERS)]
    shapes = features[len(LABELERS) :]
    terms = [
        f"array({', '.join(vote_weights)})[{v} + 1]"
        for v, vote_weights in zip(votes, batched(weights, 3))
    ]
    terms += [
        f"{weight} * {shape}"
        for weight, shape in zip(weights[3 * len(votes) :], shapes)
    ]
    return f"if({kind.certain}, 1D, 1D / (1D + exp(-({' + '.join(terms)}))))"


def _candidates(extra_field: Callable[[PiiKind], str]) -> str:
    """Build SQL for all candidate spans in ``text``, deriving offsets from the gaps between matches."""
    kind_exprs = []
    for kind in KINDS:
        pattern = sql.text(kind.pattern)
        offset_deltas = (
            "transform(matches, (value, n) -> length(gaps[n]) + length(value))"
        )
        candidate_struct = (
            "named_struct('end', stop, 'value', matches[n], 'before', lower(right(gaps[n], 40)), "
            "'digits', regexp_replace(matches[n], '[^0-9]+', ''))"
        )
        candidates = f"transform({prefix_scan(offset_deltas, '{} + {}')}, (stop, n) -> {candidate_struct})"
        candidates = let("gaps", f"split(text, {pattern})", candidates)
        matches = f"if({kind.only_if}, regexp_extract_all(text, {pattern}, 0), array())"
        candidates = let(
            "matches", matches, f"if(size(matches) = 0, array(), {candidates})"
        )
        kind_exprs.append(
            f"transform({candidates}, c -> named_struct('kind', '{kind.name}', "
            f"'start', c.end - length(c.value), 'end', c.end, 'certain', {kind.certain}, "
            f"{extra_field(kind)}))"
        )
    return let("has_digit", "text RLIKE '[0-9]'", f"concat({', '.join(kind_exprs)})")


def _substring_expr(start: str, end: str) -> str:
    """Build SQL that slices the text via ``blocks``, since ``substring`` scans from the start."""
    block_indices = f"sequence(shiftright({start}, 10), shiftright({end}, 10))"
    joined_blocks = (
        f"array_join(transform({block_indices}, number -> get(blocks, number)), '')"
    )
    return f"substring({joined_blocks}, {start} % 1024 + 1, {end} - {start})"

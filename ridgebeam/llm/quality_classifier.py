"""Document quality scoring using ordinal regression with a cumulative logit link.

A single weight vector over hashed text features scores each document, and ordered thresholds
convert the score to ``P(grade >= g) = sigmoid(score - threshold[g])`` for every grade. Documents
are ranked by expected grade and filtered by tail probability.

Features are binary indicators for words and binned shape statistics. They aren't normalized by
length, so one abusive word has the same weight in a long text as in a short one.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count_if,
    explode,
    greatest,
    lit,
    log,
    xxhash64,
)

from ridgebeam.llm import text
from ridgebeam.llm.optimize import minimize, sigmoid
from ridgebeam.llm.packets import Batches
from ridgebeam.llm.tables import (
    column,
    hash_sample_filter,
    select_id_and_text,
    configure_python_tasks,
    materialize,
    expand_struct,
)
from ridgebeam.runtime import broadcast_if_small, repartition_if_small

MAX_EXAMPLES = 20_000

_CELLS = 1 << 22
_L2_PENALTY = 0.05
_PAIRS_PER_BATCH = 1 << 16
# Minimum G-test statistic between a feature and the grades for the feature to be selected.
_MIN_ASSOCIATION = 12.0
# Each shape statistic is a ratio, encoded as one binary feature per bin edge that it exceeds.
_RATIO_BIN_EDGES = np.array(
    [0.01, 0.02, 0.04, 0.08, 0.15, 0.3, 0.45, 0.6, 0.75, 0.85, 0.93]
)
_CHARACTER_CLASSES = (
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    b"0123456789",
    b".,;:",
    b"!?",
    b"#*$%&|<>",
)
_BYTE_CLASS_MASK = np.array(
    [[byte in chars for chars in _CHARACTER_CLASSES] for byte in range(256)], float
)


@dataclass(frozen=True)
class OrdinalModel:
    """Fitted ordinal regression model.

    ``grades`` is ascending, with a threshold for each grade but the lowest. ``cells`` holds the
    selected feature indices and ``weights`` their coefficients.
    """

    grades: np.ndarray
    thresholds: np.ndarray
    cells: np.ndarray
    weights: np.ndarray

    def tails(self, texts: pa.Array) -> np.ndarray:
        """Return ``P(grade >= g)`` with one row per text and one column per grade."""
        weights = np.zeros(_CELLS, np.float32)
        weights[self.cells] = self.weights
        scores = [np.zeros(0)]
        for indices, offsets in features(texts):
            row_idx = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
            scores.append(np.bincount(row_idx, weights[indices], len(offsets) - 1))
        return sigmoid(
            np.concatenate(scores)[:, None] - np.append(-np.inf, self.thresholds)
        )


def features(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each text's distinct feature indices in batches, as a flat array with per-text offsets."""
    for row_slice in text.iter_row_slices(texts, per_row=512):
        batch = text.fill_null_texts(texts[row_slice])
        words = text.Words.folded(batch)
        num_shape_features = (len(_CHARACTER_CLASSES) + 2) * len(_RATIO_BIN_EDGES)
        indices = (
            words.hashes() % (_CELLS - num_shape_features) + num_shape_features
        ).astype(np.int32)
        bigram_starts = words.window_starts(2)
        adjacent_repeat_rows = words.text_of(
            bigram_starts[indices[bigram_starts] == indices[bigram_starts + 1]]
        )
        indices, offsets = text.deduplicate_lists(indices, words.first)

        data, byte_offsets = text.buffers(batch)
        byte_counts = np.array(
            [np.bincount(data[a:b], minlength=256) for a, b in pairwise(byte_offsets)]
        )
        repeat_counts = (
            words.counts - np.diff(offsets),
            np.bincount(adjacent_repeat_rows, minlength=len(batch)),
        )
        ratios = np.hstack(
            (
                byte_counts
                @ _BYTE_CLASS_MASK
                / np.maximum(np.diff(byte_offsets), 1)[:, None],
                np.column_stack(repeat_counts) / np.maximum(words.counts, 1)[:, None],
            )
        )
        bin_mask = (ratios[:, :, None] > _RATIO_BIN_EDGES).reshape(len(batch), -1)
        row_idx, shape_idx = np.nonzero(bin_mask)
        yield np.insert(
            indices, offsets[row_idx], shape_idx
        ), offsets + text.counts_to_offsets(bin_mask.sum(axis=1))


def fit(
    docs: DataFrame,
    ratings: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    max_examples: int = MAX_EXAMPLES,
) -> OrdinalModel:
    """Fit the model on a hash-based sample of up to ``max_examples`` ratings and their full texts.

    ``ratings`` has the ID column and an integer ``grade``; higher is better. Ratings with nulls or
    no matching document are dropped, and the rest are deduplicated. Every feature significantly
    associated with the grades gets a weight. With no ratings, the model has no grades.
    """
    configure_python_tasks(docs.sparkSession)
    texts = select_id_and_text(docs, id_column, text_column)
    rated = ratings.select(
        column(id_column).alias("id"), col("grade").cast("long")
    ).dropna()
    rated = materialize(rated.join(texts, "id", "left_semi").distinct(), "ratings")
    prefiltered = rated.filter(
        hash_sample_filter(xxhash64("id"), max_examples, lit(rated.count()))
    )
    sampled_ratings = prefiltered.orderBy(xxhash64("id"), "grade").limit(max_examples)
    sample = repartition_if_small(texts).join(
        broadcast_if_small(sampled_ratings, max_examples), "id"
    )
    examples = sample.mapInArrow(
        _featurize_examples, "id long, grade long, cells array<int>"
    )
    examples = materialize(examples.dropDuplicates(["id", "grade"]), "examples")

    grade_counts = dict(sorted(examples.groupBy("grade").count().collect()))
    grades = np.array(list(grade_counts), np.int64)
    if len(grades) < 2:
        return OrdinalModel(grades, np.zeros(0), np.zeros(0, np.int32), np.zeros(0))
    selected_features, scales = _select_informative_cells(examples, grade_counts)

    def project_features(batches: Batches) -> Batches:
        for batch in batches:
            indices = batch["cells"].flatten().to_numpy()
            selected_pos = np.flatnonzero(np.isin(indices, selected_features))
            offsets = np.searchsorted(
                selected_pos, text.counts_to_offsets(batch["cells"].value_lengths())
            )
            col_idx = np.searchsorted(selected_features, indices[selected_pos]).astype(
                np.int32
            )
            col_idx = pa.ListArray.from_arrays(offsets, col_idx)
            yield batch.drop_columns("cells").append_column("slots", col_idx)

    table = examples.mapInArrow(
        project_features, "id long, grade long, slots array<int>"
    ).toArrow()
    table = table.sort_by([("id", "ascending"), ("grade", "ascending")])
    labels = np.searchsorted(grades, table["grade"].to_numpy())
    row_idx = np.repeat(
        np.arange(len(table), dtype=np.int32), pc.list_value_length(table["slots"])
    )
    col_idx = pc.list_flatten(table["slots"]).to_numpy().copy()
    del table
    pa.default_memory_pool().release_unused()
    thresholds, weights = fit_cumulative_link(row_idx, col_idx, labels, scales)
    return OrdinalModel(grades, thresholds, selected_features, weights)


def fit_cumulative_link(
    row_idx: np.ndarray, col_idx: np.ndarray, labels: np.ndarray, scales: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Fit thresholds and weights by penalised maximum likelihood.

    Example ``row_idx[i]`` has feature ``col_idx[i]``, and ``labels`` holds each example's zero-based
    grade index. A weight's prior standard deviation is proportional to its scale. The gaps between
    thresholds are fitted in log space to keep the thresholds ordered.
    """
    num_thresholds = labels.max()

    def unpack(params: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return (
            np.cumsum([params[0], *np.exp(params[1:num_thresholds])]),
            params[num_thresholds:] * scales,
        )

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        thresholds, weights = unpack(params)
        edges = np.concatenate(([-np.inf], thresholds, [np.inf]))
        scores = _sums(row_idx, weights, col_idx, len(labels))
        lower_margin = scores - edges[labels]
        upper_margin = edges[labels + 1] - scores
        gaps = np.diff(edges)[labels]
        # Factor sigmoid(lower_margin) - sigmoid(-upper_margin) to avoid catastrophic cancellation.
        losses = (
            np.logaddexp(0, -lower_margin)
            + np.logaddexp(0, -upper_margin)
            - np.log(-np.expm1(-gaps))
        )
        gap_term = np.exp(-gaps) / -np.expm1(-gaps)
        grad_lower = sigmoid(-lower_margin) + gap_term
        grad_upper = -sigmoid(-upper_margin) - gap_term
        grad_edges = (
            np.bincount(labels, grad_lower)[1:] + np.bincount(labels, grad_upper)[:-1]
        )
        grad_gaps = np.cumsum(grad_edges[::-1])[::-1] * np.append(
            1, np.diff(thresholds)
        )
        grad_weights = (
            _sums(col_idx, -(grad_lower + grad_upper), row_idx, len(scales)) * scales
        )
        penalty = _L2_PENALTY * np.square(params[num_thresholds:]).sum() / 2
        return losses.sum() + penalty, np.append(
            grad_gaps, grad_weights + _L2_PENALTY * params[num_thresholds:]
        )

    return unpack(minimize(objective, np.zeros(num_thresholds + len(scales)), 300))


def score(
    docs: DataFrame,
    model: OrdinalModel,
    min_grade: int,
    text_column: str = "text",
    min_probability: float = 0.5,
) -> DataFrame:
    """Add ``expected_grade``, ``tail_probability`` (``P(grade >= min_grade)``) and ``kept`` columns.

    Each row is scored independently on its full text, without a shuffle. Null text is treated as
    empty, and ``min_probability`` is inclusive. A model with no grades returns null scores and
    keeps every row. Existing columns with the same names are overwritten.
    """
    configure_python_tasks(docs.sparkSession)

    @arrow_udf("expected_grade double, tail_probability double")
    def predict(texts: pa.Array) -> pa.Array:
        values = [pa.nulls(len(texts), pa.float64())] * 2
        if len(model.grades):
            tail_probs = model.tails(texts)
            min_grade_probs = np.pad(tail_probs, ((0, 0), (0, 1)))[
                :, np.searchsorted(model.grades, min_grade)
            ]
            values = [
                pa.array(tail_probs @ np.diff(model.grades, prepend=0)),
                pa.array(min_grade_probs),
            ]
        return pa.StructArray.from_arrays(
            values, ["expected_grade", "tail_probability"]
        )

    scored = expand_struct(
        repartition_if_small(docs), predict(column(text_column).cast("string"))
    )
    meets_threshold = col("tail_probability") >= min_probability
    return scored.withColumn("kept", coalesce(meets_threshold, lit(True)))


def _sums(
    bins: np.ndarray, values: np.ndarray, indices: np.ndarray, num_bins: int
) -> np.ndarray:
    """Sum ``values[indices]`` per bin, in chunks to keep temporary arrays small."""
    sums = np.zeros(num_bins)
    for start in range(0, len(bins), _PAIRS_PER_BATCH):
        chunk = slice(start, start + _PAIRS_PER_BATCH)
        np.add.at(sums, bins[chunk].astype(np.intp), values.take(indices[chunk]))
    return sums


def _featurize_examples(batches: Batches) -> Batches:
    for batch in filter(len, batches):
        chunks = [
            pa.ListArray.from_arrays(offsets, indices)
            for indices, offsets in features(batch["text"])
        ]
        yield batch.select(["id", "grade"]).append_column(
            "cells", pa.concat_arrays(chunks)
        )


def _select_informative_cells(
    examples: DataFrame, grade_counts: dict[int, int]
) -> tuple[np.ndarray, np.ndarray]:
    """Select features with a G-test and return their sorted indices and weight scales.

    A feature's scale is the divergence of its grade distribution from the overall distribution.
    This lets a word that always occurs with one grade determine the prediction on its own, while
    shrinking the weights of words that are merely frequent.
    """
    by_feature = examples.select("grade", explode("cells").alias("cell")).groupBy(
        "cell"
    )
    num_examples = sum(grade_counts.values())
    doc_freq = F.count("*")
    log_likelihood_ratio = lit(0.0)
    for grade, count in grade_counts.items():
        observed = count_if(col("grade") == grade)
        log_likelihood_ratio += observed * log(
            greatest(observed, lit(1)) / doc_freq * (num_examples / count)
        )
    scale = (log_likelihood_ratio - _MIN_ASSOCIATION / 4) / (doc_freq + 10)
    feature_stats = by_feature.agg(
        (2 * log_likelihood_ratio).alias("association"), scale.alias("scale")
    )
    table = (
        feature_stats.filter(col("association") >= _MIN_ASSOCIATION)
        .toArrow()
        .sort_by("cell")
    )
    return table["cell"].to_numpy(), table["scale"].to_numpy()

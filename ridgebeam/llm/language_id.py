"""Language identification by kernel ridge regression on a blended-spectrum string kernel.

The kernel counts the character n-grams, of every length up to ``MAX_NGRAM_LENGTH``, that two texts
share, normalised so that self-similarity is 1. The Nyström method restricts the
regression to the span of a few landmark texts, so fitting only aggregates per-task partial sums.
Languages are fitted one-vs-rest.

Binary presence features ignore frequency: in a long text, a few pages in another language can set
as many n-grams as all the rest. Texts are therefore scored per passage and the scores are summed.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    arrow_udf,
    col,
    create_map,
    lit,
    row_number,
    when,
    xxhash64,
)

from ridgebeam.llm import text
from ridgebeam.llm.packets import Batches
from ridgebeam.llm.tables import (
    column,
    hash_sample_filter,
    configure_python_tasks,
    materialize,
    expand_struct,
)
from ridgebeam.runtime import broadcast_if_small, repartition_if_small

UNDETERMINED_LANGUAGE = "und"
MAX_NGRAM_LENGTH = 4
MAX_EXAMPLES = 4000
N_LANDMARKS = 192
PASSAGE_CHARS = 2048

_CELL_BITS = 16
_CELLS = 1 << _CELL_BITS
_ROWS_PER_PRODUCT = 32
_RIDGE = 0.01
_LETTER = r"\p{L}"


@dataclass(frozen=True)
class LanguageModel:
    """A fitted model whose ``weights`` are the landmarks' n-gram vectors times their coefficients.

    Multiplying a text's vector by ``weights`` gives a weighted sum of its landmark kernel values.
    """

    languages: tuple[str, ...]
    weights: np.ndarray


def iter_ngram_presence(texts: pa.Array) -> Iterator[np.ndarray]:
    """Yield a hashed n-gram presence vector for each full text, in small batches of rows."""
    for row_slice in text.iter_row_slices(
        texts, 1 << 18, (1 << 18) // _ROWS_PER_PRODUCT
    ):
        padded = [
            f" {doc} "
            for doc in pc.utf8_lower(text.fill_null_texts(texts[row_slice])).to_pylist()
        ]
        lengths = np.array([len(doc) for doc in padded])
        code_points = np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32)
        row_offsets = np.repeat(np.arange(len(padded)) * _CELLS, lengths)
        ends = np.cumsum(lengths)
        presence = np.zeros((len(padded) + 1) * _CELLS, bool)
        hashes = np.ones(len(code_points), np.uint32)
        for shift in range(min(MAX_NGRAM_LENGTH, len(code_points))):
            hashes = (
                hashes[: len(code_points) - shift] ^ code_points[shift:]
            ) * np.uint32(0x9E3779B1)
            presence[row_offsets[: len(hashes)] + (hashes >> (32 - _CELL_BITS))] = True
            # Longer n-grams from here would cross into the next text; send them to a scratch row.
            row_offsets[(ends - shift - 1)[lengths > shift]] = len(padded) * _CELLS
        yield presence.reshape(-1, _CELLS)[:-1]


def compute_kernel_products(
    texts: pa.Array, feature_indices: np.ndarray | slice, matrix: np.ndarray
) -> np.ndarray:
    """Multiply L2-normalised presence vectors by ``matrix``, which has a row per feature index."""
    products = []
    for presence in iter_ngram_presence(texts):
        norms = np.sqrt([np.count_nonzero(row) for row in presence])
        products.append(
            presence[:, feature_indices].astype(np.float32) @ matrix / norms[:, None]
        )
    return np.concatenate(products)


def fit(
    examples: DataFrame,
    text_column: str = "text",
    label_column: str = "lang",
    max_examples: int = MAX_EXAMPLES,
    landmarks: int = N_LANDMARKS,
) -> LanguageModel:
    """Fit on at most ``max_examples`` full texts, hash-sampled with an equal quota per language.

    Rows with no label or no letters are ignored, and duplicates count once. Raises ``ValueError``
    if languages outnumber ``landmarks`` or ``max_examples``. Empty input gives an empty model.
    """
    spark = examples.sparkSession
    configure_python_tasks(spark)
    input_columns = (
        column(name).cast("string") for name in (text_column, label_column)
    )
    labelled = examples.select(*input_columns).toDF("text", "label").dropna()
    labelled = labelled.filter(col("text").rlike(_LETTER))
    labelled = labelled.withColumn("key", xxhash64("text", "label"))
    keys = materialize(labelled.select("label", "key").distinct(), "languages")
    counts = dict(
        keys.groupBy("label").count().orderBy("label").limit(landmarks + 1).collect()
    )
    if len(counts) > min(landmarks, max_examples):
        raise ValueError(
            "every language needs a landmark and an example; raise their numbers"
        )
    if not counts:
        return LanguageModel((), np.zeros((_CELLS, 0), np.float32))

    sampled_keys = _select_smallest_keys(keys, counts, max_examples // len(counts))
    sample = labelled.join(
        broadcast_if_small(sampled_keys, max_examples), "key"
    ).dropDuplicates(["key"])
    sample = materialize(
        sample.repartition(spark.sparkContext.defaultParallelism), "languages"
    )
    landmark_texts = (
        sample.orderBy("place", "label")
        .limit(landmarks)
        .toArrow()["text"]
        .combine_chunks()
    )
    packed = np.concatenate(
        [
            np.packbits(presence, axis=1)
            for presence in iter_ngram_presence(landmark_texts)
        ]
    )
    compute_sums = partial(
        _compute_kernel_sums, spark.sparkContext.broadcast(packed), list(counts)
    )
    kernel_sums = (
        sample.mapInArrow(compute_sums, "cell long, value double")
        .groupBy("cell")
        .sum("value")
    )
    totals = (
        kernel_sums.toArrow().sort_by("cell")[1].to_numpy().reshape(len(packed), -1)
    )

    active_features, landmark_vectors = _build_landmark_vectors(packed)
    gram = totals[:, : len(packed)]
    targets = totals[:, len(packed) :]
    coefficients = np.linalg.lstsq(
        gram + _RIDGE * (landmark_vectors @ landmark_vectors.T), targets, rcond=1e-10
    )[0]
    weights = np.zeros((_CELLS, len(counts)), np.float32)
    weights[active_features] = landmark_vectors.T @ coefficients.astype(np.float32)
    return LanguageModel(tuple(counts), weights)


def predict(
    docs: DataFrame, model: LanguageModel, text_column: str = "text"
) -> DataFrame:
    """Add ``lang_pred`` and ``score``, that language's share of all positive regression scores.

    Each row is scored independently on its full text, without a shuffle, and a long mixed-language
    text gets its dominant language. Null texts and texts with no letters get ``und`` with score 0,
    as does every text if the model has no languages. Ties go to the first language by name.
    Existing columns with the same names are overwritten.
    """
    configure_python_tasks(docs.sparkSession)
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    @arrow_udf("lang_pred string, score double")
    def identify_language(texts: pa.Array) -> pa.Array:
        return _predict_languages(broadcast_model.value, texts)

    texts = column(text_column).cast("string")
    return expand_struct(
        repartition_if_small(docs), identify_language(when(texts.rlike(_LETTER), texts))
    )


def _select_smallest_keys(
    keys: DataFrame, counts: dict[str, int], sample_size: int
) -> DataFrame:
    """Rank each language's smallest hashes, pre-filtering to a few times ``sample_size`` rows."""
    label_count = create_map(
        *(lit(item) for entry in counts.items() for item in entry)
    )[keys.label]
    candidates = keys.filter(hash_sample_filter(keys.key, sample_size, label_count))
    rank = row_number().over(Window.partitionBy("label").orderBy("key"))
    return candidates.select("key", rank.alias("place")).filter(
        col("place") <= sample_size
    )


def _build_landmark_vectors(packed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the feature indices set in any landmark and the landmarks' unit vectors over them."""
    presence = np.unpackbits(packed, axis=1)
    active_features = np.flatnonzero(presence.any(axis=0))
    landmark_vectors = presence[:, active_features].astype(np.float32)
    landmark_vectors /= np.sqrt(landmark_vectors.sum(axis=1, keepdims=True))
    return active_features, landmark_vectors


def _compute_kernel_sums(
    landmarks: Broadcast, languages: list[str], batches: Batches
) -> Batches:
    """Yield this task's partial sums of K'K and K'Y for the example-landmark kernel matrix K."""
    active_features, landmark_vectors = _build_landmark_vectors(landmarks.value)
    total = np.zeros((len(landmark_vectors), len(landmark_vectors) + len(languages)))
    for batch in filter(len, batches):
        kernels = compute_kernel_products(
            batch["text"], active_features, landmark_vectors.T
        )
        labels = pc.index_in(batch["label"], pa.array(languages)).to_numpy()
        total += kernels.T @ np.hstack((kernels, np.eye(len(languages))[labels]))
    if total.any():
        yield pa.record_batch({"cell": np.arange(total.size), "value": total.ravel()})


def _split_passages(texts: pa.Array) -> Iterator[tuple[int, str]]:
    """Split each text evenly into ``(row, passage)`` pairs of at most ``PASSAGE_CHARS`` chars."""
    for row, doc in enumerate(texts.to_pylist()):
        n_passages = max(-(-len(doc) // PASSAGE_CHARS), 1)
        boundaries = (len(doc) * i // n_passages for i in range(n_passages + 1))
        yield from ((row, doc[start:end]) for start, end in pairwise(boundaries))


def _sum_passage_scores(model: LanguageModel, texts: pa.Array) -> np.ndarray:
    """Sum regression scores per text and language, ignoring passages with no letters."""
    totals = np.zeros((len(texts), len(model.languages)))
    for row_slice in text.iter_row_slices(texts):
        rows, passages = map(pa.array, zip(*_split_passages(texts[row_slice])))
        has_letter = pc.match_substring_regex(passages, _LETTER).to_numpy(
            zero_copy_only=False
        )
        scores = compute_kernel_products(passages, slice(None), model.weights)
        np.add.at(totals[row_slice], rows.to_numpy(), scores * has_letter[:, None])
    return totals


def _predict_languages(model: LanguageModel, texts: pa.Array) -> pa.StructArray:
    label_indices = np.full(len(texts), len(model.languages))
    scores = np.zeros(len(texts))
    is_valid = texts.is_valid().to_numpy(zero_copy_only=False)
    if model.languages and is_valid.any():
        raw_scores = _sum_passage_scores(model, texts.drop_null())
        label_indices[is_valid] = raw_scores.argmax(axis=1)
        clipped_scores = np.maximum(raw_scores, 1e-9)
        scores[is_valid] = clipped_scores.max(axis=1) / clipped_scores.sum(axis=1)
    labels = pa.array([*model.languages, UNDETERMINED_LANGUAGE]).take(label_indices)
    return pa.StructArray.from_arrays(
        [labels, pa.array(scores.round(4))], ["lang_pred", "score"]
    )

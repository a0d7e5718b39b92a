"""Tests for the language and quality classifiers on synthetic texts with known labels."""

from __future__ import annotations

from itertools import permutations
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from ridgebeam.llm import language_id, quality_classifier
from ridgebeam.runtime import create_small_dataframe
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    make_random_words,
    with_conflicting_columns,
)

# The first two languages use the same letters, so only longer n-grams distinguish them.
SYLLABLES = {"aa": "ka to mi ru se", "bb": "ak ot im ur es", "cc": "жи да ло 中 文"}


def generate_sentence(rng, language, n_words):
    syllables = SYLLABLES[language].split()
    return " ".join("".join(rng.choices(syllables, k=3)) for _ in range(n_words))


def test_presence_vectors_produce_blended_spectrum_kernel():
    texts = ["Banana", "bandana 😀", "", "a"]
    padded = [f" {text.lower()} " for text in texts]
    ngram_sets = [
        {t[i : i + n] for n in range(1, 5) for i in range(len(t) - n + 1)}
        for t in padded
    ]
    [presence] = language_id.iter_ngram_presence(pa.array(texts))
    kernel = presence.astype(int) @ presence.T
    assert kernel.tolist() == [
        [len(left & right) for right in ngram_sets] for left in ngram_sets
    ]


def test_identifies_language_of_held_out_texts_despite_class_imbalance(spark):
    rng = Random(14)
    labels = ["aa"] * 900 + ["bb", "cc"] * 20
    rows = [(generate_sentence(rng, label, 20), label) for label in labels]
    rows += [(None, "dd"), ("123", "dd"), ("kato", None), rows[0]]
    training_df = with_conflicting_columns(
        create_small_dataframe(spark, rows, "text string, lang string")
    )
    model = language_id.fit(training_df, max_examples=90, landmarks=24)
    assert model.languages == ("aa", "bb", "cc")

    cases = [(label, n_words) for label in SYLLABLES for n_words in (2, 5, 40, 30_000)]
    texts = [generate_sentence(rng, *case) for case in cases] + [None, "", "12 + 3 😀"]
    predictions = collect_by_id(
        language_id.predict(make_documents(spark, texts), model), "lang_pred", "score"
    )
    assert [language for language, _ in predictions] == [
        label for label, _ in cases
    ] + ["und"] * 3
    assert (
        all(0.5 < score <= 1 for _, score in predictions[:-3])
        and predictions[-1][1] == 0
    )


def test_predicts_dominant_language_for_long_mixed_text(spark):
    rng = Random(15)
    rows = [
        (generate_sentence(rng, label, 20), label)
        for label in SYLLABLES
        for _ in range(30)
    ]
    model = language_id.fit(
        create_small_dataframe(spark, rows, "text string, lang string"), landmarks=24
    )
    pairs = list(permutations(SYLLABLES, 2))
    # The minority language (20% of words) comes first and is more varied; numeric data comes last.
    texts = [
        generate_sentence(rng, minority, 1000)
        + f" {generate_sentence(rng, dominant, 8)}" * 500
        + " 12.5" * 50_000
        for dominant, minority in pairs
    ]
    predictions = collect_by_id(
        language_id.predict(make_documents(spark, texts), model), "lang_pred", "score"
    )
    assert [language for language, _ in predictions] == [
        dominant for dominant, _ in pairs
    ]
    assert all(0.6 < score < 0.9 for _, score in predictions)


def test_language_is_undetermined_without_training_data(spark):
    model = language_id.fit(
        create_small_dataframe(spark, [], "text string, lang string")
    )
    assert collect_by_id(
        language_id.predict(make_documents(spark, ["word"]), model), "lang_pred"
    ) == ["und"]


def test_cumulative_link_recovers_weights_and_ordered_thresholds():
    rng = np.random.default_rng(15)
    weights = np.array([2.0, -1.0, 0.5])
    thresholds = np.array([-1.0, 0.2, 2.0])
    presence = rng.random((30_000, 3)) < 0.5
    levels = np.searchsorted(
        thresholds, presence @ weights + rng.logistic(size=len(presence))
    )
    fitted = quality_classifier.fit_cumulative_link(
        *np.nonzero(presence), levels, np.ones(3)
    )
    assert np.concatenate(fitted) == pytest.approx([*thresholds, *weights], abs=0.08)


def test_predicts_grades_for_held_out_documents(spark):
    rng = Random(16)

    def generate_text(grade, length):
        words = make_random_words(rng, length)
        if grade == 1:
            words[rng.randrange(length)] = rng.choice(("Dolt,", "oaf", "nitwit!"))
        return ("### " if grade == 3 else " ").join(words)

    grades = [1, 3, 5, 5, 5] * 100
    texts = [generate_text(grade, rng.randrange(20, 300)) for grade in grades]
    docs_df = make_documents(
        spark,
        [*texts, generate_text(1, 20_000), generate_text(5, 20_000), *EDGE_CASE_TEXTS],
    )
    ratings = [*enumerate(grades[:400]), (0, 1), (1, None), (None, 2), (9999, 4)]
    model = quality_classifier.fit(
        docs_df, create_small_dataframe(spark, ratings, "doc_id long, grade int")
    )
    assert model.grades.tolist() == [1, 3, 5]

    predictions = collect_by_id(
        quality_classifier.score(docs_df, model, 4), "kept", "expected_grade"
    )[400:]
    assert [is_kept for is_kept, _ in predictions[:102]] == [
        grade == 5 for grade in [*grades[400:], 1, 5]
    ]
    assert [expected_grade for _, expected_grade in predictions[:100]] == pytest.approx(
        grades[400:], abs=0.5
    )
    assert predictions[102] == predictions[103]


def test_learns_rare_predictive_word_among_many_frequent_words(spark):
    # Synthetic ratings: 1,200 words predict the middle grade more strongly than one insult does the lowest.
    filler = " ".join(f"filler{i}" for i in range(1200))
    examples = [(0, "what a nitwit")] * 8 + [(1, filler)] * 40
    examples += [(2, f"what a {word}") for word in ("day", "view", "song", "tale")] * 15
    docs_df = make_documents(spark, [text for _, text in examples])
    grades = enumerate(grade for grade, _ in examples)
    model = quality_classifier.fit(
        docs_df, create_small_dataframe(spark, grades, "doc_id long, grade int")
    )
    held_out_df = make_documents(spark, ["what a day nitwit", "what a day friend"])
    assert collect_by_id(quality_classifier.score(held_out_df, model, 2), "kept") == [
        False,
        True,
    ]
    assert len(model.cells) > 1200


@pytest.mark.parametrize(
    ("rated", "expected"), [([], (None, True)), ([(0, 2)], (2.0, False))]
)
def test_quality_classifier_handles_zero_or_one_grade(spark, rated, expected):
    docs_df = make_documents(spark, ["some words"])
    model = quality_classifier.fit(
        docs_df, create_small_dataframe(spark, rated, "doc_id long, grade int")
    )
    assert collect_by_id(
        quality_classifier.score(docs_df, model, 3), "expected_grade", "kept"
    ) == [expected]

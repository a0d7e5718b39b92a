"""Tests for PII detection against reference regexes. All names, numbers and keys are synthetic."""

from __future__ import annotations

import re
from random import Random

import numpy as np
import pytest

from ridgebeam.llm import pii
from tests.llm.support import EDGE_CASE_TEXTS, collect_by_id, make_documents
from tests.support import plan_of

CARD_NUMBER = "4111 1111 1111 1111"


def extract_digits(value):
    return [int(character) for character in value if character.isdigit()]


def is_card(value):
    digits = extract_digits(value)[::-1]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 16 <= len(digits) <= 19 and luhn_sum % 10 == 0


def is_ip(value):
    return all(float(octet) <= 255 for octet in value.split("."))


REFERENCE_DETECTORS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", is_ip),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 8 <= len(extract_digits(value)) <= 15,
    ),
}


def certain_spans(text):
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_DETECTORS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


@pytest.fixture(scope="module")
def presumed(spark):
    return pii.fit(make_documents(spark, []))


def test_certain_spans_match_reference_regexes(spark):
    rng = Random(7)
    fragments = [
        *"@@..+- -_()a😀é\n",
        "a@b.c",
        "1.2.3",
        "255",
        "256",
        "0007",
        "12",
        "555-123-4567",
    ]
    fragments += [CARD_NUMBER, "+1 (555) ", "4111111111111111", ".4"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(1500)]
    texts += [
        *EDGE_CASE_TEXTS,
        "a@b.c_d@e.f",
        "1.2.3.4.5.6.7.8",
        "999.1.1.1.1",
        f"1 {CARD_NUMBER}",
    ]
    docs_df = make_documents(spark, texts)
    spans_df = pii.find_spans(docs_df, pii.fit(docs_df))
    assert not re.search("Python|Arrow|Pandas", plan_of(spans_df))
    spans = [
        [span[:3] for span in doc_spans if span.certain]
        for doc_spans in collect_by_id(spans_df, "spans")
    ]
    assert spans == [certain_spans(text) for text in texts]
    assert {span[0] for doc_spans in spans for span in doc_spans} == set(
        REFERENCE_DETECTORS
    )


def test_large_inputs_avoid_stack_overflow_and_quadratic_time(spark, presumed):
    long_runs = [
        "a" * 300_000 + " @",
        "1" * 300_000,
        "1 " * 150_000,
        "+" + "1-" * 150_000,
    ]
    docs_df = make_documents(
        spark, [*long_runs, "a@" + "b." * 100_000 + "c", "é x@y.org " * 20_000]
    )
    expected = [*long_runs, "[EMAIL]", "é [EMAIL] " * 20_000]
    assert collect_by_id(pii.redact(docs_df, presumed), "text") == expected


def test_labeler_votes_add_spans_without_false_positives(spark):
    expected_redactions = {
        "Dear Maria Garcia, call 212-555-0100.": "Dear [NAME], call [PHONE].",
        "My name is Quill Johnson": "My name is [NAME]",
        "SSN: 123-45-6789, card 3782 822463 10005": "SSN: [SSN], card [CARD]",
        'token = "0a1b2c3d4e5f6a7b8c9d"': 'token = "[SECRET]"',
        "She lives at 12 Larch Hill Road now": "She lives at [ADDRESS] now",
        "😀 +1.2.3.4 5678 90 and a@10.0.0.1.": "😀 [PHONE] and [EMAIL].",
    }
    non_pii_texts = [
        *EDGE_CASE_TEXTS,
        "the Apache License",
        "order 212-555-0100",
        "Oven Oven",
        "Deep Water",
    ]
    non_pii_texts += [
        "commit: 0a1b2c3d4e5f6a7b8c9d",
        "version 300.1.2.3",
        "4111 1111 1111 1112",
    ]
    docs_df = make_documents(spark, [*expected_redactions, *non_pii_texts] * 2)
    redacted_df = pii.redact(docs_df, pii.fit(docs_df))
    assert (
        collect_by_id(redacted_df, "text")
        == [*expected_redactions.values(), *non_pii_texts] * 2
    )
    assert redacted_df.columns == docs_df.columns
    assert set(collect_by_id(redacted_df, "spans", "row")) == {("other", "other")}


def test_expectation_maximization_recovers_labeler_accuracies():
    rng = np.random.default_rng(8)
    accuracies = np.array([0.97, 0.85, 0.62])
    true_labels = np.where(rng.random(100_000) < 0.3, 1, -1)[:, None]
    votes = np.where(
        rng.random((len(true_labels), 3)) < accuracies, true_labels, -true_labels
    )
    votes *= rng.random(votes.shape) < 0.95
    vote_patterns, counts = np.unique(
        np.pad(votes, ((0, 0), (0, 3))), axis=0, return_counts=True
    )
    model = pii.fit_kind(vote_patterns, np.zeros(len(vote_patterns), bool), counts)
    assert model.share == pytest.approx(0.3, abs=0.02)
    assert list(model.reliabilities.values()) == pytest.approx(accuracies, abs=0.02)

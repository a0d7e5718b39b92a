"""Tests for text metrics and for rule ordering and short-circuiting in the filter cascade."""

from __future__ import annotations

import re
from collections import Counter
from random import Random

from ridgebeam.llm.quality_rules import (
    RULES,
    Rule,
    CascadeStep,
    apply_cascade,
    add_text_metrics,
    plan_cascade,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    make_random_words,
    words_of,
)
from tests.support import plan_of

METRIC_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def compute_expected_metrics(text):
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_indices = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_indices),
    )


def test_text_metrics_match_reference_implementation(spark):
    rng = Random(9)
    fragments = [*"ab😀#<$ ", *"   \n\n\t\r\v\f", "a b ", "line\n"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(60))) for _ in range(500)]
    texts += [
        *EDGE_CASE_TEXTS,
        "a a a",
        "a a a a",
        " ".join(make_random_words(rng, 200_000, 60)),
    ]
    metrics_df = add_text_metrics(make_documents(spark, texts))
    assert collect_by_id(metrics_df, *METRIC_COLUMNS) == [
        compute_expected_metrics(text) for text in texts
    ]
    assert not re.search("Python|Arrow|Pandas", plan_of(metrics_df))


def test_each_rule_rejects_violations_and_verdict_is_order_independent(spark):
    words = make_random_words(Random(10), 120)
    text_by_failed_rule = {
        None: " ".join(words),
        "too_few_words": " ".join(words[:49]),
        "repeated_phrases": " ".join(words[:40] * 2),
        "many_symbols": " | ".join(words),
        "many_exclamations": "!! ".join(words),
        "mostly_digits": " ".join(map(str, range(1000, 1100))),
        "mostly_capitals": " ".join(words).upper(),
        "odd_word_length": " ".join(word * 5 for word in words),
        "repeated_lines": "\n".join(f"{word}\nsubscribetoday" for word in words),
        "placeholder_text": " ".join(["Lorem ipsum dolor", *words]),
    }
    docs_df = make_documents(spark, [*text_by_failed_rule.values(), None])
    default_order_df = apply_cascade(
        docs_df, [CascadeStep(rule, 1, 0) for rule in RULES]
    )
    assert collect_by_id(default_order_df, "rejected_by") == [
        *text_by_failed_rule,
        "too_few_words",
    ]
    assert collect_by_id(
        apply_cascade(docs_df, plan_cascade(docs_df)), "kept"
    ) == collect_by_id(default_order_df, "kept")


def test_orders_rules_by_marginal_rejections_per_cost(spark):
    slow_prefix = "size(array_sort(sequence(0, 30000 + length(text)))) > 0 AND "
    rules = [
        Rule("never", slow_prefix + "text = 'z'"),
        Rule("covered", slow_prefix + "text = 'a'"),
        Rule("dear", slow_prefix + "text = 'b'"),
        Rule("cheap", "text = 'a'"),
    ]
    steps = plan_cascade(make_documents(spark, list("aabc") * 10), rules)
    selectivities = [(step.rule.name, step.selectivity) for step in steps]
    assert selectivities[:2] == [("cheap", 0.5), ("dear", 0.5)]
    assert [
        step.rule for step in plan_cascade(make_documents(spark, []), rules)
    ] == rules


def test_cascade_short_circuits_after_first_rejection(spark):
    conditions = {
        "empty": "text = ''",
        "tiny": "1 / length(text) > 0.6",
        "vague": "NULL = 1",
    }
    rules = [Rule(*rule_args) for rule_args in conditions.items()]
    verdicts_df = apply_cascade(
        make_documents(spark, ["", "a", "ab"]),
        [CascadeStep(rule, 1, 0) for rule in rules],
    )
    assert collect_by_id(verdicts_df, "rejected_by") == ["empty", "tiny", None]

"""Heuristic quality rules, evaluated as a short-circuit cascade in plain Spark SQL.

A document is kept if no rule rejects it, and evaluation stops at the first rejection. Rule order
therefore affects cost but never which documents are kept. The order is planned from a sample,
ranking rules by additional documents rejected per second of evaluation time.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count

from ridgebeam.functions import sql
from ridgebeam.llm.expressions import let, bind_text
from ridgebeam.llm.tables import expand_struct

SAMPLE_ROWS = 1000

_WHITESPACE = " \t\n\v\f\r"
_SYMBOLS = "#*$%&|<>"


def _replace_chars(expr: str, characters: str, replacement: str = "") -> str:
    """Build nested byte-wise ``replace`` calls, which avoid the decoding cost of a regex."""
    for character in characters:
        expr = f"replace({expr}, {sql.text(character)}, {sql.text(replacement)})"
    return expr


def _count_chars(characters: str) -> str:
    return f"(octet_length(text) - octet_length({_replace_chars('text', characters)}))"


def _count_matched_chars(pattern: str) -> str:
    return f"length(array_join(regexp_extract_all(text, {sql.text(pattern)}, 0), ''))"


def _find_duplicates(array_expr: str, key: str) -> str:
    """Build SQL that selects the array elements whose ``key`` (a format template) is not unique."""
    current_key, prev_key, next_key = map(
        key.format, ("item", "get(items, i - 1)", "get(items, i + 1)")
    )
    predicate = f"{current_key} = {prev_key} OR {current_key} = {next_key}"
    return let(
        "items", f"sort_array({array_expr})", f"filter(items, (item, i) -> {predicate})"
    )


def _count_repeated_words() -> str:
    """Build SQL that counts the ``words`` covered by a repeated trigram.

    Each trigram's hash (high bits) and position (low bits) are packed into one integer, so a cheap
    sort finds candidate duplicates. Only the candidates are compared as text.
    """
    packed_hashes = (
        "transform(slice(words, 1, greatest(size(words) - 2, 0)), "
        "(word, i) -> shiftleft(xxhash64(word, words[i + 1], words[i + 2]), 31) + i)"
    )
    candidates = f"transform({_find_duplicates(packed_hashes, 'shiftright({}, 31)')}, n -> int(n & 2147483647))"
    trigram = "concat_ws(' ', words[i], words[i + 1], words[i + 2])"
    trigrams = (
        f"transform({candidates}, i -> named_struct('words', {trigram}, 'start', i))"
    )
    starts = f"sort_array(transform({_find_duplicates(trigrams, '{}.words')}, found -> found.start))"
    newly_covered = (
        "transform(starts, (start, i) -> least(3, start - get(starts, i - 1)))"
    )
    return let(
        "starts", starts, f"aggregate({newly_covered}, 0L, (total, n) -> total + n)"
    )


# SQL expressions over ``text`` for use in rules. A word is a run of non-whitespace characters.
WORDS = f"array_remove(split({_replace_chars('text', _WHITESPACE[1:], ' ')}, ' '), '')"
N_WORDS = f"bigint(size({WORDS}))"
WORD_CHARS = f"bigint(length(text) - {_count_chars(_WHITESPACE)})"
N_SYMBOLS = f"bigint({_count_chars(_SYMBOLS)})"
LINES = (
    f"filter(split(text, '\\n'), line -> line RLIKE {sql.text(f'[^{_WHITESPACE}]')})"
)
_N_REPEAT_WORDS = _count_repeated_words()
_N_DUP_LINES = let("lines", LINES, "bigint(size(lines) - size(array_distinct(lines)))")


@dataclass(frozen=True)
class Rule:
    """A named quality rule. ``rejects`` is a SQL predicate on the non-null ``text``."""

    name: str
    rejects: str


BASE_RULES = (
    Rule("too_few_words", f"{N_WORDS} < 50"),
    Rule(
        "repeated_phrases", let("words", WORDS, f"2 * {_N_REPEAT_WORDS} > size(words)")
    ),
)
STYLE_RULES = (
    Rule("many_symbols", f"{N_SYMBOLS} > 0.04 * length(text)"),
    Rule("many_exclamations", f"{_count_chars('!')} > 0.04 * length(text)"),
    Rule("mostly_digits", f"{_count_matched_chars('[0-9]+')} > 0.4 * length(text)"),
    Rule(
        "mostly_capitals", _count_matched_chars(r"\p{Lu}{2,}") + " > 0.4 * length(text)"
    ),
    Rule(
        "odd_word_length",
        let("n", N_WORDS, f"{WORD_CHARS} NOT BETWEEN 2 * n AND 14 * n"),
    ),
    Rule(
        "repeated_lines",
        let(
            "lines",
            LINES,
            "length(array_join(array_distinct(lines), '')) < 0.6 * length(array_join(lines, ''))",
        ),
    ),
    Rule("placeholder_text", "contains(text, 'orem ipsum dolor')"),
)
RULES = BASE_RULES + STYLE_RULES


@dataclass(frozen=True)
class CascadeStep:
    """A rule, its cost in seconds per document, and its rejection rate on documents that reach it."""

    rule: Rule
    cost: float
    selectivity: float


def add_text_metrics(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """Add ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` and ``n_repeat_words``.

    These count words, code points in words, the characters ``#*$%&|<>``, non-blank lines that
    duplicate an earlier line, and words in repeated trigrams. All are 0 for null text. Existing
    columns with these names are overwritten. Runs in O(n log n) for a text of n words.
    """
    metrics = (
        f"named_struct('n_words', bigint(size(words)), 'word_chars', {WORD_CHARS}, "
        f"'n_symbols', {N_SYMBOLS}, 'n_dup_lines', {_N_DUP_LINES}, 'n_repeat_words', {_N_REPEAT_WORDS})"
    )
    return expand_struct(docs, bind_text(text_column, let("words", WORDS, metrics)))


def plan_cascade(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    text_column: str = "text",
    sample_rows: int = SAMPLE_ROWS,
) -> list[CascadeStep]:
    """Order rules by rejections per unit cost, profiled on about ``sample_rows`` documents.

    Rules are selected greedily on the sampled documents that pass all earlier rules, so redundant
    rules are placed later. Ties go to the cheaper rule. For empty input, the original order is
    preserved.
    """
    if not rules:
        return []
    nano_time = "bigint(reflect('java.lang.System', 'nanoTime'))"
    trial_template = (
        "named_struct('rejects', ({}) IS TRUE, 'nanos', " + nano_time + " - began)"
    )
    trials = ", ".join(
        let("began", nano_time, trial_template.format(rule.rejects)) for rule in rules
    )
    sample_df = docs.sample(
        fraction=min(1.0, sample_rows / max(docs.count(), 1)), seed=0
    )
    trials_df = sample_df.select(
        bind_text(text_column, f"array({trials})").alias("trials")
    )
    timings = array(*(F.sum(col("trials")[i]["nanos"]) for i in range(len(rules))))
    outcomes = trials_df.groupBy("trials.rejects").agg(count("*"), timings).collect()

    rejects = np.array([row[0] for row in outcomes], bool).reshape(-1, len(rules))
    pass_counts = np.array([row[1] for row in outcomes], float)
    nanos = (
        np.array([row[2] for row in outcomes], float)
        .reshape(-1, len(rules))
        .sum(axis=0)
    )
    costs = np.maximum(nanos, 1) / max(pass_counts.sum(), 1) / 1e9
    steps, remaining = [], list(range(len(rules)))
    while remaining:
        rejection_rates = pass_counts @ rejects / max(pass_counts.sum(), 1)
        best = min(remaining, key=lambda i: (-rejection_rates[i] / costs[i], costs[i]))
        steps.append(
            CascadeStep(rules[best], float(costs[best]), float(rejection_rates[best]))
        )
        pass_counts[rejects[:, best]] = 0
        remaining.remove(best)
    return steps


def apply_cascade(
    docs: DataFrame, steps: Sequence[CascadeStep], text_column: str = "text"
) -> DataFrame:
    """Add ``rejected_by`` (the first rule that rejects the text, or null) and ``kept``.

    Each row is evaluated independently on its full text, so duplicate rows get the same result.
    Null text is treated as empty, and a predicate that evaluates to null does not reject the row.
    Existing columns with these names are overwritten.
    """
    branches = "".join(
        f" WHEN {s.rule.rejects} THEN {sql.text(s.rule.name)}" for s in steps
    )
    rejected_by = f"CASE{branches} END" if steps else "string(NULL)"
    result = let(
        "name", rejected_by, "named_struct('rejected_by', name, 'kept', name IS NULL)"
    )
    return expand_struct(docs, bind_text(text_column, result))

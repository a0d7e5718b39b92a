"""Class selection from score arrays. Null and NaN scores are ignored without shifting indices."""

from __future__ import annotations


def _drop_nans(scores: str) -> str:
    return f"array_remove({scores}, double('nan'))"


def _index_of(scores: str, score: str) -> str:
    return f"CAST(array_position({scores}, {score}) - 1 AS int)"


def top_score(scores: str) -> str:
    return f"array_max({_drop_nans(scores)})"


def top_index(scores: str) -> str:
    """Return the zero-based index of the first maximum score (argmax), or null if there is none."""
    return _index_of(scores, top_score(scores))


def bottom_index(scores: str) -> str:
    """Return the zero-based index of the first minimum score (argmin), or null if there is none."""
    return _index_of(scores, f"array_min({_drop_nans(scores)})")

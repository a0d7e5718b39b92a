"""Quoting and escaping of SQL identifiers and literals."""

from __future__ import annotations

import math
import re
from collections.abc import Iterable

# Quotes and backslashes would end or alter a literal, and "$" starts variable substitution.
_SPECIAL_CHARS = re.compile(r"['\"\\$\x00-\x1f]")


def quoted(name: str) -> str:
    """Quote a column name, which may contain dots, spaces or backticks."""
    return "`" + name.replace("`", "``") + "`"


def text(value: str) -> str:
    """Return an escaped string literal that round-trips exactly."""
    return (
        "'" + _SPECIAL_CHARS.sub(lambda match: f"\\u{ord(match[0]):04x}", value) + "'"
    )


def double(value: float) -> str:
    """Return a double literal that round-trips exactly."""
    return (
        f"({float(value)!r}D)" if math.isfinite(value) else f"double('{float(value)}')"
    )


def array(items: Iterable[str], element_type: str) -> str:
    """Build an array expression that keeps its element type even when empty."""
    return f"CAST(array({', '.join(items)}) AS array<{element_type}>)"


def name_at(names: Iterable[str], index: str) -> str:
    """Return the element of ``names`` at a zero-based index."""
    return f"{array(map(text, names), 'string')}[{index}]"


def evaluate_once(expression: str) -> str:
    """Wrap a select expression so that it is evaluated exactly once per row.

    The optimizer inlines an ordinary projection into every filter and lambda that uses it, which
    would parse the same line repeatedly. It never inlines a generator.
    """
    return f"explode(array({expression}))"

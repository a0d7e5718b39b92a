"""Spark SQL expression builders for operators that run without Python on the executors."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr

from ridgebeam.functions.sql import quoted


def let(name: str, value: str, body: str) -> str:
    """Build SQL that binds ``name`` to ``value`` in ``body``, evaluating ``value`` only once."""
    return f"transform(array({value}), {name} -> {body})[0]"


def bind_text(text_column: str, body: str) -> Column:
    """Bind ``text`` to ``text_column`` in the SQL ``body``, treating null as an empty string.

    Spark does not hoist common subexpressions out of a lambda, so branches that are not taken are
    never evaluated.
    """
    return expr(let("text", f"coalesce(string({quoted(text_column)}), '')", body))


def prefix_scan(values: str, combine_template: str) -> str:
    """Build SQL for an inclusive prefix scan over an integer array.

    ``combine_template`` is a format string with two operands. Appending to an array copies it, so
    the scan uses recursive doubling, which takes O(n log n) operations.
    """
    step_sql = combine_template.format("total", "totals[place - shiftleft(1, power)]")
    return (
        f"aggregate(sequence(0, int(log2(size({values}) + 1))), {values}, (totals, power) -> "
        f"transform(totals, (total, place) -> if(place < shiftleft(1, power), total, {step_sql})))"
    )

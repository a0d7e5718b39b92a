"""SQL expressions for handling missing and non-finite values and for feature scaling."""

from __future__ import annotations

import math
import sys

from ridgebeam.functions import sql

UNKNOWN_LEVEL = "unknown"
MAX_DOUBLE = sql.double(sys.float_info.max)


def is_finite(value: str) -> str:
    """Return true for numbers that are neither NaN nor infinite, and null for null input.

    Spark orders NaN above infinity, so this is a range filter that can be pushed down to Parquet.
    """
    return f"({value} >= -{MAX_DOUBLE} AND {value} <= {MAX_DOUBLE})"


def is_missing(value: str, data_type: str) -> str:
    """Return true for null and, in floating-point columns, for NaN."""
    if data_type in ("double", "float"):
        return f"({value} IS NULL OR isnan({value}))"
    return f"({value} IS NULL)"


def finite_or_null(value: str) -> str:
    return f"IF({is_finite(value)}, CAST({value} AS double), NULL)"


def finite_or_zero(value: str) -> str:
    return f"IF({is_finite(value)}, CAST({value} AS double), 0D)"


def clamp_to_finite(value: str) -> str:
    """Replace null and NaN with 0, and clamp infinities to the nearest finite double."""
    filled = f"nanvl(coalesce(CAST({value} AS double), 0D), 0D)"
    return f"greatest(least({filled}, {MAX_DOUBLE}), -{MAX_DOUBLE})"


def level(value: str) -> str:
    """Cast a categorical value to a string, mapping null to ``UNKNOWN_LEVEL``."""
    return f"coalesce(CAST({value} AS string), {sql.text(UNKNOWN_LEVEL)})"


def get_scaling_params(
    min_value: float, max_value: float
) -> tuple[float, float, float]:
    """Return the min-max scaling parameters for ``(x * factor - offset) / span``.

    A zero range is treated as 1. The factor is 1, or 0.5 if the range would overflow a double.
    """
    factor = 1.0 if math.isfinite(max_value - min_value) else 0.5
    return factor, min_value * factor, max_value * factor - min_value * factor or 1.0


def scaled(value: str, min_value: float, max_value: float) -> str:
    """Apply min-max scaling to the zero-filled value, without clipping."""
    factor, offset, span = map(sql.double, get_scaling_params(min_value, max_value))
    return f"(({finite_or_zero(value)} * {factor} - {offset}) / {span})"


def box_cox(value: str, power: float) -> str:
    """Apply Box-Cox to the zero-filled value + 1; the result is finite, or null out of domain."""
    log = f"log1p({finite_or_zero(value)})"
    exponent = sql.double(power)
    result = f"expm1({exponent} * {log}) / {exponent}" if power else log
    return f"IF({in_box_cox_domain(value)}, {clamp_to_finite(result)}, NULL)"


def in_box_cox_domain(value: str) -> str:
    return f"({finite_or_zero(value)} > -1)"


def month_start(timestamp: str) -> str:
    return f"trunc(CAST({timestamp} AS date), 'month')"

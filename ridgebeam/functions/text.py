"""Strict parsing of numbers and CSV fields, and feature name sanitization.

Spark's casts and CSV reader are lenient: they trim spaces, accept ``1d`` or ``Infinity`` and
repair stray quotes. These expressions return null instead, so malformed lines can be quarantined.
"""

from __future__ import annotations

from ridgebeam.functions import sql

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
NUMBER_PATTERN = r"[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+"
_INTEGER_PATTERN = r"[+-]?+[0-9]++"
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^,"]*+)'


def matches(value: str, pattern: str) -> str:
    """Return true if the entire string matches the pattern."""
    anchored = sql.text(rf"\A(?:{pattern})\z")
    return f"({value} RLIKE {anchored})"


def number(value: str) -> str:
    """Parse a finite double in decimal or scientific notation, or return null if invalid."""
    parsed = f"IF({matches(value, NUMBER_PATTERN)}, try_cast({value} AS double), NULL)"
    # Filter out infinities through a single-element array to avoid parsing the value twice.
    return f"get(array_remove(array_remove(array({parsed}), double('inf')), double('-inf')), 0)"


def integer(value: str) -> str:
    """Parse a 64-bit integer, or return null if invalid."""
    return f"IF({matches(value, _INTEGER_PATTERN)}, try_cast({value} AS bigint), NULL)"


def csv_fields(line: str) -> str:
    """Split a CSV line into unquoted, untrimmed fields; return null if its quoting is invalid."""
    is_valid = matches(line, f"{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+")
    raw_fields = f"regexp_extract_all(concat({line}, ','), {sql.text(f'({_FIELD_PATTERN}),')}, 1)"
    return f"""CASE
        WHEN NOT contains({line}, '"') THEN split({line}, ',', -1)
        WHEN {is_valid} THEN transform({raw_fields}, raw -> IF(
            startswith(raw, '"'), replace(substr(raw, 2, length(raw) - 2), '""', '"'), raw))
        END"""


def format_double(value: str) -> str:
    """Format a double as a string that round-trips exactly, writing indicator values as ``1``."""
    return f"IF({value} = 1, '1', CAST({value} AS string))"


def sanitize_feature_name(name: str) -> str:
    """Replace the commas and brackets that tree trainers reject in feature names."""
    return f"translate(replace({name}, ',', 'comma'), '()[]', '____')"

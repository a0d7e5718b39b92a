"""DuckDB reference SQL for the queries, used to verify their results independently."""

from __future__ import annotations

import re
from importlib.resources import files

_INCLUDE = re.compile(r"\{\{(\w+)\}\}")


def load_statement(name: str) -> str:
    """Load ``sql/<name>.sql``, expanding each ``{{part}}`` placeholder from ``sql/parts``."""
    template = (
        files("ridgebeam.queries")
        .joinpath(f"sql/{name}.sql")
        .read_text(encoding="utf-8")
    )
    return _INCLUDE.sub(
        lambda match: load_statement(f"parts/{match[1]}"), template
    ).strip()


def list_statement_names() -> list[str]:
    """Return the sorted names of the queries that have a reference SQL statement."""
    entries = files("ridgebeam.queries").joinpath("sql").iterdir()
    return sorted(
        entry.name.removesuffix(".sql") for entry in entries if entry.is_file()
    )

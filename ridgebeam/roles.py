"""Column roles for modelling: key, numeric and categorical features, and label."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame


@dataclass(frozen=True)
class Roles:
    """A table's unique key, feature and label columns. Other columns are ignored."""

    key: str
    numeric: tuple[str, ...]
    categorical: tuple[str, ...]
    label: str

    def __post_init__(self) -> None:
        object.__setattr__(self, "numeric", tuple(self.numeric))
        object.__setattr__(self, "categorical", tuple(self.categorical))
        role_counts = Counter([self.key, *self.features, self.label])
        duplicates = sorted(name for name, count in role_counts.items() if count > 1)
        if duplicates:
            raise ValueError(
                f"columns with more than one role: {', '.join(duplicates)}"
            )

    @property
    def features(self) -> tuple[str, ...]:
        return self.numeric + self.categorical

    def role_of(self, column: str) -> str:
        if column in self.numeric:
            return "numeric"
        if column in self.categorical:
            return "categorical"
        return {self.key: "key", self.label: "label"}.get(column, "ignored")


def require_columns(df: DataFrame, columns: Iterable[str]) -> None:
    """Fail fast with a ``ValueError`` listing any required columns missing from ``df``."""
    missing = sorted(set(columns) - set(df.columns))
    if missing:
        raise ValueError(f"the input lacks these columns: {', '.join(missing)}")

"""A fitted model, consisting of its settings, trees and feature metadata."""

from __future__ import annotations

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, Row

from ridgebeam.boosting.forest import Forest
from ridgebeam.boosting.settings import Settings

_FEATURE_TYPES = {
    "slot": "int",
    "feature_name": "string",
    "source_column": "string",
    "category": "string",
    "min_value": "double",
    "max_value": "double",
    "power": "double",
}
FEATURES_SCHEMA = ", ".join(["model_id bigint", *map(" ".join, _FEATURE_TYPES.items())])


@dataclass(frozen=True)
class Model:
    """A fitted model. ``features`` has one row per ``slot``, with its ``feature_name``.

    For a model fitted on a table, ``features`` also has the metadata needed to score other tables:
    ``source_column``, plus either ``category``, ``min_value`` and ``max_value``, or a Box-Cox
    ``power``. A model fitted on pre-encoded vectors lacks this metadata and can only score vectors.
    """

    settings: Settings
    forest: Forest
    features: DataFrame
    model_id: int = 0

    def split_features(self) -> list[Row]:
        """Return the features used in tree splits, in ascending slot order."""
        slots = self.forest.slots
        used_features_df = self.feature_table().filter(
            f"slot IN ({', '.join(map(str, [-1, *slots]))})"
        )
        mapped_features = used_features_df.filter("source_column IS NOT NULL").collect()
        if len(mapped_features) != len(slots):
            raise ValueError("the model doesn't say how its slots derive from columns")
        return sorted(mapped_features, key=lambda feature: feature.slot)

    def powered_columns(self) -> list[str]:
        """Return the source columns that are Box-Cox transformed."""
        if "power" not in self.features.columns:
            return []
        return [
            feature.source_column
            for feature in self.features.dropna(subset="power").collect()
        ]

    def feature_table(self) -> DataFrame:
        """Return the feature metadata in the ``model_features`` schema."""
        existing_cols = self.features.columns
        select_exprs = (
            f"CAST({name if name in existing_cols else 'NULL'} AS {data_type}) AS {name}"
            for name, data_type in _FEATURE_TYPES.items()
        )
        return self.features.selectExpr(f"{self.model_id}L AS model_id", *select_exprs)

    def node_table(self) -> DataFrame:
        """Return the tree nodes in the ``model_nodes`` schema."""
        nodes = self.forest.nodes
        nodes = nodes.add_column(
            0, "model_id", pa.repeat(self.model_id, nodes.num_rows)
        )
        return self.features.sparkSession.createDataFrame(nodes)

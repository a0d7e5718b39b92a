"""Model persistence in the Parquet tables ``saved_models``, ``model_features`` and ``model_nodes``."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace
from datetime import UTC, datetime

import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

from ridgebeam.boosting.forest import Forest
from ridgebeam.boosting.objectives import SQUARED_ERROR, CrossEntropy
from ridgebeam.boosting.settings import SETTING_TYPES, Settings
from ridgebeam.model import FEATURES_SCHEMA, Model
from ridgebeam.runtime import create_small_dataframe
from ridgebeam.sources.store import Store
from ridgebeam.sources.tables import read_table

logger = logging.getLogger(__name__)

# Maximum nodes per batch for jobs that load all models; a larger model gets its own batch.
MAX_LOADED_NODES = 2_000_000
_TABLE_NAMES = ("saved_models", "model_features", "model_nodes")
_MODELS_SCHEMA = ", ".join(
    ["model_id bigint", "model_name string", "saved_at timestamp_ntz", "n_classes int"]
    + [f"{name} {data_type}" for name, data_type in SETTING_TYPES.items()]
)


def get_latest_record(saved_models: DataFrame) -> Row:
    record = saved_models.orderBy(desc("saved_at"), desc("model_id")).first()
    if record is None:
        raise LookupError("no model has been saved")
    return record


def settings_from_record(record: Row) -> Settings:
    """Build settings from a ``saved_models`` row, using defaults for missing or null values."""
    values = record.asDict()
    names = [name for name in SETTING_TYPES if values.get(name) is not None]
    return Settings(**{name: values[name] for name in names})


@dataclass(frozen=True)
class ModelTables:
    """The metadata, feature and node tables for a set of saved models."""

    models: DataFrame
    features: DataFrame
    nodes: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, folder: str) -> ModelTables:
        return cls(*(read_table(spark, folder, name) for name in _TABLE_NAMES))

    def records(self) -> list[Row]:
        """Return the metadata row of every model, oldest first."""
        return sorted(
            self.models.collect(), key=lambda record: (record.saved_at, record.model_id)
        )

    def newest(self) -> Model:
        return self.load([get_latest_record(self.models)])[0]

    def model(self, model_id: int) -> Model:
        records = self.models.filter(f"model_id = {model_id}").collect()
        if not records:
            raise LookupError(f"no model {model_id} has been saved")
        return self.load(records)[0]

    def load(self, records: Sequence[Row]) -> list[Model]:
        """Load the models for the given ``saved_models`` rows."""
        id_filter = col("model_id").isin([record.model_id for record in records])
        nodes = self.nodes.filter(id_filter).toArrow()

        def build_model(record: Row) -> Model:
            model_nodes = nodes.filter(pc.field("model_id") == record.model_id)
            n_classes = record.asDict().get("n_classes")
            objective = CrossEntropy(n_classes) if n_classes else SQUARED_ERROR
            forest = Forest.of(model_nodes, record.base_score, objective)
            if incomplete_count := forest.count_damaged_nodes():
                logger.warning(
                    "model %d has %d incomplete nodes",
                    record.model_id,
                    incomplete_count,
                )
            features = self.features.filter(f"model_id = {record.model_id}").drop(
                "model_id"
            )
            return Model(
                settings_from_record(record), forest, features, record.model_id
            )

        return [build_model(record) for record in records]

    def in_loadable_groups(self) -> list[list[Row]]:
        """Split all model records into batches whose trees can be loaded together."""
        node_counts = dict(self.nodes.groupBy("model_id").count().collect())
        batches, remaining_capacity = [], -1
        for record in self.records():
            node_count = node_counts.get(record.model_id, 0)
            if node_count > remaining_capacity:
                batches.append([])
                remaining_capacity = MAX_LOADED_NODES
            batches[-1].append(record)
            remaining_capacity -= node_count
        if not batches:
            raise LookupError("no model has been saved")
        return batches


@dataclass(frozen=True)
class ModelRegistry:
    """An append-only model registry backed by a store. Each save adds a new version."""

    store: Store

    def is_empty(self) -> bool:
        return not self.store.has("models")

    def tables(self) -> ModelTables:
        if self.is_empty():
            raise LookupError(f"no model has been saved in {self.store.path}")
        spark = self.store.spark
        versions = self.store.versions("models")
        model_paths, feature_paths, node_paths = (
            [f"{version}/{name}.parquet" for version in versions]
            for name in _TABLE_NAMES
        )
        return ModelTables(
            spark.read.schema(_MODELS_SCHEMA).parquet(*model_paths),
            spark.read.schema(FEATURES_SCHEMA).parquet(*feature_paths),
            spark.read.parquet(*node_paths),
        )

    def add(self, tables: ModelTables) -> None:
        """Register models under their existing IDs, publishing all three tables atomically."""
        with self.store.publish("models") as folder:
            for name, df in zip(
                _TABLE_NAMES, (tables.models, tables.features, tables.nodes)
            ):
                df.write.parquet(f"{folder}/{name}.parquet")

    def adopt(self, tables: ModelTables, model_id: int) -> None:
        """Import one model from ``tables`` unchanged, unless its ID is already registered."""
        id_filter = f"model_id = {model_id}"
        if self.is_empty() or self.tables().models.filter(id_filter).isEmpty():
            self.add(
                ModelTables(*(df.filter(id_filter) for df in vars(tables).values()))
            )

    def holds(self, name: str) -> bool:
        name_filter = col("model_name") == name
        return not (
            self.is_empty() or self.tables().models.filter(name_filter).isEmpty()
        )

    def save(self, model: Model, name: str, after: int = 0) -> Model:
        """Save a model with its settings and encoders; return it with a new ID above ``after``.

        It becomes the latest model, even if clock skew gave another model a future timestamp.
        """
        ids = [after]
        timestamps = [datetime.now(UTC).replace(tzinfo=None)]
        if not self.is_empty():
            latest = (
                self.tables().models.agg(F.max("model_id"), F.max("saved_at")).first()
            )
            ids = [*ids, latest[0]]
            timestamps = [*timestamps, latest[1]]
        model = replace(model, model_id=max(ids) + 1)
        record = (
            model.model_id,
            name,
            max(timestamps),
            getattr(model.forest.objective, "n_classes", None),
            *asdict(model.settings).values(),
        )
        metadata_df = create_small_dataframe(self.store.spark, [record], _MODELS_SCHEMA)
        self.add(
            ModelTables(
                metadata_df, model.feature_table(), model.node_table().coalesce(1)
            )
        )
        return model

    def load(self, model_id: int) -> Model:
        return self.tables().model(model_id)

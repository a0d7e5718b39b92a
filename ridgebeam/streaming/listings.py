"""Jobs on the listing feed. Their tables are the same for any batching, order or restart."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, max_by
from pyspark.sql.streaming import StreamingQuery

from ridgebeam.functions import sql, values
from ridgebeam.housing import FEATURE_TYPES, LISTINGS
from ridgebeam.model import Model
from ridgebeam.operators.columns import filter_labelled
from ridgebeam.operators.encoding import Encoder, with_slots
from ridgebeam.operators.profiling import missing_profile
from ridgebeam.operators.scoring import predict
from ridgebeam.sources.keyed_table import KeyedTable
from ridgebeam.sources.models import ModelRegistry
from ridgebeam.sources.store import Store
from ridgebeam.streaming import runner

logger = logging.getLogger(__name__)

_REVISION_KEY = ["listing_id", "revision"]


@dataclass(frozen=True)
class ListingPrices:
    """Keeps the predicted price of every listing's highest revision."""

    store: Store

    def start(
        self, listings: DataFrame, model: Model, every: str | None = None
    ) -> StreamingQuery:
        """Start with ``model``, or resume with the model of the first start, whatever is given."""
        model = self._first_model(model)
        scored = predict(listings, model).selectExpr(
            *_REVISION_KEY, f"{model.model_id}L AS model_id", "prediction"
        )
        table = self._table()
        return runner.start(
            scored, self.store, lambda rows, _: table.upsert(rows), every=every
        )

    def read(self) -> DataFrame:
        return self._table().read()

    def _first_model(self, offered: Model) -> Model:
        registry = ModelRegistry(self.store.child("fixed"))
        if registry.is_empty():
            return registry.save(offered, "fixed", after=offered.model_id - 1)
        first = registry.tables().newest()
        if first.forest != offered.forest:
            logger.warning(
                "resuming with model %d; another needs a new folder", first.model_id
            )
        return first

    def _table(self) -> KeyedTable:
        layout = "listing_id bigint, revision int, model_id bigint, prediction double"
        return KeyedTable(
            self.store, "prices", layout, ("listing_id",), ("revision", "model_id")
        )


@dataclass(frozen=True)
class MissingValueMonitor:
    """Counts missing values per feature column and month of change, once per distinct revision."""

    store: Store

    def start(self, listings: DataFrame, every: str | None = None) -> StreamingQuery:
        revisions = runner.deduplicate_stream(listings, _REVISION_KEY)
        by_month = revisions.withColumn(
            "month_start", expr(values.month_start("changed_at"))
        )
        profile = missing_profile(by_month, LISTINGS.features, by=["month_start"])
        return runner.start_upsert_stream(profile, self._table(), every)

    def read(self) -> DataFrame:
        return self._table().read().drop("batch_no")

    def _table(self) -> KeyedTable:
        layout = (
            "month_start date, column_name string, row_count bigint, missing_count bigint, "
            "has_missing boolean"
        )
        return runner.create_upsert_table(
            self.store, "profile", layout, "month_start", "column_name"
        )


@dataclass(frozen=True)
class EncoderStatistics:
    """Maintains levels, minima and maxima over all distinct revisions."""

    store: Store

    def start(self, listings: DataFrame, every: str | None = None) -> StreamingQuery:
        # Two arrays that line up with the feature columns: numbers first, then levels.
        numbers = sql.array((f"double({name})" for name in LISTINGS.numeric), "double")
        texts = [f"string({name})" for name in LISTINGS.categorical]
        levels = sql.array(["NULL"] * len(LISTINGS.numeric) + texts, "string")
        packed = listings.selectExpr(
            *_REVISION_KEY, f"{numbers} AS number", f"{levels} AS level"
        )
        is_number = f"column_no < {len(LISTINGS.numeric)}"
        statistics = (
            runner.deduplicate_stream(packed, _REVISION_KEY)
            .selectExpr("number", "posexplode_outer(level) AS (column_no, level)")
            .selectExpr(
                "column_no",
                f"IF({is_number}, NULL, {values.level('level')}) AS category",
                f"IF({is_number}, {values.finite_or_zero('number[column_no]')}, NULL) AS value",
            )
            .groupBy("column_no", "category")
            .agg(
                count("*").alias("row_count"),
                F.min("value").alias("min_value"),
                F.max("value").alias("max_value"),
            )
        )
        return runner.start_upsert_stream(statistics, self._table(), every)

    def read(self) -> DataFrame:
        """The feature map so far. Slots are given on reading, since a new level shifts them."""
        return with_slots(self._table().read().drop("batch_no"), LISTINGS)

    def encoder(self) -> Encoder:
        """An encoder fitted on the feed so far, without rereading it."""
        return Encoder.from_map(self.read(), LISTINGS)

    def _table(self) -> KeyedTable:
        layout = "column_no int, category string, row_count bigint, min_value double, max_value double"
        return runner.create_upsert_table(
            self.store, "statistics", layout, "column_no", "category"
        )


@dataclass(frozen=True)
class ClosedListings:
    """Grows a training table from listings and the closing prices that follow months later.

    A stream-to-stream join would keep every revision and pair it with every closing. Instead both
    feeds are merged, and the state holds only each listing's latest row of either.
    """

    store: Store

    def start(
        self, listings: DataFrame, closings: DataFrame, every: str | None = None
    ) -> StreamingQuery:
        features = listings.selectExpr(
            "listing_id", f"struct(revision, {', '.join(LISTINGS.features)}) AS listing"
        )
        labels = closings.filter("listing_id IS NOT NULL").selectExpr(
            "listing_id", "struct(received_at, closing_id, sale_price) AS closing"
        )
        paired = (
            features.unionByName(labels, allowMissingColumns=True)
            .groupBy("listing_id")
            .agg(
                max_by("listing", "listing.revision").alias("listing"),
                F.max("closing").alias("closing"),
            )
            .filter("listing IS NOT NULL AND closing IS NOT NULL")
            .select(
                "listing_id", "listing.*", "closing.closing_id", "closing.sale_price"
            )
        )
        return runner.start_upsert_stream(paired, self._table(), every)

    def read(self) -> DataFrame:
        """The pairs with a finite price. A correction without one is stored, and hides the pair."""
        return filter_labelled(self._table().read(), "sale_price").drop("batch_no")

    def _table(self) -> KeyedTable:
        features = ", ".join(
            f"{name} {data_type}" for name, data_type in FEATURE_TYPES.items()
        )
        layout = f"listing_id bigint, revision int, {features}, closing_id bigint, sale_price double"
        return runner.create_upsert_table(
            self.store, "closed_listings", layout, "listing_id"
        )

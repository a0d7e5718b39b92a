"""Retrain on sales and closed listings, and promote the new model only if it lowers the error."""

from __future__ import annotations

import uuid
from fractions import Fraction
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridgebeam.housing import HOMES, LISTINGS
from ridgebeam.model import Model
from ridgebeam.operators.columns import filter_labelled
from ridgebeam.operators.pairing import combine_listings_and_closings
from ridgebeam.operators.ranking import with_row_numbers
from ridgebeam.operators.scoring import predict
from ridgebeam.operators.splitting import TEST_FRACTION
from ridgebeam.plans.modelling import fit_labelled
from ridgebeam.sources.models import ModelRegistry, ModelTables, get_latest_record
from ridgebeam.sources.store import Store


def retrain_and_promote(
    homes: DataFrame,
    listings: DataFrame,
    closings: DataFrame,
    model_tables: ModelTables,
    store: Store,
    registry: ModelRegistry | None = None,
    test_fraction: float = TEST_FRACTION,
) -> DataFrame:
    """Retrain with the latest model's settings and compare both models on the latest closings.

    Writes 'predictions', then 'decision' with both mean squared errors. The challenger is promoted
    only if its error is strictly lower. Promotion copies the champion into ``registry`` (by default
    in ``store``) and saves the challenger as its latest model. Rerunning on the same store resumes
    the job or reuses the recorded decision.
    """
    registry = registry or ModelRegistry(store)
    if not store.has("run"):
        store.write_json(
            "run",
            [get_latest_record(model_tables.models).model_id, uuid.uuid4().hex[:12]],
        )
    champion_id, run_id = store.read_json("run")

    def evaluate_and_promote() -> DataFrame:
        champion = model_tables.model(champion_id)
        challenger, n_train, predictions = _train_and_score_challenger(
            champion, homes, listings, closings, test_fraction
        )
        mse_exprs = (
            f"avg(pow(sale_price - {m}_prediction, 2)) AS {m}_mse"
            for m in ("saved", "new")
        )
        decision = (
            store.write("predictions", predictions)
            .selectExpr(
                f"{champion_id}L AS saved_model_id", "count(*) AS n_test", *mse_exprs
            )
            .selectExpr(
                "*",
                f"{n_train}L AS n_train",
                "(new_mse < saved_mse) IS TRUE AS promoted",
            )
        )
        if decision.first().promoted and not registry.holds(f"retrained-{run_id}"):
            registry.adopt(model_tables, champion_id)
            max_model_id = model_tables.models.agg(F.max("model_id")).first()[0]
            registry.save(challenger, f"retrained-{run_id}", after=max_model_id)
        return decision

    decision = store.write_once("decision", evaluate_and_promote).first()
    decision_exprs = (
        f"{decision.n_train}L AS n_train",
        f"{decision.promoted} AS promoted",
    )
    return store.read("predictions").selectExpr("*", *decision_exprs)


def _train_and_score_challenger(
    champion: Model,
    homes: DataFrame,
    listings: DataFrame,
    closings: DataFrame,
    test_fraction: float,
) -> tuple[Model, int, DataFrame]:
    """Return the challenger, its training row count and both models' test set predictions.

    The test set consists of the most recently closed listings.
    """
    closed_listings = filter_labelled(
        combine_listings_and_closings(listings, closings, "inner"), LISTINGS.label
    )
    dated_listings = closed_listings.filter("closed_at IS NOT NULL")
    numbered, row_count = with_row_numbers(
        dated_listings, ["closed_at", "listing_id"], "row_no"
    )
    n_train_listings = row_count - ceil(row_count * Fraction(str(test_fraction)))

    # Home and listing IDs can collide, so prefix each key with its source.
    columns = (*HOMES.features, HOMES.label)
    labelled_homes = filter_labelled(homes, HOMES.label).selectExpr(
        "concat('home', home_id) AS home_id", *columns
    )
    train_listings = numbered.filter(f"row_no < {n_train_listings}")
    train_df = labelled_homes.union(
        train_listings.selectExpr("concat('listing', listing_id)", *columns)
    )
    challenger = fit_labelled(train_df, HOMES, champion.settings)

    test_df = numbered.filter(f"row_no >= {n_train_listings}")
    scored = predict(
        predict(test_df, champion, "saved_prediction"), challenger, "new_prediction"
    )
    predictions = scored.select(
        "listing_id", "sale_price", "saved_prediction", "new_prediction"
    )
    return challenger, labelled_homes.count() + n_train_listings, predictions

from __future__ import annotations

import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.linalg import Vectors
from pyspark.ml.tuning import ParamGridBuilder, TrainValidationSplit

from ridgebeam.ml import BoostedClassifier, BoostedRegressor, FeatureEncoder


@pytest.fixture(scope="module")
def rows(spark):
    return spark.range(0, 240, 1, 2).selectExpr(
        "id", "id % 5 AS x", "nullif(id % 3, 2) AS kind", "double(id % 3) AS label"
    )


@pytest.mark.parametrize(
    "trees",
    [
        lambda: BoostedRegressor(nTrees=1, learningRate=1, regLambda=0),
        lambda: BoostedClassifier(nTrees=2, nClasses=3),
    ],
    ids=["regressor", "classifier"],
)
def test_pipeline_save_and_load_preserves_predictions(rows, tmp_path, trees):
    stages = [FeatureEncoder(numericCols=["x"], categoricalCols=["kind"]), trees()]
    model = Pipeline(stages=stages).fit(rows)
    scored_rows = model.transform(rows).collect()
    assert scored_rows[2].features == Vectors.sparse(4, {0: 0.5, 3: 1})
    assert all(row.prediction == row.label for row in scored_rows)

    model.save(str(tmp_path / "model"))
    assert (
        PipelineModel.load(str(tmp_path / "model")).transform(rows).collect()
        == scored_rows
    )


def test_train_validation_split_tunes_regularisation(rows):
    features_df = VectorAssembler(
        inputCols=["x", "label"], outputCol="features"
    ).transform(rows)
    regressor = BoostedRegressor(nTrees=1, learningRate=1)
    grid = ParamGridBuilder().addGrid(regressor.regAlpha, [1000, 0]).build()
    validator = TrainValidationSplit(
        estimator=regressor, estimatorParamMaps=grid, evaluator=RegressionEvaluator()
    )
    assert validator.fit(features_df).bestModel.getOrDefault("regAlpha") == 0

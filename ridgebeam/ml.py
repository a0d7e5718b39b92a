"""``pyspark.ml`` stages for the encoder and boosted trees, for use in pipelines and validators."""

from __future__ import annotations

from typing import Any, Self

from pyspark.ml import Estimator, Model
from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import VectorUDT
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import (
    HasFeaturesCol,
    HasLabelCol,
    HasPredictionCol,
    HasProbabilityCol,
)
from pyspark.ml.util import (
    DefaultParamsReadable,
    DefaultParamsReader,
    DefaultParamsWritable,
    DefaultParamsWriter,
)
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, expr, transform, unwrap_udt

from ridgebeam.boosting.bins import MAX_BINS
from ridgebeam.boosting.booster import train
from ridgebeam.boosting.forest import Forest
from ridgebeam.boosting.objectives import SQUARED_ERROR, CrossEntropy, Objective
from ridgebeam.boosting.settings import Settings
from ridgebeam.functions import scores, sql
from ridgebeam.operators.encoding import Encoder
from ridgebeam.operators.scoring import predict_vectors
from ridgebeam.roles import Roles


def to_ml_vectors(df: DataFrame, n_features: int, output_col: str) -> DataFrame:
    """Replace ``slots`` and ``feature_values`` with an MLlib sparse vector column."""
    struct_expr = f"(0Y AS type, {n_features} AS size, slots AS indices, feature_values AS values)"
    # SQL can build the struct but can't cast it to VectorUDT, so use an identity Arrow UDF.
    to_vector = arrow_udf(lambda fields: fields, VectorUDT())
    return df.withColumn(output_col, to_vector(expr(struct_expr))).drop(
        "slots", "feature_values"
    )


def from_ml_vectors(df: DataFrame, input_col: str) -> DataFrame:
    """Add ``slots`` and ``feature_values`` from a column of dense or sparse MLlib vectors."""
    fields = unwrap_udt(sql.quoted(input_col))
    dense_slots = transform(fields["values"], lambda _, slot: slot)
    return df.withColumns(
        {
            "slots": coalesce(fields["indices"], dense_slots),
            "feature_values": fields["values"],
        }
    )


def _make_param(name: str, doc: str, converter: Any) -> Param:
    return Param(Params._dummy(), name, doc, converter)


class _Stage(HasFeaturesCol, HasLabelCol, DefaultParamsReadable, DefaultParamsWritable):
    """Base class for pipeline stages that take their params as keyword arguments."""

    def __init__(self, **params: Any) -> None:
        super().__init__()
        self._set(**params)


class _FittedStage(_Stage, Model):
    """Base class for models that are persisted as their params plus one table."""

    def table(self, spark: SparkSession) -> DataFrame:
        raise NotImplementedError

    def restore(self, model_df: DataFrame) -> Self:
        raise NotImplementedError

    def write(self) -> _TableWriter:
        return _TableWriter(self)

    @classmethod
    def read(cls) -> _TableReader:
        return _TableReader(cls)


class _TableWriter(DefaultParamsWriter):
    def saveImpl(self, path: str) -> None:
        self.instance.table(self.sparkSession).write.parquet(f"{path}/data")
        super().saveImpl(path)


class _TableReader(DefaultParamsReader):
    def load(self, path: str) -> _FittedStage:
        return (
            super().load(path).restore(self.sparkSession.read.parquet(f"{path}/data"))
        )


class _EncoderParams(_Stage):
    keyCol = _make_param(
        "keyCol", "column that identifies a row", TypeConverters.toString
    )
    numericCols = _make_param(
        "numericCols", "columns to fill and scale", TypeConverters.toListString
    )
    categoricalCols = _make_param(
        "categoricalCols", "columns to one-hot", TypeConverters.toListString
    )

    def __init__(self, **params: Any) -> None:
        super().__init__(**params)
        self._setDefault(keyCol="id", numericCols=[], categoricalCols=[])

    def _roles(self) -> Roles:
        param_names = ("keyCol", "numericCols", "categoricalCols", "labelCol")
        return Roles(*map(self.getOrDefault, param_names))


class FeatureEncoder(_EncoderParams, Estimator):
    """Estimator that learns numeric ranges and categorical levels.

    See :mod:`ridgebeam.operators.encoding` for the slot order.
    """

    def _fit(self, dataset: DataFrame) -> FeatureEncoderModel:
        feature_map = Encoder.fit(dataset, self._roles()).feature_map
        return self._copyValues(FeatureEncoderModel()).restore(feature_map)


class FeatureEncoderModel(_EncoderParams, _FittedStage):
    """Adds a sparse vector column of scaled numeric and one-hot encoded features."""

    encoder: Encoder

    def table(self, spark: SparkSession) -> DataFrame:
        return self.encoder.feature_map

    def restore(self, model_df: DataFrame) -> Self:
        self.encoder = Encoder.from_map(model_df, self._roles())
        return self

    def _transform(self, dataset: DataFrame) -> DataFrame:
        vectors_df = self.encoder.encode(dataset)
        return to_ml_vectors(vectors_df, self.encoder.width, self.getFeaturesCol())


# Maps each ML param name to the corresponding Settings field.
_PARAM_TO_SETTING = {
    "nTrees": "n_trees",
    "maxDepth": "max_depth",
    "learningRate": "learning_rate",
    "regAlpha": "reg_alpha",
    "regLambda": "reg_lambda",
    "baseScore": "base_score",
    "minSplitGain": "min_split_gain",
    "minChildWeight": "min_child_weight",
    "subsample": "subsample",
    "seed": "seed",
}


class _TreeParams(_Stage, HasPredictionCol):
    nTrees = _make_param("nTrees", "number of trees per output", TypeConverters.toInt)
    maxDepth = _make_param("maxDepth", "most splits on a path", TypeConverters.toInt)
    learningRate = _make_param(
        "learningRate", "factor on every leaf value", TypeConverters.toFloat
    )
    regAlpha = _make_param(
        "regAlpha", "L1 penalty on leaf values", TypeConverters.toFloat
    )
    regLambda = _make_param(
        "regLambda", "L2 penalty on leaf values", TypeConverters.toFloat
    )
    baseScore = _make_param(
        "baseScore", "prediction before the first tree", TypeConverters.toFloat
    )
    minSplitGain = _make_param(
        "minSplitGain", "gain that a split must exceed", TypeConverters.toFloat
    )
    minChildWeight = _make_param(
        "minChildWeight", "least curvature per child", TypeConverters.toFloat
    )
    subsample = _make_param(
        "subsample", "share of the rows per tree", TypeConverters.toFloat
    )
    seed = _make_param("seed", "seed of the rows drawn per tree", TypeConverters.toInt)
    maxBins = _make_param(
        "maxBins", "most candidate splits per slot and sign", TypeConverters.toInt
    )

    def __init__(self, **params: Any) -> None:
        super().__init__(**params)
        defaults = {
            param: getattr(Settings, field)
            for param, field in _PARAM_TO_SETTING.items()
        }
        self._setDefault(maxBins=MAX_BINS, **defaults)

    def _objective(self) -> Objective:
        return SQUARED_ERROR

    def _trained[M: _TreeModel](self, model: M, dataset: DataFrame) -> M:
        settings = Settings(
            **{
                field: self.getOrDefault(param)
                for param, field in _PARAM_TO_SETTING.items()
            }
        )
        train_df = from_ml_vectors(dataset, self.getFeaturesCol()).select(
            col(self.getLabelCol()).alias("label"), "slots", "feature_values"
        )
        model.forest = train(
            train_df, settings, self._objective(), self.getOrDefault("maxBins")
        )
        return self._copyValues(model)


class _ClassParams(_TreeParams, HasProbabilityCol):
    nClasses = _make_param(
        "nClasses", "number of classes, which count from 0", TypeConverters.toInt
    )

    def __init__(self, **params: Any) -> None:
        super().__init__(**params)
        self._setDefault(nClasses=2)

    def _objective(self) -> Objective:
        return CrossEntropy(self.getOrDefault("nClasses"))


class _TreeModel(_TreeParams, _FittedStage):
    forest: Forest

    def table(self, spark: SparkSession) -> DataFrame:
        """Return a DataFrame with one row per split or leaf node."""
        return spark.createDataFrame(self.forest.nodes)

    def restore(self, model_df: DataFrame) -> Self:
        self.forest = Forest.of(
            model_df.toArrow(), self.getOrDefault("baseScore"), self._objective()
        )
        return self

    def _scored(self, dataset: DataFrame, output_col: str) -> DataFrame:
        vectors_df = from_ml_vectors(dataset, self.getFeaturesCol())
        return predict_vectors(vectors_df, self.forest, output_col).drop(
            "slots", "feature_values"
        )


class BoostedRegressor(_TreeParams, Estimator):
    """Gradient-boosted tree regressor with squared-error loss.

    See :class:`ridgebeam.boosting.settings.Settings` for details on the hyperparameters.
    """

    def _fit(self, dataset: DataFrame) -> BoostedRegressionModel:
        return self._trained(BoostedRegressionModel(), dataset)


class BoostedRegressionModel(_TreeModel):
    """Fitted regressor that adds a prediction column."""

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return self._scored(dataset, self.getPredictionCol())


class BoostedClassifier(_ClassParams, Estimator):
    """Gradient-boosted trees for binary or multiclass classification."""

    def _fit(self, dataset: DataFrame) -> BoostedClassificationModel:
        return self._trained(BoostedClassificationModel(), dataset)


class BoostedClassificationModel(_ClassParams, _TreeModel):
    """Fitted classifier that adds a class probability vector and the predicted class."""

    def _transform(self, dataset: DataFrame) -> DataFrame:
        output_cols = {
            self.getProbabilityCol(): array_to_vector("_chances"),
            self.getPredictionCol(): expr(scores.top_index("_chances")).cast("double"),
        }
        return (
            self._scored(dataset, "_chances").withColumns(output_cols).drop("_chances")
        )

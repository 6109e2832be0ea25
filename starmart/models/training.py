"""Shared pipeline for the trip models: train on earlier months, then score the latest month."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.ml import Estimator, Model, Pipeline, PipelineModel
from pyspark.ml.classification import Classifier
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import asinh, avg, col, count, greatest, least, lit, rint

from starmart.errors import BadSourceError, ConvergenceError
from starmart.operators.joins import lookup_join
from starmart.schema import PERIOD, ROUTE
from starmart.storage import checkpoint_frame

_CATEGORY_SLOTS = 512


@dataclass(frozen=True)
class ModelSpec:
    """The label, features and MLlib estimator that define a model.

    Numeric features (``numbers``) must be finite and should be no more granular than the model
    needs. Categorical features (``categories``) are hashed into a fixed number of buckets, so they
    need no fitted index and tolerate null or unseen values.
    """

    estimator: Estimator
    label: Column
    numbers: Mapping[str, Column]
    categories: Mapping[str, Column] = field(default_factory=dict)

    def train(self, trips: DataFrame, path: str) -> None:
        """Fit the model on ``trips`` and save it to ``path``, overwriting any existing model."""
        stages, feature_cols = [], list(self.numbers)
        if self.categories:
            hasher = FeatureHasher(numFeatures=_CATEGORY_SLOTS, outputCol="categories")
            stages.append(hasher.setInputCols(list(self.categories)))
            feature_cols.append("categories")
        stages.append(VectorAssembler(inputCols=feature_cols, outputCol="features"))
        stages.append(self.estimator.copy().setWeightCol("weight"))

        examples = checkpoint_frame(self._weighted_examples(trips))
        if examples.isEmpty():
            raise BadSourceError("There are no trips to learn from")
        pipeline_model = Pipeline(stages=stages).fit(examples)
        _require_converged(pipeline_model.stages[-1])
        pipeline_model.write().overwrite().save(path)

    def score(self, trips: DataFrame, path: str) -> DataFrame:
        """Load the model from ``path`` and add its output columns to ``trips``."""
        return PipelineModel.load(path).transform(trips.withColumns(self._inputs()))

    def score_month(self, trips: DataFrame, period: str, path: str) -> DataFrame:
        """Train on the months before ``period`` and score the trips in ``period``."""
        self.train(trips.where(col(PERIOD) < period), path)
        return self.score(trips.where(col(PERIOD) == period), path)

    def _inputs(self) -> dict[str, Column]:
        categorical = {
            name: value.cast("string") for name, value in self.categories.items()
        }
        return {**self.numbers, **categorical}

    def _weighted_examples(self, trips: DataFrame) -> DataFrame:
        """Aggregate trips with identical features into one example weighted by trip count.

        Every trip contributes, but MLlib iterates over a table whose size stays bounded as trip
        volume grows. Classifiers also group by label; least squares needs only the mean label.
        """
        features = self._inputs()
        labelled = trips.withColumns({**features, "label": self.label.cast("double")})
        weight = count("*").alias("weight")
        if isinstance(self.estimator, Classifier):
            return labelled.groupBy(*features, "label").agg(weight)
        return labelled.groupBy(*features).agg(avg("label").alias("label"), weight)


def _require_converged(model: Model) -> None:
    if (
        model.hasParam("maxIter")
        and model.summary.totalIterations >= model.getMaxIter()
    ):
        raise ConvergenceError(
            f"The model has not converged after {model.getMaxIter()} passes"
        )


def with_zone_features(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Add ``pickup_borough``, ``pickup_service``, ``dropoff_borough`` and ``dropoff_service``."""
    for role, join_key in zip(("pickup", "dropoff"), ROUTE):
        zone_lookup = zones.select("LocationID", "Borough", "service_zone")
        trips = lookup_join(
            trips,
            zone_lookup.toDF(join_key, f"{role}_borough", f"{role}_service"),
            [join_key],
        )
    return trips


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp ``value`` to ``[low, high]``; null maps to ``low``."""
    return least(greatest(value, lit(low)), lit(high)).cast("double")


def signed_log_bucket(value: Column, step: float) -> Column:
    """Apply a signed, log-like transform (asinh) and round to the nearest multiple of ``step``."""
    return rint(asinh(value) / step) * step

"""Fit a Spark ML pipeline, save it, and score with the reloaded model."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    greatest,
    least,
    lit,
    percentile_approx,
)

from tramlake.functions.measures import zero_if_null
from tramlake.storage.workspace import create_work_folder

TRAINING_CUTOFF = date(2025, 1, 1)
NUM_HASH_FEATURES = 512


@dataclass(frozen=True)
class FeatureSpec:
    """A model's input features. Numeric nulls become 0, and categorical nulls form a category.

    Categorical features are hashed, so values unseen in training need no special handling.
    ``hash_slots`` should be several times the number of distinct values.
    """

    numbers: Mapping[str, Column]
    categories: Mapping[str, Column]
    hash_slots: int = NUM_HASH_FEATURES

    def added_to(self, df: DataFrame) -> DataFrame:
        """Add one column per numeric feature and a ``tokens`` array of the categorical features."""
        numeric_cols = {
            name: zero_if_null(value.cast("double"))
            for name, value in self.numbers.items()
        }
        tokens = [
            concat_ws("=", lit(name), value) for name, value in self.categories.items()
        ]
        return df.withColumns({**numeric_cols, "tokens": array(*tokens)})

    def pipeline(self, estimator: Estimator) -> Pipeline:
        """Build a pipeline of feature hashing, vector assembly and ``estimator``."""
        hashing_tf = HashingTF(
            inputCol="tokens", outputCol="hashed", numFeatures=self.hash_slots
        )
        assembler = VectorAssembler(
            inputCols=[*self.numbers, "hashed"], outputCol="features"
        )
        return Pipeline(stages=[hashing_tf, assembler, estimator])


@dataclass(frozen=True)
class FeatureStats:
    """The median and clipping bounds of a numeric feature in the training data."""

    low: float = 0.0
    median: float = 0.0
    high: float = 0.0

    @classmethod
    def of(
        cls, train_df: DataFrame, *columns: Column, tail: float = 0.01
    ) -> list[FeatureStats]:
        """Compute each column's approximate median and its ``tail`` and ``1 - tail`` quantiles."""
        probabilities = [tail, 0.5, 1 - tail]
        quantiles_df = train_df.agg(
            *(percentile_approx(c.cast("double"), probabilities) for c in columns)
        )
        return [cls(*quantiles or ()) for quantiles in quantiles_df.first()]

    @property
    def width(self) -> float:
        """The distance between the bounds, or 1 if they are equal."""
        return self.high - self.low or 1.0

    def clip(self, value: Column) -> Column:
        """Clip ``value`` to the bounds, imputing nulls with the midpoint of the range."""
        imputed = coalesce(value, lit((self.low + self.high) / 2))
        return greatest(least(imputed, lit(self.high)), lit(self.low))


def with_estimate(
    df: DataFrame, train_df: DataFrame, features: FeatureSpec, model_dir: str | None
) -> DataFrame:
    """Add a ridge regression ``estimate`` of ``label``, or 0 if there is no training data.

    ``label`` should be scaled to a range of about 1.
    """
    if train_df.isEmpty():
        return df.withColumn("estimate", lit(0.0))
    estimator = LinearRegression(
        solver="normal", regParam=0.005, predictionCol="estimate"
    )
    return _fit_and_score(df, train_df, features, estimator, model_dir)


def with_probability(
    df: DataFrame, train_df: DataFrame, features: FeatureSpec, model_dir: str | None
) -> DataFrame:
    """Add the logistic regression ``probability`` that ``label`` is true.

    The probability is 0.5 if there is no training data.
    """
    if train_df.isEmpty():
        return df.withColumn("probability", lit(0.5))
    estimator = LogisticRegression(family="binomial", regParam=0.01, tol=1e-4)
    scored_df = _fit_and_score(df, train_df, features, estimator, model_dir)
    return scored_df.withColumn("probability", vector_to_array(col("probability"))[1])


def _fit_and_score(
    df: DataFrame,
    train_df: DataFrame,
    features: FeatureSpec,
    estimator: Estimator,
    model_dir: str | None,
) -> DataFrame:
    """Fit and save the pipeline, then reload it to score ``df``.

    ``model_dir`` must not exist yet: a saved model is never overwritten.
    """
    model_dir = model_dir or f"{create_work_folder(df.sparkSession, 'model')}/pipeline"
    train_features_df = features.added_to(train_df).withColumn(
        "label", col("label").cast("double")
    )
    features.pipeline(estimator).fit(train_features_df).save(model_dir)
    return PipelineModel.load(model_dir).transform(features.added_to(df))

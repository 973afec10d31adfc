"""Logistic regression shared by the classifier and the forecast."""

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cotravel.scratch import materialize

_REG_PARAM = 0.003
_SCORE_DIGITS = 6


def fit(examples: DataFrame, feature_cols: Sequence[str], model_path: str) -> None:
    """Fit a binary classifier for ``label`` and save it to ``model_path``, which must not exist.

    One all-zero example per class acts as a prior, so the model is defined even when the training
    set is empty or contains only one class.
    """
    zero_features = (F.lit(0.0).alias(name) for name in feature_cols)
    prior = examples.sparkSession.range(0, 2, 1, 1).select(
        F.col("id").alias("label"), *zero_features
    )
    stages = [
        VectorAssembler(inputCols=list(feature_cols), outputCol="features"),
        LogisticRegression(family="binomial", regParam=_REG_PARAM, maxIter=25),
    ]
    training = materialize(examples.select("label", *feature_cols).unionByName(prior))
    Pipeline(stages=stages).fit(training).save(model_path)


def score(df: DataFrame, model_path: str) -> DataFrame:
    """Add the probability of label 1 as ``score``, rounded to remove summation-order noise."""
    probability = F.round(vector_to_array("probability")[1], _SCORE_DIGITS)
    scored = PipelineModel.load(model_path).transform(df)
    return scored.select(*df.columns, probability.alias("score"))

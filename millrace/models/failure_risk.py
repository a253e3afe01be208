"""Predict whether a message's first delivery will fail, using only message features."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.operators.attempts import is_completed, is_failure
from millrace.operators.transform import normalize, filter_and_validate
from millrace.schemas import ATTEMPT_ORDER
from millrace.scratch import materialize
from millrace.settings import DEFAULT_RULES, EventRules

# Feature hashing keeps the model size fixed regardless of the number of streams and sources.
HASHED_FEATURES = 2**15

# L2 regularization strength, expressed as an equivalent number of training messages.
PRIOR_STRENGTH = 2.0

DEFAULT_PROBABILITY = 0.5

_FEATURES = {
    "f_type": "event_type",
    "f_source": "source",
    "f_stream": "stream_name",
    "f_screening": "outcome",
    "f_size": "floor(log2(length(data) + 1))",
    "f_braced": "startswith(data, '{') AND endswith(data, '}')",
}


def _with_features(messages: DataFrame, rules: EventRules) -> DataFrame:
    features = {
        name: F.expr(f"coalesce(string({expr}), '(absent)')")
        for name, expr in _FEATURES.items()
    }
    return filter_and_validate(normalize(messages, rules), rules).withColumns(features)


def _hash_features(df: DataFrame) -> DataFrame:
    hasher = FeatureHasher(
        inputCols=list(_FEATURES), outputCol="features", numFeatures=HASHED_FEATURES
    )
    return hasher.transform(df)


def label_first_attempts(attempts: DataFrame) -> DataFrame:
    """Label each message with whether its first completed attempt ``failed``."""
    first_attempt = F.min(F.struct(*ATTEMPT_ORDER, is_failure().alias("failed")))
    return (
        attempts.filter(is_completed())
        .groupBy("msg_id")
        .agg(first_attempt["failed"].alias("failed"))
    )


def train(
    labelled: DataFrame, path: str, rules: EventRules = DEFAULT_RULES
) -> LogisticRegressionModel | None:
    """Fit a model on messages with a ``failed`` label and save it to ``path``. Return None if there are none.

    Messages with identical features and label are pre-aggregated, so each iteration scans only the weighted rows.
    """
    label = F.col("failed").cast("double").alias("label")
    examples = materialize(
        _with_features(labelled, rules).groupBy(*_FEATURES, label).count(), "examples"
    )
    (num_messages,) = examples.agg(F.sum("count")).first()
    if not num_messages:
        return None
    regression = LogisticRegression(
        weightCol="count",
        family="binomial",
        regParam=PRIOR_STRENGTH / num_messages,
        standardization=False,
        maxIter=30,
    )
    regression.fit(_hash_features(examples)).save(path)
    return LogisticRegressionModel.load(path)


def score(
    messages: DataFrame,
    model: LogisticRegressionModel | None,
    rules: EventRules = DEFAULT_RULES,
) -> DataFrame:
    """Add each message's ``failure_probability``."""
    if model is None:
        return messages.withColumn("failure_probability", F.lit(DEFAULT_PROBABILITY))
    probability = vector_to_array(F.col("probability"))[1].alias("failure_probability")
    return model.transform(_hash_features(_with_features(messages, rules))).select(
        *messages.columns, probability
    )

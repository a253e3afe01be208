"""Toxicity scores from gradient-boosted trees over dense features, with isotonic calibration.

Features use both fixed word lists and lexicons learned from the labels. Each labelled text contributes positive
or negative evidence to its words and stems. Training features are computed leave-one-out: a text's own
contribution is subtracted to avoid target leakage, so the lexicons behave as they will on unseen texts.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.llm.batches import (
    run_starts,
    broadcast_model,
    text_chunks,
    with_computed_columns,
)
from millrace.llm.documents import unused_column_name, text_or_empty, uniform
from millrace.llm.minhash import sorted_shingle_hashes
from millrace.llm.toxic_features import (
    EVIDENCE_THRESHOLDS,
    NormalizedTexts,
    build_lexicon,
    extract_dense_features,
)
from millrace.operators.skew import top_n_per_key
from millrace.scratch import materialize

_CALIBRATION_FRACTION = 0.25
_MIN_CALIBRATION_EXAMPLES_PER_LABEL = 20
_EXAMPLES_PER_TASK = 10_000
_DEDUP_SHINGLE_WORDS = 10

# Calibration is a step function. Blending in the raw score at this weight preserves ranking within a step.
_TIE_BREAK_WEIGHT = 0.01


@dataclass(frozen=True)
class ToxicityTrainingConfig:
    """Settings to train on the full texts of up to ``max_examples`` labelled ids and learn up to ``max_lexicon`` words.

    ``toxic_odds_ratio`` is the assumed factor by which a toxic word increases the odds that its text is toxic.
    """

    max_examples: int = 40_000
    max_lexicon: int = 200_000
    toxic_odds_ratio: float = 50.0
    trees: int = 30
    depth: int = 2
    step: float = 0.5


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted toxicity model. Unless trained on both classes, it has no trees and always predicts ``base_rate``."""

    base_rate: float
    lexicon: pd.DataFrame | None = None
    trees: GBTClassificationModel | None = None
    calibration: IsotonicRegressionModel | None = None


def _build_training_examples(
    docs: DataFrame, labels: DataFrame, limit: int
) -> DataFrame:
    """Return a deduplicated sample of texts with their ``label``. Ids with conflicting labels are treated as toxic.

    Near-duplicates would inflate their words' evidence. They usually share a minimum shingle hash, so dedupe on it.
    """
    labels = labels.where(F.col("toxic").isNotNull()).select(
        "doc_id", (F.col("toxic").cast("int") > 0).alias("label")
    )
    doc_labels = (
        labels.groupBy("doc_id")
        .agg(F.max("label").alias("label"))
        .join(docs.select("doc_id"), "doc_id", "semi")
    )
    sample = doc_labels.orderBy(F.xxhash64("doc_id")).limit(limit)
    texts = docs.select("doc_id", text_or_empty().alias("text")).join(
        F.broadcast(sample), "doc_id"
    )
    dedup_key = sorted_shingle_hashes(F.col("text"), _DEDUP_SHINGLE_WORDS)[0].alias(
        "family"
    )
    texts = texts.select("text", F.col("label").cast("double"), dedup_key)
    return materialize(
        top_n_per_key(texts, ["label", "family"], ["text"], 1).drop("family"),
        "toxicity-examples",
    )


def _compute_word_evidence(examples: DataFrame) -> DataFrame:
    """Return ``(key, evidence)`` for each word and stem, summed over the examples that contain it."""

    def sum_evidence(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in text_chunks(batches, 2**22):
            normalized = NormalizedTexts.of(chunk["text"])
            key_idx, keys = pd.factorize(np.concatenate(normalized.keys()))
            pairs = np.sort(
                key_idx * len(chunk) + np.tile(normalized.words.owners(), 2)
            )
            key_idx, text_idx = np.divmod(pairs[run_starts(pairs)], len(chunk))
            evidence = np.bincount(
                key_idx, chunk["evidence"].to_numpy()[text_idx]
            ).astype(float)
            yield pa.record_batch({"key": keys, "evidence": evidence})

    partial_sums = examples.select("text", "evidence").mapInArrow(
        sum_evidence, "key bigint, evidence double"
    )
    return partial_sums.groupBy("key").agg(
        F.round(F.sum("evidence"), 6).alias("evidence")
    )


def _with_features(
    df: DataFrame, output_col: str, lexicon: pd.DataFrame, own_evidence: Column
) -> DataFrame:
    broadcast_lexicon = broadcast_model(df.sparkSession, lexicon)

    def compute_features(texts: pa.Array, evidence: pa.Array) -> list:
        return [
            list(
                extract_dense_features(
                    texts, broadcast_lexicon.value, evidence.to_numpy()
                )
            )
        ]

    df = with_computed_columns(
        df,
        f"{output_col} array<double>",
        compute_features,
        text_or_empty(),
        own_evidence,
    )
    return df.withColumn(output_col, array_to_vector(output_col))


def _predict_probability(
    df: DataFrame, col_name: str, gbt: GBTClassificationModel
) -> DataFrame:
    """Replace the feature vector in ``col_name`` with the predicted probability of the toxic class."""
    prob_col = unused_column_name(df, "odds")
    params = {
        gbt.featuresCol: col_name,
        gbt.probabilityCol: prob_col,
        gbt.rawPredictionCol: "",
        gbt.predictionCol: "",
    }
    return (
        gbt.transform(df, params)
        .withColumn(col_name, vector_to_array(prob_col)[1])
        .drop(prob_col)
    )


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    config: ToxicityTrainingConfig = ToxicityTrainingConfig(),
) -> ToxicityModel:
    """Fit a model on the documents in ``labels (doc_id, toxic)``. Null labels and unknown ids are ignored.

    A quarter of the examples is held out for calibration, unless either class has too few examples.
    """
    examples = _build_training_examples(docs, labels, config.max_examples)
    sizes = examples.groupBy("label").agg(
        F.count("*").alias("texts"), F.sum(F.length("text") + 1).alias("chars")
    )
    sizes = sorted(sizes.collect())
    if len(sizes) < 2:
        return ToxicityModel(sizes[0].label if sizes else 0.0)
    clean, toxic = sizes

    prior_odds = toxic.chars / clean.chars
    odds_ratio = config.toxic_odds_ratio
    clean_evidence = math.log((1 + prior_odds) / (1 + prior_odds * odds_ratio))
    examples = examples.withColumn(
        "evidence", clean_evidence + F.col("label") * math.log(odds_ratio)
    )
    terms = _compute_word_evidence(examples).where(
        F.col("evidence") >= min(EVIDENCE_THRESHOLDS.values()) + clean_evidence
    )
    terms = terms.orderBy(F.desc("evidence"), "key").limit(config.max_lexicon).toArrow()
    lexicon = build_lexicon(
        pd.Series(terms["evidence"].to_numpy(), terms["key"].to_numpy())
    )

    features = _with_features(examples, "features", lexicon, F.col("evidence"))
    features = features.select("features", "label", uniform("text").alias("turn"))
    num_partitions = math.ceil((clean.texts + toxic.texts) / _EXAMPLES_PER_TASK)
    features = materialize(
        features.repartition(num_partitions).sortWithinPartitions("turn"),
        "toxicity-features",
    )
    training_set = calibration_set = features
    if (
        min(clean.texts, toxic.texts) * _CALIBRATION_FRACTION
        >= _MIN_CALIBRATION_EXAMPLES_PER_LABEL
    ):
        is_holdout = F.col("turn") < _CALIBRATION_FRACTION
        training_set = features.where(~is_holdout)
        calibration_set = features.where(is_holdout)
    gbt = GBTClassifier(
        maxIter=config.trees, maxDepth=config.depth, stepSize=config.step, seed=1
    )
    # The lexicons overlap heavily. Subsampling features at each split makes the trees use all of them.
    trees = gbt.setParams(
        featureSubsetStrategy="onethird", minInstancesPerNode=5, maxBins=128
    ).fit(training_set)
    # Most examples share a few distinct scores, so aggregate by score before isotonic regression sorts them.
    rates = _predict_probability(calibration_set, "features", trees).groupBy("features")
    rates = rates.agg(F.avg("label").alias("label"), F.count("*").alias("examples"))
    calibration = IsotonicRegression(weightCol="examples").fit(
        rates.coalesce(num_partitions)
    )
    return ToxicityModel(
        toxic.texts / (clean.texts + toxic.texts), lexicon, trees, calibration
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score``, the probability that a row's full ``text`` is toxic. No other column is read.

    Null text is scored as an empty string, whose features are all zero.
    """
    if model.trees is None:
        return docs.withColumn("score", F.lit(model.base_rate))
    raw = unused_column_name(docs, "raw")
    calibrated = unused_column_name(docs, "calibrated")
    scored = _predict_probability(
        _with_features(docs, raw, model.lexicon, F.lit(0.0)), raw, model.trees
    )
    calibration = model.calibration
    scored = calibration.transform(
        scored, {calibration.featuresCol: raw, calibration.predictionCol: calibrated}
    )
    score = (1 - _TIE_BREAK_WEIGHT) * F.col(calibrated) + _TIE_BREAK_WEIGHT * F.col(raw)
    return scored.withColumn("score", score).drop(raw, calibrated)

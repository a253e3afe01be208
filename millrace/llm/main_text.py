"""Extract the main content of web pages.

A decision tree classifies each text block using its structural features and those of its neighbours.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.ml.classification import (
    DecisionTreeClassificationModel,
    DecisionTreeClassifier,
)
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.llm.batches import with_computed_columns
from millrace.llm.documents import unused_column_name, text_or_empty
from millrace.llm.html_blocks import FEATURES, extract_text_blocks
from millrace.llm.html_layouts import generate_labelled_blocks

_SPLIT = re.compile(r"If \(feature (\d+) <= (\S+)\)")


def default_training_examples(spark: SparkSession) -> DataFrame:
    """Return the built-in training set of labelled blocks. Use ``with_blocks`` to build custom examples."""
    examples = pd.DataFrame(
        generate_labelled_blocks(), columns=["is_main", *FEATURES], dtype=float
    )
    return spark.createDataFrame(pa.Table.from_pandas(examples)).coalesce(1)


def fit_block_classifier(
    examples: DataFrame, max_depth: int = 7
) -> DecisionTreeClassificationModel:
    """Fit a decision tree on a small DataFrame with an ``is_main`` label and one column per block feature."""
    features = array_to_vector(F.array(*FEATURES).cast("array<double>"))
    examples = examples.select(
        features.alias("features"), F.col("is_main").cast("double").alias("label")
    )
    return DecisionTreeClassifier(
        maxDepth=max_depth, maxBins=128, minInstancesPerNode=8, seed=1
    ).fit(examples)


def with_blocks(pages: DataFrame, output_col: str = "blocks") -> DataFrame:
    """Add an array column of the text blocks in each row's ``html``, each with its ``text`` and features."""
    output_schema = f"{output_col} array<struct<text string, {', '.join(f'{feature} double' for feature in FEATURES)}>>"
    html = text_or_empty("html")
    return with_computed_columns(
        pages,
        output_schema,
        lambda chunk: [[extract_text_blocks(page) for page in chunk.to_pylist()]],
        html,
    )


def _is_main(block: Column, rules: Iterator[str]) -> Column:
    """Compile a tree's debug-string rules into a Column expression that classifies blocks without exploding them."""
    rule = next(rules)
    if not (split := _SPLIT.search(rule)):
        return F.lit(rule.endswith("1.0"))
    left_branch = _is_main(block, rules)
    return F.when(
        block[FEATURES[int(split[1])]] <= float(split[2]), left_branch
    ).otherwise(_is_main(block, rules))


def extract_main_text(
    pages: DataFrame, classifier: DecisionTreeClassificationModel
) -> DataFrame:
    """Add a ``text`` column with the main-content blocks of the full ``html``, separated by blank lines.

    A page that is null, empty or has no main content yields an empty string. Malformed HTML is parsed on a
    best-effort basis. Rows are processed independently, so no shuffle or id column is required.
    """
    rules = [
        line
        for line in classifier.toDebugString.splitlines()
        if line.lstrip().startswith(("If", "Predict"))
    ]
    blocks_col = unused_column_name(pages, "blocks")
    main_blocks = F.filter(blocks_col, lambda block: _is_main(block, iter(rules)))
    return (
        with_blocks(pages, blocks_col)
        .withColumn("text", F.array_join(main_blocks["text"], "\n\n"))
        .drop(blocks_col)
    )

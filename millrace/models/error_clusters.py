"""Cluster free-text errors by their likely cause.

Errors are first normalized to *templates*, without stack frames, numbers, addresses and quoted values.
This misses variables that are plain words, such as pool or field names, so templates that differ by
one word are linked in a graph, and each connected component forms a cluster.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.operators.attempts import deduplicate_attempts, ended_at, is_failure
from millrace.operators.graph import connected_components, relabel
from millrace.operators.skew import with_group_totals
from millrace.scratch import materialize

# In shorter templates, a single word carries too much meaning to be treated as a variable.
MIN_WORDS_FOR_FUZZY_MATCH = 5

_STACK_FRAME_PATTERN = r"(?<=\n)[ \t].*+|Traceback \(most recent call last\):"
_VARIABLE_PATTERN = r"""(?<!\S)(?:"[^"\n]*+"|'[^'\n]*+')|(?<![^\s(\[=])[^\s\d()\[\]=]*+\d[^\s()\[\],;]*+"""


def extract_template(message: Column) -> Column:
    """Lowercase the full error message, strip its stack frames and mask variable values with ``#``."""
    text = F.regexp_replace(F.coalesce(message, F.lit("")), _STACK_FRAME_PATTERN, "")
    masked = F.regexp_replace(F.lower(text), _VARIABLE_PATTERN, "#")
    return F.trim(F.regexp_replace(masked, r"\s+", " "))


def extract_errors(attempts: DataFrame, dead_letters: DataFrame) -> DataFrame:
    """Return the ``template`` and timestamp (``at``) of each failed attempt and dead-letter entry."""
    template = extract_template(F.col("error_message")).alias("template")
    failures = deduplicate_attempts(
        attempts.filter(is_failure()), template, ended_at().alias("at")
    )
    entries = dead_letters.select(
        "dlq_id", template, F.col("dead_lettered_at").alias("at")
    )
    return failures.unionByName(entries, allowMissingColumns=True)


def _build_similarity_edges(templates: DataFrame) -> DataFrame:
    """Build edges between templates that differ by one word, avoiding an all-pairs comparison.

    A template's hash is the XOR of its word hashes, so each leave-one-out hash takes one more XOR.
    """
    variants = (
        templates.select("node", F.split("template", " ").alias("words"))
        .filter(F.size("words") >= MIN_WORDS_FOR_FUZZY_MATCH)
        .withColumn(
            "words", F.transform("words", lambda word, idx: F.xxhash64(idx, word))
        )
        .withColumn(
            "whole",
            F.aggregate(
                "words", F.lit(0).cast("bigint"), lambda acc, x: acc.bitwiseXOR(x)
            ),
        )
        .select("node", "whole", F.explode("words").alias("word"))
        .select("node", F.col("whole").bitwiseXOR(F.col("word")).alias("variant"))
    )
    edges = with_group_totals(
        variants, "variant", "node", {"least": (F.min, F.col("node"))}
    )
    return edges.select("node", "least").toDF("a", "b")


def cluster_errors(errors: DataFrame) -> DataFrame:
    """Return one row per template from ``extract_errors``, with its cluster and the cluster's most common template."""
    template_stats = errors.groupBy("template").agg(
        F.count("attempt_id").alias("failed_attempts"),
        F.count("dlq_id").alias("dead_letters"),
        F.min("at").alias("first_at"),
        F.max("at").alias("last_at"),
    )
    templates = materialize(
        template_stats.withColumn("node", F.md5("template")), "templates"
    )
    components = connected_components(_build_similarity_edges(templates))
    clustered = relabel(
        templates.withColumnRenamed("node", "cluster_id"), "cluster_id", components
    )
    occurrences = F.col("failed_attempts") + F.col("dead_letters")
    aggregations = {
        "main": (F.max, F.struct(occurrences, "template")),
        "cluster_errors": (F.sum, occurrences),
    }
    return with_group_totals(clustered, "cluster_id", "template", aggregations).select(
        "cluster_id",
        F.col("main.template").alias("cluster_label"),
        "cluster_errors",
        *template_stats.columns,
    )

"""Corpus preprocessing pipeline: language filtering, deduplication, benchmark decontamination and tokenization.

Each stage takes a SparkSession, the previous stage's output, and the input table directory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.llm import decontamination, language, pieces, simhash, substrings
from millrace.llm.documents import text_or_empty
from millrace.llm.queries import read_corpus_table
from millrace.scratch import materialize


def _with_row_struct(docs: DataFrame) -> DataFrame:
    """Select the operator inputs and pack all but ``text`` into a ``row`` struct to avoid column name collisions."""
    return docs.select("doc_id", "text", F.struct("*").dropFields("text").alias("row"))


def _restore_columns(docs: DataFrame, filtered_df: DataFrame) -> DataFrame:
    return filtered_df.select(
        *(
            F.col("text") if name == "text" else F.col("row")[name].alias(name)
            for name in docs.columns
        )
    )


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters, or matches none of the languages in ``lang``."""
    identified_df = language.identify_language(
        _with_row_struct(docs), language.fit_language_models(docs)
    )
    return _restore_columns(docs, identified_df.filter("NOT rejected"))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping the document with the lowest ID in each cluster."""
    return simhash.drop_near_duplicates(
        docs, simhash.SimHashConfig(shingle_words=3, radius=2)
    )


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove previously seen passages, update ``n_chars``, and drop documents whose words were all removed."""
    deduped_df = substrings.remove_repeated_passages(
        _with_row_struct(docs), substrings.SubstringDedupConfig(words=20)
    )
    remaining_df = _restore_columns(
        docs,
        deduped_df.filter("n_removed = 0 OR n_removed < n_words").withColumn(
            "text", F.col("kept_text")
        ),
    )
    if "n_chars" not in docs.columns:
        return remaining_df
    return remaining_df.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents contaminated by an item in the ``benchmark`` table. Null and empty texts are kept."""
    flagged_df = decontamination.flag_contaminated(
        _with_row_struct(docs), read_corpus_table(spark, sf_dir, "benchmark")
    )
    return _restore_columns(docs, flagged_df.filter("NOT contaminated"))


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with its SentencePiece ``ids``, token count, and a ``lossless`` round-trip flag.

    Null or empty text produces no token IDs and counts as ``lossless``.
    """
    output_columns = {
        "n_tokens": F.size("ids").cast("bigint"),
        "lossless": F.col("decoded") == text_or_empty(),
    }
    return (
        pieces.round_trip(docs, pieces.PieceModel())
        .withColumns(output_columns)
        .drop("text", "decoded")
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", drop_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("sentencepiece_encoding", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet in the checkpoint directory."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs

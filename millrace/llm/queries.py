"""Queries that apply each operator to a full table. Each takes a SparkSession and the data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.llm import (
    decontamination,
    language,
    licenses,
    main_text,
    minhash,
    pieces,
    simhash,
    substrings,
    suffix_tree,
    toxicity,
)
from millrace.llm.documents import in_fold, text_or_empty
from millrace.llm.neighbours import with_next_values
from millrace.sources.catalog import table_path

# Reference implementation of ``repeated_passages`` in DuckDB SQL, used for testing.
REPEATED_PASSAGES_SQL = r"""
WITH texts AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents
), words AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place, len(words) AS size FROM texts
), windows AS (
    SELECT *, string_agg(word, ' ') OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 19 FOLLOWING
    ) AS passage
    FROM words
), repeats AS (
    SELECT *, place + 19 <= size AND row_number() OVER (PARTITION BY passage ORDER BY doc_id, place) > 1 AS repeats
    FROM windows
), judged AS (
    SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 19 PRECEDING) AS removed FROM repeats
)
SELECT
    doc_id,
    count(word) AS n_words,
    count(word) FILTER (removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM documents LEFT JOIN judged USING (doc_id)
GROUP BY doc_id
"""


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``labels``, ``pages`` or ``benchmark`` table."""
    return spark.read.parquet(table_path(data_dir, name))


def _read_documents(
    spark: SparkSession, data_dir: str, *extra_columns: str
) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents").select(
        "doc_id", "text", *extra_columns
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the minimum id in its connected component (Hamming distance <= 2)."""
    groups = simhash.near_duplicate_groups(
        _read_documents(spark, data_dir),
        simhash.SimHashConfig(shingle_words=3, radius=2),
    )
    return groups.select(
        "doc_id",
        minhash.as_hex(F.array("simhash")).alias("fingerprint"),
        "component_id",
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by a previously seen 20-word window, and hash the remaining text."""
    deduplicated = substrings.remove_repeated_passages(
        _read_documents(spark, data_dir), substrings.SubstringDedupConfig(words=20)
    )
    normalised_text = F.trim(
        F.regexp_replace(
            F.coalesce("kept_text", F.lit("")), r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " "
        )
    )
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalised_text, 256).alias("kept_sha256"),
    )


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each document's MinHash before and after replacing its second half with the next document's start."""
    docs = minhash.with_signature(
        _read_documents(spark, data_dir).withColumn("text", text_or_empty())
    )
    paired = with_next_values(docs, ["text", "signature"]).withColumn(
        "n_chars", F.length("text")
    )
    half_length = F.shiftright("n_chars", 1)
    paired = paired.withColumn(
        "edited",
        F.concat(
            F.left("text", F.col("n_chars") - half_length),
            F.left("next_text", half_length),
        ),
    )
    paired = paired.withColumn("edited_signature", minhash.signature(F.col("edited")))
    return paired.select(
        "doc_id",
        F.col("n_chars").cast("bigint"),
        F.sha2("edited", 256).alias("edited_sha256"),
        minhash.as_hex(F.col("signature")).alias("fingerprint"),
        minhash.as_hex(F.col("edited_signature")).alias("edited_fingerprint"),
        minhash.estimate_jaccard(F.col("signature"), F.col("edited_signature")).alias(
            "near_edited"
        ),
        minhash.estimate_jaccard(F.col("signature"), F.col("next_signature")).alias(
            "near_next"
        ),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify each document's language, holding out one fifth of the documents from training."""
    docs = _read_documents(spark, data_dir, "lang").withColumn(
        "held_out", in_fold(5, 0)
    )
    predictions = language.identify_language(
        docs, language.fit_language_models(docs.filter("NOT held_out"))
    )
    return predictions.select(
        "doc_id", "held_out", "lang_pred", "score", "cross_entropy", "rejected"
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece token count, with digests of the ids and the decoded text."""
    return pieces.round_trip(
        _read_documents(spark, data_dir), pieces.PieceModel()
    ).select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log probability under suffix tree and unigram models trained on six of seven folds."""
    docs = _read_documents(spark, data_dir).withColumn("held_out", in_fold(7, 2))
    model = suffix_tree.fit_word_model(docs.filter("NOT held_out"))
    scored = suffix_tree.score_texts(docs, model).withColumn(
        "train_tokens", F.lit(model.tokens).cast("bigint")
    )
    return scored.select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's toxicity probability, holding out one third of the labels from training."""
    docs = _read_documents(spark, data_dir)
    model = toxicity.fit_toxicity_model(
        docs, read_corpus_table(spark, data_dir, "labels").filter(~in_fold(3, 1))
    )
    return toxicity.score_toxicity(docs, model).select(
        "doc_id",
        in_fold(3, 1).alias("held_out"),
        "score",
        (F.col("score") >= 0.7).cast("int").alias("predicted"),
    )


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    classifier = main_text.fit_block_classifier(
        main_text.default_training_examples(spark)
    )
    articles = main_text.extract_main_text(
        read_corpus_table(spark, data_dir, "pages"), classifier
    )
    return articles.select(
        "page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars")
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag benchmark contamination in each document and report the best-matching benchmark item."""
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    flagged = decontamination.flag_contaminated(
        _read_documents(spark, data_dir), benchmark
    )
    return flagged.select(
        "doc_id", "contaminated", "leaked_items", "item_id", "overlap"
    )


def license_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's best-matching licence, if any, and all licences detected in it."""
    all_licenses = F.array_join(F.array_sort(F.array_distinct("findings.license")), ",")
    scanned = licenses.scan_licenses(_read_documents(spark, data_dir))
    return scanned.select(
        "doc_id", "license", "family", "coverage", all_licenses.alias("all_licenses")
    )

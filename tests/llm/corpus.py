"""Small test corpora and helpers. All text is synthetic."""

from __future__ import annotations

import hashlib
import random
import zlib

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tests.helpers import make_df

DOCS = "doc_id bigint, text string"

SYLLABLES = {
    "ka": ("ka", "to", "mi", "ru", "shi", "no", "ya", "ke", "su", "wa"),
    "el": ("el", "an", "dor", "ith", "lin", "quen", "ar", "wen", "fal", "és"),
    "zh": ("жи", "ра", "ско", "ны", "ве", "дол", "ю", "мир", "ча", "по"),
}

# Output and intermediate column names used by the operators.
CONFLICTING_COLUMNS = (
    *(
        "score",
        "_computed",
        "_key",
        "key",
        "row",
        "_row",
        "_local",
        "_joined",
        "_spans",
        "_found",
        "_salt",
        "_block",
    ),
    *(
        "_is_copy",
        "_raw",
        "_odds",
        "_blocks",
        "simhash",
        "group",
        "count",
        "features",
        "prediction",
        "label",
        "ids",
    ),
    *(
        "n_words",
        "kept_text",
        "rejected",
        "findings",
        "item_id",
        "signature",
        "id",
        "variant",
        "a.b",
    ),
)


def generate_text(rng, num_words, language="ka"):
    """Generate `num_words` random words, with short words occurring most often."""
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.choice((1, 1, 2, 3, 4))))
        for _ in range(num_words)
    )


def edge_case_rows():
    """Return rows covering nulls, blanks, special characters, very long texts, and duplicate rows and IDs."""
    rng = random.Random(1)
    duplicate_text = generate_text(rng, 40)
    return [
        (1, None),
        (2, ""),
        (3, " \t\r\n\x0b\x0c "),
        (4, "one"),
        (5, "😀 \x00 a b İSTANBUL ß ▁x   <s> 1,5"),
        (6, duplicate_text),
        (6, duplicate_text),
        (6, f"{generate_text(rng, 5)} {duplicate_text}"),
        (None, duplicate_text),
        (None, None),
        (-(2**63), f"  {duplicate_text.upper()}\n"),
        (7, generate_text(rng, 120_000)),
        (8, "x" * 40_000),
        (9, "la " * 5_000),
    ]


def make_documents_df(spark, rows, schema=DOCS):
    return make_df(spark, rows, schema).repartition(3)


def add_conflicting_columns(df):
    return df.select(
        "*",
        *(
            F.lit("extra").alias(name)
            for name in CONFLICTING_COLUMNS
            if name not in df.columns
        ),
    )


def read_table_rows(data_dir, name):
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def assign_fold(doc_id, num_folds):
    return zlib.crc32(str(doc_id).encode()) % num_folds


def sha256(text):
    return hashlib.sha256(text.encode() if isinstance(text, str) else text).hexdigest()


def collect_sorted_tuples(df, *columns):
    """Collect the given columns as tuples, sorted so the result does not depend on Spark's row order."""
    return sorted((tuple(row) for row in df.select(*columns).collect()), key=repr)

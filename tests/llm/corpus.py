"""Synthetic documents for testing the corpus operators."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from tests.support import table

# Names that collide with columns the operators create.
CLASHING_COLUMNS = (
    "row",
    "row_no",
    "text_key",
    "_hash",
    "_word",
    "kept",
    "score",
    "size",
    "count",
    "spans",
    "seed",
    "fingerprint",
    "label",
    "target",
    "language",
    "n_words",
    "a.b c",
)


def generate_text(
    seed: int, n_words: int = 120, alphabet: str = "abcdeilmnorstu"
) -> str:
    """Generate sentences of random words, with up to three sentences per line."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(alphabet, k=rng.randint(2, 7))) for _ in range(n_words)
    ]
    sentences = [
        " ".join(words[start : start + 10]).capitalize() + "."
        for start in range(0, n_words, 10)
    ]
    return "\n".join(
        " ".join(sentences[start : start + 3]) for start in range(0, len(sentences), 3)
    )


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "one",
    "ÉCOLE École naïve 😀   İ",
    "nul\0byte ﻿",
    "12345 !!!",
    "x" * 30_000,
    generate_text(0, 60_000),
]
# Includes a duplicate row, an ID shared by two texts, a null ID and a negative ID.
EDGE_CASE_ROWS = [
    *enumerate(EDGE_CASE_TEXTS),
    *[(20, generate_text(1))] * 2,
    (21, generate_text(2)),
    (21, generate_text(3)),
    (None, generate_text(4)),
    (-5, "one"),
]


def documents(
    spark: SparkSession,
    rows: Iterable[tuple],
    extra_schema: str = "",
    partitions: int = 3,
) -> DataFrame:
    return table(
        spark,
        "doc_id long, text string" + (f", {extra_schema}" if extra_schema else ""),
        rows,
        partitions,
    )


def odd_documents(spark: SparkSession) -> DataFrame:
    """Return ``EDGE_CASE_ROWS`` as a DataFrame with a nullable source column and the ``CLASHING_COLUMNS``."""
    source = expr("CASE WHEN doc_id > 7 THEN 'a' WHEN doc_id > 3 THEN 'b' END").alias(
        "source"
    )
    return documents(spark, EDGE_CASE_ROWS).select(
        "*", source, *(lit(name).alias(name) for name in CLASHING_COLUMNS)
    )


def no_documents(spark: SparkSession) -> DataFrame:
    return documents(spark, [], "lang string, source string")


def read_pandas_table(data_dir: str, name: str = "documents") -> pd.DataFrame:
    return pd.read_parquet(f"{data_dir}/{name}.parquet")


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")

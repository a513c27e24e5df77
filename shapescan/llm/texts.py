"""Column expressions for the ids, texts and words of a corpus."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    length,
    lit,
    lower,
    make_valid_utf8,
    octet_length,
    regexp_extract_all,
    struct,
    translate,
    when,
    xxhash64,
)

WHITESPACE_PATTERN = r"[\x20\x09-\x0D]"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def document_id() -> Column:
    return col("doc_id").cast("long").alias("doc_id")


def document_text() -> Column:
    """Return ``text`` with nulls replaced by empty strings and invalid UTF-8 bytes by U+FFFD."""
    return make_valid_utf8(coalesce(col("text").cast("string"), lit(""))).alias("text")


def select_id_and_text(docs: DataFrame) -> DataFrame:
    return docs.select(document_id(), document_text())


def text_key() -> Column:
    """Hash the text to distinguish rows that share a ``doc_id``."""
    return xxhash64(document_text()).alias("text_key")


def words(text: Column) -> Column:
    """Split the text into words on ASCII whitespace."""
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


def ascii_lower(text: Column) -> Column:
    """Lowercase A-Z only. Pure ASCII text uses ``lower``, which is equivalent there and much faster."""
    translated = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return when(octet_length(text) == length(text), lower(text)).otherwise(translated)


def row_struct() -> Column:
    """Pack all columns into a struct so their names cannot collide with temporary columns."""
    return struct("*").alias("row")

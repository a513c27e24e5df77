"""Compression-based language identification.

Each language has a raw-content zstandard dictionary of its most frequent words. A text is compressed
with every dictionary and assigned the language that gives the smallest compressed size.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    col,
    collect_list,
    concat,
    count,
    explode,
    lit,
    lower,
    octet_length,
    regexp_replace,
    sort_array,
    split,
    struct,
    when,
)

from shapescan.llm.buffers import split_batches
from shapescan.llm.samples import sample_by_hash, join_deduplicated_texts
from shapescan.llm.texts import document_id, document_text
from shapescan.plans.ranking import with_ranks
from shapescan.plans.settings import get_broadcast_bytes
from shapescan.plans.staging import stage

UNDETERMINED = "und"

_CHUNK_BYTES = 2048
_BYTES_PER_NAT = 1.5


def fit_dictionaries(
    docs: DataFrame,
    column: str = "lang",
    max_rows_per_language: int = 2000,
    dictionary_bytes: int = 1 << 16,
) -> dict[str, bytes]:
    """Build a dictionary for each non-null value of ``column`` from at most ``max_rows_per_language`` documents.

    Words are ordered by document frequency with the most frequent last, where back-references are cheapest.
    Languages are returned in descending order of document count. Dictionaries shrink as needed so that
    their combined size stays within the session's broadcast limit.
    """
    labeled_df = docs.select(
        document_id(), col(column).cast("string").alias("language")
    ).dropna(subset="language")
    language_counts = stage(labeled_df.groupBy("language").count())
    max_bytes = min(
        dictionary_bytes,
        get_broadcast_bytes(docs.sparkSession) // max(1, language_counts.n_rows),
    )
    sample_df = join_deduplicated_texts(
        sample_by_hash(labeled_df, max_rows_per_language, ["language"]), docs
    )
    word = explode(array_distinct(split(_normalize_text(col("text")), " "))).alias(
        "word"
    )
    word_counts_df = (
        sample_df.select("language", word)
        .filter("word != ''")
        .groupBy("language", "word")
        .agg((-count("*")).alias("rarity"))
    )
    ranked_df = with_ranks(
        stage(word_counts_df),
        ["language"],
        ["rarity", "word"],
        octet_length("word") + 1,
    )
    sorted_words = sort_array(collect_list(struct("n_before", "word")), asc=False)[
        "word"
    ]
    dictionaries_df = (
        ranked_df.filter(col("n_before") + octet_length("word") + 2 <= max_bytes)
        .groupBy("language")
        .agg(array_join(sorted_words, " ").alias("words"))
    )
    rows = sorted(
        dictionaries_df.join(language_counts.frame, "language").collect(),
        key=lambda row: (-row["count"], row.language),
    )
    return {row.language: f" {row.words} ".encode() for row in rows}


def identify_language(
    docs: DataFrame, dictionaries: Mapping[str, bytes], min_margin: float = 0.03
) -> DataFrame:
    """Return ``doc_id``, ``best_language``, ``score``, ``margin``, ``rejected`` and ``language`` for each input row.

    ``margin`` is the fraction of bytes saved relative to the second-best language, and ``score`` (0 to 1) is a
    softmax over the compressed sizes. Below ``min_margin``, the prediction is rejected and ``language`` is
    ``und``. Ties go to the earlier dictionary. If the text has no letters or ``dictionaries`` is empty, both
    language columns are ``und`` and the score is 0. No shuffle is required.
    """
    languages = list(dictionaries)
    contents = list(dictionaries.values())

    def classify_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        compressors = [_compressor(content) for content in contents]
        for batch in split_batches(batches):
            predictions = [
                _predict_language(text, compressors)
                for text in batch["text"].to_pylist()
            ]
            best_indices, scores, margins = zip(*predictions)
            best_languages = [
                UNDETERMINED if idx is None else languages[idx] for idx in best_indices
            ]
            columns = {
                "doc_id": batch["doc_id"],
                "best_language": best_languages,
                "score": scores,
                "margin": margins,
            }
            yield pa.record_batch(columns)

    text = document_text()
    normalized_df = docs.select(
        document_id(),
        when(text.rlike(r"\p{L}"), _normalize_text(text)).cast("binary").alias("text"),
    )
    scored_df = normalized_df.mapInArrow(
        classify_partition,
        "doc_id long, best_language string, score double, margin double",
    )
    is_rejected = (col("margin") < min_margin) | (col("score") == 0)
    language = when(is_rejected, UNDETERMINED).otherwise(col("best_language"))
    return scored_df.withColumns({"rejected": is_rejected, "language": language})


def _normalize_text(text: Column) -> Column:
    """Reduce text to lowercase words delimited by single spaces; case, digits and markup carry little language signal."""
    padded = concat(lit(" "), lower(text), lit(" "))
    return regexp_replace(padded, r"[^\p{L}\p{M}](?:[^\p{L}\p{M}]++|(?<! ))", " ")


def _compressor(content: bytes) -> zstandard.ZstdCompressor:
    """Build a compressor that uses ``content`` as its dictionary.

    Greedy matching with a four-byte minimum distinguishes languages better than faster or slower settings.
    """
    parameters = zstandard.ZstdCompressionParameters.from_level(
        5,
        source_size=_CHUNK_BYTES,
        dict_size=len(content),
        min_match=4,
        strategy=zstandard.STRATEGY_GREEDY,
    )
    dictionary = zstandard.ZstdCompressionDict(
        content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    dictionary.precompute_compress(compression_params=parameters)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=parameters)


def _predict_language(
    text: bytes | None, compressors: list[zstandard.ZstdCompressor]
) -> tuple[int | None, float, float]:
    """Return the index, score and margin of the best-matching language.

    The full text is compressed in short chunks, since a long input would mostly match itself, not the dictionary.
    """
    if text is None or not compressors:
        return None, 0.0, 0.0
    chunks = [
        text[start : start + _CHUNK_BYTES]
        for start in range(0, len(text), _CHUNK_BYTES)
    ]
    sizes = np.array(
        [
            sum(len(compressor.compress(chunk)) for chunk in chunks)
            for compressor in compressors
        ]
    )
    smallest, second_smallest = np.sort(np.append(sizes, np.inf))[:2]
    return (
        int(sizes.argmin()),
        1 / np.exp((smallest - sizes) / _BYTES_PER_NAT).sum(),
        1 - smallest / second_smallest,
    )

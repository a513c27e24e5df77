"""Word and stem features for text. A *term* is a lowercase word, or a stem written as ``stem*``."""

from __future__ import annotations

import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, concat, explode, left, lit, log, when

from shapescan.llm.buffers import (
    build_byte_mask,
    distinct,
    flatten_bytes,
    split_batches,
    offsets_to_segment_ids,
    find_byte_runs,
)
from shapescan.plans.staging import stage

_STEM_LENGTHS = (3, 4, 5, 6, 7, 8)
_LETTERS = build_byte_mask([*string.ascii_letters.encode(), *range(0x80, 0x100)])
_UNICODE_PUNCTUATION_PATTERN = (
    r"[\x{80}-\x{BF}\x{2000}-\x{206F}\x{3000}-\x{303F}\x{1F000}-\x{1FAFF}]"
)
_MIN_EVIDENCE = 11.0
_MIN_LIFT = 0.7


@dataclass(frozen=True)
class WordBatch:
    """A tokenized batch of texts, storing each word occurrence's text index and ``vocabulary`` index."""

    vocabulary: pa.Array
    word_nos: np.ndarray
    text_nos: np.ndarray
    n_words: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> WordBatch:
        data, offsets = flatten_bytes(
            pc.utf8_lower(
                pc.replace_substring_regex(texts, _UNICODE_PUNCTUATION_PATTERN, " ")
            )
        )
        starts, words = find_byte_runs(data, _LETTERS)
        text_bounds = np.searchsorted(starts, offsets)
        vocabulary, word_indices = distinct(words)
        return cls(
            vocabulary.view(pa.large_string()),
            word_indices,
            offsets_to_segment_ids(text_bounds),
            np.diff(text_bounds),
        )

    def lookup(self, terms: Sequence[str]) -> np.ndarray:
        """Return one row per vocabulary word with the indices of the ``terms`` it matches, padded with -1."""
        term_indices = [
            self._places(
                self.vocabulary,
                [None if term.endswith("*") else term for term in terms],
            )
        ]
        for length in sorted({len(term) - 1 for term in terms if term.endswith("*")}):
            stems = [term[:-1] if term[length:] == "*" else None for term in terms]
            term_indices.append(
                self._places(pc.utf8_slice_codeunits(self.vocabulary, 0, length), stems)
            )
        return np.column_stack(term_indices)

    def counted(
        self, vocab_mask: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Count the words selected by ``vocab_mask`` in each text, returning text indices, word indices and counts."""
        word_mask = vocab_mask[self.word_nos]
        vocab_size = max(1, len(self.vocabulary))
        pairs, counts = np.unique(
            self.text_nos[word_mask] * vocab_size + self.word_nos[word_mask],
            return_counts=True,
        )
        return *np.divmod(pairs, vocab_size), counts

    @staticmethod
    def _places(values: pa.Array, value_set: list[str | None]) -> np.ndarray:
        return (
            pc.index_in(values, pa.array(value_set, values.type))
            .fill_null(-1)
            .to_numpy()
        )


def select_predictive_terms(examples: DataFrame, max_terms: int) -> list[str]:
    """Select up to ``max_terms`` terms from ``text`` that best predict a high ``target`` (0 to 1).

    A term is counted once per distinct matching word in a text. Its mean target must be at least 70% of
    the way from the overall mean to 1, with a log-likelihood ratio that few terms would reach by chance.
    """
    partial_counts = examples.select("text", "target").mapInArrow(
        _aggregate_word_counts, "word string, n long, mass double"
    )
    sums = F.sum("n").alias("n"), F.sum("mass").alias("mass")
    word_stats = stage(
        partial_counts.groupBy("word").agg(*sums), n=F.sum("n"), mass=F.sum("mass")
    )
    base_rate = (
        word_stats.observed["mass"] / word_stats.observed["n"]
        if word_stats.n_rows
        else 0.0
    )
    if not 0 < base_rate < 1:
        return []
    stems = (
        when(F.length("word") >= n, concat(left("word", lit(n)), lit("*")))
        for n in _STEM_LENGTHS
    )
    word_terms = word_stats.frame.withColumn(
        "term", explode(array("word", *stems))
    ).dropna(subset="term")
    n, target_sum = col("n"), col("mass")
    log_likelihood_ratio = F.round(
        _surprise(target_sum, n * base_rate)
        + _surprise(n - target_sum, n * (1 - base_rate)),
        6,
    )
    term_stats = word_terms.groupBy("term").agg(*sums)
    predictive_terms = term_stats.filter(
        (target_sum >= n * (base_rate + _MIN_LIFT * (1 - base_rate)))
        & (log_likelihood_ratio >= _MIN_EVIDENCE)
    )
    return [
        row.term
        for row in predictive_terms.orderBy(log_likelihood_ratio.desc(), "term")
        .limit(max_terms)
        .collect()
    ]


def _surprise(observed: Column, expected: Column) -> Column:
    return when(observed > 0, observed * log(observed / expected)).otherwise(0.0)


def _aggregate_word_counts(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        words = WordBatch.of(batch["text"])
        text_indices, word_indices, _ = words.counted(
            np.ones(len(words.vocabulary), bool)
        )
        target_sums = np.bincount(
            word_indices, batch["target"].to_numpy()[text_indices]
        ).astype(float)
        yield pa.record_batch(
            {
                "word": words.vocabulary.cast(pa.string()),
                "n": np.bincount(word_indices),
                "mass": target_sums,
            }
        )

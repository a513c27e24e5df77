"""Quality filtering: label lines as content or boilerplate, then filter documents by their content share.

Words are delimited by ASCII whitespace and lines by line feeds. Lines without words are not labelled.
A null or empty text has zero counts and a content share of zero, and is rejected.
Each row is evaluated independently, so no shuffle is needed and duplicate rows get the same result.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import batched, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, xxhash64

from shapescan.llm.buffers import (
    split_at_offsets,
    flatten_bytes,
    split_batches,
    lengths_to_offsets,
    iter_chunk_slices,
)
from shapescan.llm.line_features import FEATURES, compute_line_metrics
from shapescan.llm.line_model import PRIOR_MODEL, LineModel, fit_sequences
from shapescan.llm.samples import sample_labelled_documents
from shapescan.llm.texts import document_text, select_id_and_text

_MAX_TRAINING_LINES = 24
_DOCUMENTS_PER_SEQUENCE = 3
_REPORT_SCHEMA = (
    "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "base_failed boolean, kept boolean, n_lines long, n_content_lines long, content_share double"
)


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds. The base rules reject short or repetitive texts; the rest must meet ``min_content_share``."""

    model: LineModel = PRIOR_MODEL
    min_words: int = 50
    max_repeat_percent: int = 50
    min_content_share: float = 0.5

    def judge(self, texts: pa.Array) -> dict[str, np.ndarray]:
        """Compute the ``build_quality_report`` columns for a batch of texts."""
        lines, _ = compute_line_metrics(texts)
        is_content = self.model.decode(lines.features, lines.bounds)
        counts = {name: lines.per_text(values) for name, values in lines.counts.items()}
        is_repetitive = (
            100 * counts["n_repeat_words"] > self.max_repeat_percent * counts["n_words"]
        )
        base_failed = (counts["n_words"] < self.min_words) | is_repetitive
        content_share = lines.per_text(
            lines.counts["word_chars"] * is_content
        ) / np.maximum(counts["word_chars"], 1)
        return counts | {
            "base_failed": base_failed,
            "kept": ~base_failed & (content_share >= self.min_content_share),
            "n_lines": np.diff(lines.bounds),
            "n_content_lines": lines.per_text(is_content),
            "content_share": content_share,
        }


def fit_line_model(
    docs: DataFrame, labels: DataFrame, label_col: str = "quality", max_rows: int = 4000
) -> LineModel:
    """Train the line model on at most ``max_rows`` documents that ``labels`` marks as good (1) or bad (0).

    Each document contributes a segment of up to 24 consecutive lines that inherit its label. Segments are
    concatenated in groups of three so the model sees label transitions and learns how rare they are.
    Returns the prior model unless both labels are present.
    """
    sample = sample_labelled_documents(docs, labels, label_col, max_rows).withColumn(
        "chance", xxhash64("doc_id", "label")
    )
    segments = sorted(
        sample.mapInArrow(
            _sample_training_sequences, "chance long, label int, features binary"
        ).collect()
    )
    if len({segment.label for segment in segments}) < 2:
        return PRIOR_MODEL
    features = [
        np.frombuffer(segment.features).reshape(-1, len(FEATURES))
        for segment in segments
    ]
    labelled = [
        (matrix, np.full(len(matrix), segment.label))
        for matrix, segment in zip(features, segments)
    ]
    return fit_sequences(
        [
            tuple(map(np.concatenate, zip(*group)))
            for group in batched(labelled, _DOCUMENTS_PER_SEQUENCE)
        ]
    )


def build_quality_report(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return per-row counts, the ``base_failed`` and ``kept`` flags, and line model metrics.

    ``word_chars`` counts the code points in words, ``n_symbols`` the characters ``#*$%&|<>``, ``n_dup_lines``
    the lines that duplicate an earlier line, and ``n_repeat_words`` the words in repeated word trigrams.
    ``content_share`` is the fraction of ``word_chars`` in content lines.
    """

    def evaluate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], **rules.judge(batch["text"])}
            )

    return select_id_and_text(docs).mapInArrow(evaluate_batches, _REPORT_SCHEMA)


def filter_by_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that ``build_quality_report`` marks as ``kept``, unchanged."""

    def passes_rules(texts: pa.Array) -> pa.Array:
        return pa.array(
            np.concatenate(
                [
                    rules.judge(texts[chunk])["kept"]
                    for chunk in iter_chunk_slices(texts)
                ]
            )
        )

    return docs.filter(arrow_udf(passes_rules, "boolean")(document_text()))


def strip_boilerplate(model: LineModel = PRIOR_MODEL) -> Column:
    """Return the ``text`` column with boilerplate removed. Each remaining content line ends in a line feed."""

    def strip_chunk(texts: pa.Array) -> pa.Array:
        lines, line_texts = compute_line_metrics(texts)
        is_content = model.decode(lines.features, lines.bounds)
        data, offsets = flatten_bytes(line_texts.filter(is_content))
        return split_at_offsets(
            data, offsets[lengths_to_offsets(lines.per_text(is_content))]
        ).cast(pa.string())

    def content_lines(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [strip_chunk(texts[chunk]) for chunk in iter_chunk_slices(texts)]
        )

    return arrow_udf(content_lines, "string")(document_text())


def _sample_training_sequences(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        lines, _ = compute_line_metrics(batch["text"])
        segments = []
        for doc_hash, (start, end) in zip(
            batch["chance"].to_pylist(), pairwise(lines.bounds.tolist())
        ):
            start += doc_hash % max(1, end - start - _MAX_TRAINING_LINES + 1)
            segments.append(
                lines.features[start : min(end, start + _MAX_TRAINING_LINES)].tobytes()
            )
        yield pa.record_batch(
            {"chance": batch["chance"], "label": batch["label"], "features": segments}
        )

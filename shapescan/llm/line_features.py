"""Vectorized computation of text-level counts and line-level features for a batch of texts."""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shapescan.llm.buffers import (
    build_byte_mask,
    split_at_offsets,
    distinct,
    flatten_bytes,
    offsets_to_segment_ids,
    find_byte_runs,
    sum_segments,
)

FEATURES = (
    "bias",
    "length",
    "fragment",
    "symbol_density",
    "exclamations_per_word",
    "capital_share",
    "digit_share",
    "punctuation_share",
    "repeats_earlier_line",
    "repeated_word_share",
    "site_phrase",
    "link",
)

_NGRAM_SIZE = 3
_FRAGMENT_WORDS, _PARAGRAPH_WORDS = 16, 32
_BYTE_CLASSES = {
    "space": b" \t\n\v\f\r",
    "continuation": bytes(range(0x80, 0xC0)),
    "letter": string.ascii_lowercase.encode() + bytes(range(0xC0, 0x100)),
    "capital": string.ascii_uppercase.encode(),
    "digit": string.digits.encode(),
    "symbol": b"#*$%&|<>",
    "exclamation": b"!",
}
_CLASS_OF_BYTE = np.select(
    [build_byte_mask(members) for members in _BYTE_CLASSES.values()],
    range(len(_BYTE_CLASSES)),
    len(_BYTE_CLASSES),
)
_SENTENCE_END_PATTERN = r"""[.!?…。！？]["'”’»)]?\s*$"""
_BOILERPLATE_PATTERN = (
    r"(?i)all rights reserved|©|privacy policy|cookie (policy|settings)|uses? cookies|terms of (use|service)"
    r"|enable javascript|click here|skip to (main )?content|subscribe to our|share this|lorem ipsum"
)
_URL_PATTERN = r"https?://|www\."


@dataclass(frozen=True)
class LineMetrics:
    """Metrics for non-blank lines. The lines of text ``i`` occupy the slice ``bounds[i]:bounds[i + 1]``."""

    bounds: np.ndarray
    counts: dict[str, np.ndarray]
    features: np.ndarray

    def per_text(self, values: np.ndarray) -> np.ndarray:
        return sum_segments(values, self.bounds)


def compute_line_metrics(texts: pa.Array) -> tuple[LineMetrics, pa.Array]:
    """Return the metrics for all non-blank lines, along with the newline-terminated lines themselves."""
    data, text_offsets = flatten_bytes(texts, b"\n")
    line_offsets = np.append(0, np.flatnonzero(data == ord("\n")) + 1)
    word_starts, words = find_byte_runs(data, ~build_byte_mask(_BYTE_CLASSES["space"]))
    line_word_offsets = np.searchsorted(word_starts, line_offsets)
    has_words = np.diff(line_word_offsets) > 0
    bounds = np.searchsorted(line_offsets[:-1][has_words], text_offsets)
    lines = (
        split_at_offsets(data, line_offsets).filter(has_words).view(pa.large_string())
    )

    in_repeated_ngram = _flag_repeated_ngrams(
        distinct(words)[1],
        offsets_to_segment_ids(np.searchsorted(word_starts, text_offsets)),
    )
    byte_counts = {
        name: count[has_words]
        for name, count in _count_byte_classes(data, line_offsets).items()
    }
    repeats_earlier_line, has_duplicate = _flag_duplicate_lines(
        distinct(lines)[1], offsets_to_segment_ids(bounds)
    )
    counts = {
        "n_words": np.diff(line_word_offsets)[has_words],
        "word_chars": np.diff(line_offsets)[has_words]
        - byte_counts["space"]
        - byte_counts["continuation"],
        "n_symbols": byte_counts["symbol"],
        "n_dup_lines": repeats_earlier_line,
        "n_repeat_words": sum_segments(in_repeated_ngram, line_word_offsets)[has_words],
    }
    return (
        LineMetrics(
            bounds,
            counts,
            _compute_features(lines, counts | byte_counts, has_duplicate),
        ),
        lines,
    )


def _compute_features(
    lines: pa.Array, counts: dict[str, np.ndarray], has_duplicate: np.ndarray
) -> np.ndarray:
    """Features lie between 0 and 1. A line's first symbol, capital and punctuation mark are free, and a line
    that recurs whole counts only against its later copies, not as repeated words."""

    def matches_pattern(pattern: str) -> np.ndarray:
        return pc.match_substring_regex(lines, pattern).to_numpy(zero_copy_only=False)

    n_words = counts["n_words"]
    n_chars = counts["word_chars"]
    features = {
        "bias": np.ones(len(lines)),
        "length": np.log(np.minimum(n_words, _PARAGRAPH_WORDS))
        / np.log(_PARAGRAPH_WORDS),
        "fragment": ~matches_pattern(_SENTENCE_END_PATTERN)
        * np.maximum(1 - n_words / _FRAGMENT_WORDS, 0),
        "symbol_density": np.clip(2 * (counts["symbol"] - 1) / n_words, 0, 1),
        "exclamations_per_word": np.minimum(counts["exclamation"] / (n_words + 1), 1),
        "capital_share": np.maximum(counts["capital"] - 1, 0) / n_chars,
        "digit_share": counts["digit"] / n_chars,
        "punctuation_share": np.maximum(counts["other"] - 1, 0) / n_chars,
        "repeats_earlier_line": counts["n_dup_lines"],
        "repeated_word_share": ~has_duplicate * counts["n_repeat_words"] / n_words,
        "site_phrase": matches_pattern(_BOILERPLATE_PATTERN),
        "link": matches_pattern(_URL_PATTERN),
    }
    return np.column_stack([features[name] for name in FEATURES])


def _count_byte_classes(
    data: np.ndarray, line_offsets: np.ndarray
) -> dict[str, np.ndarray]:
    names = [*_BYTE_CLASSES, "other"]
    n_lines = len(line_offsets) - 1
    bin_indices = np.repeat(np.arange(n_lines) * len(names), np.diff(line_offsets))
    bin_indices += _CLASS_OF_BYTE.astype(np.uint8)[data]
    return dict(
        zip(
            names,
            np.bincount(bin_indices, minlength=n_lines * len(names))
            .reshape(n_lines, len(names))
            .T,
        )
    )


def _flag_repeated_ngrams(word_ids: np.ndarray, text_ids: np.ndarray) -> np.ndarray:
    """Flag words in any trigram that repeats within the same text. Matching is exact, with no hash collisions."""
    n_ngrams = max(0, len(word_ids) - _NGRAM_SIZE + 1)
    starts = np.flatnonzero(text_ids[:n_ngrams] == text_ids[_NGRAM_SIZE - 1 :])
    ngram_ids = text_ids[starts]
    for step in range(_NGRAM_SIZE):
        ngram_ids = distinct(
            pa.array(
                ngram_ids.astype(np.int64) * len(word_ids) + word_ids[starts + step]
            )
        )[1]
        is_repeated = np.bincount(ngram_ids)[ngram_ids] > 1
        starts = starts[is_repeated]
        ngram_ids = ngram_ids[is_repeated]
    in_repeated_ngram = np.zeros(len(word_ids), bool)
    in_repeated_ngram[starts[:, None] + np.arange(_NGRAM_SIZE)] = True
    return in_repeated_ngram


def _flag_duplicate_lines(
    line_ids: np.ndarray, text_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return two masks: lines that duplicate an earlier line in the same text, and lines with any duplicate in it."""
    groups = np.unique_all(text_ids * len(line_ids) + line_ids)
    group_ids = groups.inverse_indices
    return (
        groups.indices[group_ids] != np.arange(len(line_ids)),
        groups.counts[group_ids] > 1,
    )

"""Toxicity scoring with weak supervision.

Lexicon and regex labeling functions (voters) are applied to every document, and a generative label model
combines their votes into soft labels. These train a logistic regression on words and stems, which also learns
words that co-occur with the lexicon terms and needs only the text to score a document.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, lit

from shapescan.llm.buffers import (
    split_batches,
    lengths_to_offsets,
    offsets_to_segment_ids,
)
from shapescan.llm.label_model import LabelModel, fit_label_model
from shapescan.llm.optimize import minimize, sigmoid
from shapescan.llm.samples import (
    resolve_document_labels,
    sample_labelled_documents,
    sample_by_hash,
    join_deduplicated_texts,
)
from shapescan.llm.terms import WordBatch, select_predictive_terms
from shapescan.llm.texts import select_id_and_text
from shapescan.llm.voters import (
    LISTED_TERMS,
    Voter,
    compute_vote_bitmasks,
    default_labeling_functions,
)
from shapescan.plans.lookup import null_safe_join
from shapescan.plans.staging import stage

_MAX_VOTERS = 63
_SHORT_TEXT_WORDS = 100
_L2_PENALTY = 0.1
_PRIOR_BIAS, _PRIOR_LISTED_WEIGHT = -3.0, 2.5


@dataclass(frozen=True)
class ToxicityClassifier:
    """Logistic regression. ``weights`` holds one weight per term, one shared by all lexicon terms, and the bias."""

    terms: tuple[str, ...]
    weights: np.ndarray

    def scores(self, texts: pa.Array) -> np.ndarray:
        text_indices, features, values = _compute_features(
            WordBatch.of(texts), self.terms
        )
        return sigmoid(
            np.bincount(text_indices, self.weights[features] * values, len(texts))
            + self.weights[-1]
        )


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted classifier, with the voters and label model that produced its training labels."""

    voters: tuple[Voter, ...]
    label_model: LabelModel
    classifier: ToxicityClassifier


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame | None = None,
    column: str = "toxic",
    max_rows: int = 20_000,
    max_terms: int = 5000,
    extra_voters: Sequence[Voter] = (),
) -> ToxicityModel:
    """Fit a toxicity model to ``docs``. Optional ``labels`` add learned voters and anchor the label model.

    Labels may cover only some documents, and those for documents outside ``docs`` are ignored. The label
    model is fitted to the vote pattern counts of all documents. The learned lexicon and the classifier are
    each fitted to a sample of at most ``max_rows`` documents and hold at most ``max_terms`` learned terms.
    Without training data, the classifier falls back to the built-in lexicon terms.
    """
    if labels is None:
        labels = docs.sparkSession.range(0).select(
            col("id").alias("doc_id"), lit(0).alias(column)
        )
    examples = sample_labelled_documents(docs, labels, column, max_rows).withColumn(
        "target", col("label").cast("double")
    )
    voters = (
        *default_labeling_functions(select_predictive_terms(examples, max_terms)),
        *extra_voters,
    )
    votes_df = stage(
        apply_voters(docs, voters).join(
            resolve_document_labels(labels, column), "doc_id", "left"
        )
    ).frame
    label_model, targets_df = _infer_soft_labels(votes_df, len(voters))
    sample_df = null_safe_join(
        sample_by_hash(votes_df, max_rows), broadcast(targets_df), ["ballot", "label"]
    )
    classifier = _fit_classifier(
        join_deduplicated_texts(sample_df.select("doc_id", "target"), docs), max_terms
    )
    return ToxicityModel(voters, label_model, classifier)


def apply_voters(docs: DataFrame, voters: Sequence[Voter]) -> DataFrame:
    """Return ``doc_id`` and a ``ballot`` bitmask per row. Bit ``i`` is set if voter ``i`` flags the text as toxic."""
    if len(voters) > _MAX_VOTERS:
        raise ValueError(
            f"A ballot has room for {_MAX_VOTERS} voters, not {len(voters)}"
        )

    def compute_votes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "ballot": compute_vote_bitmasks(batch["text"], voters),
                }
            )

    return select_id_and_text(docs).mapInArrow(
        compute_votes, "doc_id long, ballot long"
    )


def score_toxicity(docs: DataFrame, classifier: ToxicityClassifier) -> DataFrame:
    """Return ``doc_id`` and a ``score`` from 0 to 1 per row, computed on the full text without a shuffle.

    A null or empty text gets the same low baseline score as any text with no known terms.
    """

    def compute_scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "score": classifier.scores(batch["text"])}
            )

    return select_id_and_text(docs).mapInArrow(
        compute_scores, "doc_id long, score double"
    )


def _infer_soft_labels(
    votes_df: DataFrame, n_voters: int
) -> tuple[LabelModel, DataFrame]:
    """Fit the label model and return it with the ``target`` for each distinct ``(ballot, label)`` pair.

    The number of voters bounds how many pairs are collected to the driver.
    """
    counts = _collect_in_order(
        votes_df.groupBy("ballot", "label").count(), "ballot", "label"
    )
    votes = counts["ballot"].to_numpy()[:, None] >> np.arange(n_voters) & 1
    labels = counts["label"].cast(pa.float64()).fill_null(np.nan).to_numpy()
    model = fit_label_model(votes, counts["count"].to_numpy(), labels)
    targets = pa.array(np.where(np.isnan(labels), model.posterior(votes), labels))
    return model, votes_df.sparkSession.createDataFrame(
        counts.drop_columns("count").append_column("target", targets)
    )


def _fit_classifier(examples: DataFrame, max_terms: int) -> ToxicityClassifier:
    """Fit the classifier on the driver. Executors extract the features, so only sparse rows are collected."""
    terms = tuple(
        dict.fromkeys([*LISTED_TERMS, *select_predictive_terms(examples, max_terms)])
    )
    schema = "doc_id long, target double, is_masked boolean, features array<long>, values array<double>"
    sparse_df = examples.select("doc_id", "target", "text").mapInArrow(
        partial(_build_training_rows, terms), schema
    )
    rows = _collect_in_order(sparse_df, "doc_id", "target", "is_masked")
    list_arrays = [rows[name].combine_chunks() for name in ("features", "values")]
    features, values = (array.flatten().to_numpy() for array in list_arrays)
    row_indices = offsets_to_segment_ids(
        lengths_to_offsets(list_arrays[0].value_lengths().to_numpy())
    )
    targets = rows["target"].to_numpy()
    prior = np.append(np.zeros(len(terms)), [_PRIOR_LISTED_WEIGHT, _PRIOR_BIAS])

    def compute_loss_and_gradient(weights: np.ndarray) -> tuple[float, np.ndarray]:
        logits = (
            np.bincount(row_indices, weights[features] * values, len(targets))
            + weights[-1]
        )
        deviation = weights - prior
        errors = sigmoid(logits) - targets
        gradient = np.append(
            np.bincount(features, errors[row_indices] * values, len(prior) - 1),
            errors.sum(),
        )
        loss = np.logaddexp(0.0, logits).sum() - logits @ targets
        return (
            loss + _L2_PENALTY * (deviation @ deviation) / 2,
            gradient + _L2_PENALTY * deviation,
        )

    return ToxicityClassifier(terms, minimize(compute_loss_and_gradient, prior))


def _build_training_rows(
    terms: Sequence[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield sparse training rows, augmented with copies that have the lexicon words masked.

    Only texts with both lexicon and other terms get a masked copy. Without it, the classifier could
    simply reproduce the voters and would learn little from the other terms.
    """
    for batch in split_batches(batches):
        words, lengths = WordBatch.of(batch["text"]), {}
        for is_masked in (False, True):
            text_indices, *arrays = _compute_features(words, terms, is_masked)
            lengths[is_masked] = np.bincount(text_indices, minlength=len(batch))
            features, values = (
                pa.ListArray.from_arrays(lengths_to_offsets(lengths[is_masked]), array)
                for array in arrays
            )
            columns = {
                "is_masked": np.full(len(batch), is_masked),
                "features": features,
                "values": values,
            }
            rows = pa.record_batch(
                {"doc_id": batch["doc_id"], "target": batch["target"], **columns}
            )
            yield (
                rows.filter((0 < lengths[True]) & (lengths[True] < lengths[False]))
                if is_masked
                else rows
            )


def _collect_in_order(df: DataFrame, *columns: str) -> pa.Table:
    """Collect to a sorted Arrow table so that floating-point sums, and thus the model, are deterministic."""
    return df.toArrow().sort_by([(name, "ascending") for name in columns])


def _compute_features(
    words: WordBatch, terms: Sequence[str], is_masked: bool = False
) -> tuple[np.ndarray, ...]:
    """Return sparse features as arrays of text indices, feature indices and values, sorted by text.

    ``terms`` must start with ``LISTED_TERMS``. Each distinct word adds the square root of its count per
    100 words to its matching terms. This limits the influence of both heavily repeated words and isolated
    matches in very long texts.
    """
    term_indices = words.lookup(terms)
    is_listed = ((term_indices >= 0) & (term_indices < len(LISTED_TERMS))).any(axis=1)
    text_indices, word_indices, counts = words.counted(
        (term_indices >= 0).any(axis=1) & ~(is_masked & is_listed)
    )
    values = np.sqrt(
        counts
        * _SHORT_TEXT_WORDS
        / np.maximum(words.n_words[text_indices], _SHORT_TEXT_WORDS)
    )
    feature_indices = np.column_stack(
        [term_indices[word_indices], np.where(is_listed[word_indices], len(terms), -1)]
    )
    matches = np.nonzero(feature_indices >= 0)
    n_features = len(terms) + 1
    flat_indices, inverse = np.unique(
        text_indices[matches[0]] * n_features + feature_indices[matches],
        return_inverse=True,
    )
    return *np.divmod(flat_indices, n_features), np.bincount(
        inverse, values[matches[0]]
    ).astype(float)

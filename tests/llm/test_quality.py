from __future__ import annotations

from collections import Counter
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from shapescan.llm import queries
from shapescan.llm.line_features import FEATURES
from shapescan.llm.line_model import PRIOR_MODEL, LineModel, fit_sequences
from shapescan.llm.quality import (
    QualityRules,
    strip_boilerplate,
    fit_line_model,
    filter_by_quality,
    build_quality_report,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    no_documents,
    odd_documents,
    generate_text,
    read_pandas_table,
    words_of,
)
from tests.support import assert_same_rows, table

COUNTS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)
BOILERPLATE_TEXT = (
    "Home | News | Sport\nLog in\nShare this\n© 2024 All rights reserved\n"
)


def compute_quality_counts(text):
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    base_failed = len(words) < 50 or 2 * len(repeated_positions) > len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        base_failed,
    )


def score_label_sequence(labels, emissions, transitions):
    return emissions @ labels + sum(transitions[a, b] for a, b in pairwise(labels))


@settings(deadline=None)
@given(
    st.lists(st.text(" \n\n\r\x0b\x1c\xa0ab#é😀", max_size=60), min_size=1, max_size=6)
)
def test_counts_match_reference_implementation(texts):
    metrics = QualityRules().judge(pa.array(texts))
    assert list(zip(*(metrics[name].tolist() for name in COUNTS))) == [
        compute_quality_counts(text) for text in texts
    ]


def test_viterbi_matches_brute_force_search():
    rng = np.random.default_rng(0)
    for _ in range(30):
        model, features = LineModel(
            rng.normal(size=3), rng.normal(size=(2, 2))
        ), rng.normal(size=(9, 3))
        decoded = model.decode(features, np.array([0, 0, 1, 9])).astype(int)
        for doc_slice in (slice(0, 1), slice(1, 9)):
            emissions = features[doc_slice] @ model.weights
            best = max(
                product((0, 1), repeat=len(emissions)),
                key=lambda y: score_label_sequence(y, emissions, model.transitions),
            )
            assert tuple(decoded[doc_slice]) == best


def test_training_recovers_true_crf_parameters():
    rng = np.random.default_rng(1)
    weights = np.array([1.5, -1.0])
    transitions = np.array([[0.0, -1.0], [-1.0, 0.0]])
    sequences = []
    for length in rng.integers(1, 6, 2500):
        features, label_sequences = rng.normal(size=(length, 2)), list(
            product((0, 1), repeat=length)
        )
        scores = np.array(
            [
                score_label_sequence(labels, features @ weights, transitions)
                for labels in label_sequences
            ]
        )
        sequences.append(
            (
                features,
                np.array(
                    label_sequences[np.argmax(scores + rng.gumbel(size=len(scores)))]
                ),
            )
        )
    model = fit_sequences(
        sequences, LineModel(np.zeros(2), np.zeros((2, 2))), prior_strength=0.01
    )
    assert np.allclose(model.weights, weights, atol=0.1)
    assert np.allclose(
        model.transitions - model.transitions[0, 0], transitions, atol=0.15
    )


def test_filters_documents_by_content_share(spark):
    article = generate_text(1)
    uppercase_text = generate_text(2).upper().replace(" ", "!! ")
    links = "".join(f"{word} | more\n" for word in words_of(generate_text(3, 200)))
    docs = documents(
        spark,
        enumerate(
            [
                BOILERPLATE_TEXT + article + "\n" + BOILERPLATE_TEXT,
                links + generate_text(4, 30),
                uppercase_text,
            ]
        ),
    )
    report = sorted(build_quality_report(docs).collect())
    assert [(row.base_failed, row.kept) for row in report] == [
        (False, True),
        (False, False),
        (False, False),
    ]
    assert 0 < report[1].content_share < 0.5 < report[0].content_share < 1
    assert (
        docs.where("doc_id = 0").select(strip_boilerplate()).first()[0]
        == article + "\n"
    )


def test_short_line_label_depends_on_adjacent_lines():
    def count_content_lines(text):
        return QualityRules().judge(pa.array([text]))["n_content_lines"][0]

    heading = "Three plain words\n"
    paragraphs = [generate_text(seed, 30) + "\n" for seed in (1, 2)]
    assert (
        count_content_lines(heading.join(paragraphs)) == 3
        and count_content_lines(BOILERPLATE_TEXT + heading + BOILERPLATE_TEXT) == 0
    )


def test_handles_edge_case_rows(spark):
    docs = odd_documents(spark)
    labels = table(
        spark,
        "doc_id long, quality int",
        [(0, 0), (7, 0), (8, 1), (20, 1), (20, 1), (21, None), (None, 1)],
    )
    rules = QualityRules(fit_line_model(docs, labels))
    report = build_quality_report(docs, rules)
    filtered_df = filter_by_quality(docs, rules)
    assert_same_rows(
        report.select("doc_id", *COUNTS).collect(),
        [(doc_id, *compute_quality_counts(text)) for doc_id, text in EDGE_CASE_ROWS],
    )
    assert filtered_df.dtypes == docs.dtypes
    assert_same_rows(
        filtered_df.select("doc_id").collect(), zip([8, 20, 20, 21, 21, None])
    )


def test_handles_empty_input(spark):
    docs = no_documents(spark)
    assert (
        fit_line_model(docs, table(spark, "doc_id long, quality int", [(1, 1)]))
        is PRIOR_MODEL
    )
    assert build_quality_report(docs).isEmpty() and filter_by_quality(docs).isEmpty()
    assert len(PRIOR_MODEL.weights) == len(FEATURES)


def test_report_matches_reference_on_stored_corpus(spark, data_dir):
    report = queries.document_quality(spark, data_dir)
    docs = read_pandas_table(data_dir)
    expected = [
        (doc_id, *compute_quality_counts(text))
        for doc_id, text in zip(docs.doc_id, docs.text)
    ]
    assert_same_rows(report.select("doc_id", *COUNTS).collect(), expected)


def test_held_out_predictions_match_labels(spark, data_dir):
    docs, labels = (
        spark.read.parquet(f"{data_dir}/{name}.parquet")
        for name in ("documents", "labels")
    )
    rules = QualityRules(
        fit_line_model(docs, labels.where("doc_id % 2 = 0"), max_rows=150)
    )
    predictions = (
        build_quality_report(docs, rules)
        .join(labels, "doc_id")
        .where("doc_id % 2 = 1 AND NOT base_failed")
        .toPandas()
    )
    assert (
        predictions[predictions.quality == 1].kept.all()
        and predictions[predictions.quality == 0].kept.mean() < 0.1
    )

from __future__ import annotations

import math
import struct
import time
from collections import Counter
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col
from sentencepiece import SentencePieceProcessor

from shapescan.llm import queries
from shapescan.llm.lattice import Lattice
from shapescan.llm.pieces import PieceVocabulary
from shapescan.llm.segmentation import decode_pieces, sample_segmentations
from shapescan.llm.storage import resolve_tokenizer_path
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    no_documents,
    odd_documents,
    generate_text,
    read_pandas_table,
)
from tests.support import table

ALPHA = 0.3

parametrize_lattice_modes = pytest.mark.parametrize(
    "options", [{}, {"shared_bytes": 2}], ids=["shared", "lean"]
)


def model_path():
    return resolve_tokenizer_path(queries.PIECE_MODEL)


@cache
def processor():
    return SentencePieceProcessor(model_file=str(model_path()))


@cache
def vocabulary():
    return PieceVocabulary(model_path().read_bytes())


def sample(texts, n_samples, **options):
    return list(
        Lattice(vocabulary(), pa.array(texts), ALPHA, **options).sample(
            range(len(texts)), n_samples
        )
    )


def all_segmentations(text):
    """Return the probability of every segmentation of the text into normal pieces."""

    def enumerate_segmentations(suffix):
        if not suffix:
            yield ()
        for end in range(1, len(suffix) + 1):
            if (
                piece_id := processor().piece_to_id(suffix[:end])
            ) != processor().unk_id():
                yield from (
                    (piece_id, *tail_ids)
                    for tail_ids in enumerate_segmentations(suffix[end:])
                )

    scores = ALPHA * vocabulary().scores
    weights = {
        ids: math.exp(scores[list(ids)].sum())
        for ids in enumerate_segmentations(processor().normalize(text))
    }
    return {ids: weight / sum(weights.values()) for ids, weight in weights.items()}


@parametrize_lattice_modes
def test_oversized_sample_returns_every_segmentation_once(options):
    expected = all_segmentations("the café, ok")
    (samples,) = sample(["the café, ok"], len(expected) + 5, **options)
    assert len(samples) == len(expected) > 100 and all(
        seg.log_inclusion == 0 for seg in samples
    )
    assert {
        tuple(seg.piece_ids): math.exp(seg.log_probability) for seg in samples
    } == pytest.approx(expected)


@parametrize_lattice_modes
def test_distribution_matches_sampling_without_replacement(options):
    probabilities = all_segmentations("to it")
    n_draws = 20_000
    draws = sample(["to it"] * n_draws, 2, **options)
    pair_counts = Counter(
        tuple(tuple(seg.piece_ids) for seg in samples) for samples in draws
    )
    for first, p in probabilities.items():
        for second, q in probabilities.items():
            expected = n_draws * p * q / (1 - p) * (first != second)
            assert abs(pair_counts[first, second] - expected) <= 4.5 * math.sqrt(
                expected
            ) + 2 * (first != second)


def test_inclusion_probabilities_give_unbiased_estimates():
    probabilities = all_segmentations("so it is")
    estimates = [
        sum(
            len(seg.piece_ids) * math.exp(seg.log_probability - seg.log_inclusion)
            for seg in samples
        )
        for samples in sample(["so it is"] * 5000, 6)
    ]
    expected = sum(len(ids) * probability for ids, probability in probabilities.items())
    assert np.mean(estimates) == pytest.approx(
        expected, abs=4 * np.std(estimates) / math.sqrt(5000)
    )


@parametrize_lattice_modes
@settings(deadline=None)
@given(
    st.lists(
        st.text(max_size=30) | st.text(" \n\r▁<s>aeé字𝔘", max_size=30),
        min_size=1,
        max_size=4,
    )
)
def test_samples_decode_to_same_text_as_standard_encoding(options, texts):
    for text, samples in zip(texts, sample(texts, 3, **options)):
        id_lists = [seg.piece_ids.tolist() for seg in samples]
        expected = [processor().decode(processor().encode(text))] * len(samples)
        assert (
            len(set(map(tuple, id_lists))) == len(samples)
            and list(map(processor().decode, id_lists)) == expected
        )
        assert (
            vocabulary()
            .decode(pa.array(id_lists, pa.list_(pa.int32())))
            .cast(pa.string())
            .to_pylist()
            == expected
        )


@parametrize_lattice_modes
def test_unigram_model_preserves_scores_and_unknown_piece(options):
    # Serialize a synthetic model in the SentencePiece protobuf format. Each piece is (text, score, type).
    pieces = [
        ("<unk>", 0.0, 2),
        ("▁", -1.5, 1),
        ("a", -2.0, 1),
        ("b", -2.5, 1),
        ("▁a", -3.0, 1),
        ("ab", -3.25, 1),
    ]
    entries = [
        b"\n%c%b\x15%b\x18%c"
        % (len(text.encode()), text.encode(), struct.pack("<f", score), piece_type)
        for text, score, piece_type in pieces
    ]
    model = PieceVocabulary(
        b"".join(b"\n%c%b" % (len(entry), entry) for entry in entries)
    )
    (samples,) = Lattice(model, pa.array([" abé"]), alpha=1.0, **options).sample([0], 9)
    weights = {
        (1, 2, 3, 0): math.exp(-6),
        (4, 3, 0): math.exp(-5.5),
        (1, 5, 0): math.exp(-4.75),
    }
    expected = {ids: weight / sum(weights.values()) for ids, weight in weights.items()}
    assert {
        tuple(seg.piece_ids): math.exp(seg.log_probability) for seg in samples
    } == pytest.approx(expected)


def test_long_character_run_is_sampled_without_forced_splits():
    text = "-" * 2500
    scores = ALPHA * vocabulary().scores
    normalized = processor().normalize(text)
    log_sums = [0.0]
    for end in range(1, len(normalized) + 1):
        pieces = {
            start: processor().piece_to_id(normalized[start:end])
            for start in range(max(0, end - 20), end)
        }
        totals = [
            log_sums[start] + scores[idx]
            for start, idx in pieces.items()
            if idx != processor().unk_id()
        ]
        log_sums.append(np.logaddexp.reduce(totals))
    before, samples, after = sample(["so it is", text, "to it"], 12)
    expected = [scores[seg.piece_ids].sum() - log_sums[-1] for seg in samples]
    assert len(samples) == 12 and [
        seg.log_probability for seg in samples
    ] == pytest.approx(expected, abs=1e-6)
    boundaries = [
        set(np.cumsum(list(map(len, processor().id_to_piece(seg.piece_ids.tolist())))))
        for seg in samples
    ]
    assert set.intersection(*boundaries) == {len(normalized)}
    assert processor().decode(
        [before[5].piece_ids.tolist(), after[5].piece_ids.tolist()]
    ) == ["so it is", "to it"]


def test_very_long_word_is_sampled_within_time_limit():
    start = time.process_time()
    text = "aé" * 500_000 + "a" * 2_000_000
    (samples,) = sample([text], 2)
    assert (
        time.process_time() - start < 10
        and processor().decode(samples[1].piece_ids.tolist()) == text
    )


def test_sampling_is_deterministic_per_seed_and_doc_id(spark):
    def collect_samples(rows, partitions, seed=0):
        samples_df = sample_segmentations(
            documents(spark, rows, partitions=partitions), model_path(), seed=seed
        )
        return {
            (row.doc_id, row.sample_no): row.piece_ids for row in samples_df.collect()
        }

    rows = [(doc_id, generate_text(doc_id // 2)) for doc_id in range(8)]
    baseline = collect_samples(rows, 1)
    assert collect_samples(rows[:2:-1], 4).items() <= baseline.items()
    assert (
        baseline[0, 0] != baseline[1, 0]
        and collect_samples(rows[:1], 1, seed=1)[0, 0] != baseline[0, 0]
    )


def test_edge_case_rows_round_trip(spark):
    samples_df = sample_segmentations(odd_documents(spark), model_path())
    rows = (
        samples_df.withColumn("text", decode_pieces(col("piece_ids"), model_path()))
        .drop("piece_ids")
        .collect()
    )
    assert {(row.doc_id, row.text) for row in rows} == {
        (doc_id, text or "") for doc_id, text in EDGE_CASE_ROWS
    }
    counts = Counter(row.doc_id for row in rows)
    assert all(row.round_trips for row in rows) and (
        counts[0],
        counts[1],
        counts[8],
        counts[20],
    ) == (1, 1, 3, 6)
    assert sample_segmentations(no_documents(spark), model_path()).isEmpty()


def test_decode_handles_null_special_and_invalid_ids(spark):
    id_lists = [
        None,
        [],
        [1, *processor().encode("hi"), 2],
        [0, 99_999, None],
        [processor().piece_to_id("<0xF0>")],
    ]
    df = table(spark, "no int, ids array<long>", enumerate(id_lists))
    decoded_df = df.select("no", decode_pieces(col("ids"), model_path()))
    assert [row[1] for row in sorted(decoded_df.collect())] == [
        None,
        "",
        "hi",
        "⁇  ⁇  ⁇ ",
        "�",
    ]


def test_stored_corpus_samples_are_unique_and_round_trip(spark, data_dir):
    texts = read_pandas_table(data_dir).set_index("doc_id").text
    samples = queries.sampled_segmentations(spark, data_dir).toArrow().to_pylist()
    assert (
        len({(row["doc_id"], *row["piece_ids"]) for row in samples})
        == len(samples)
        > 2.9 * len(texts)
    )
    assert all(
        processor().decode(row["piece_ids"]) == texts[row["doc_id"]] for row in samples
    )
    assert all(
        row["log_probability"] <= 0 and -math.inf < row["log_inclusion"] <= 0
        for row in samples
    )

"""Sampling of distinct SentencePiece segmentations, and decoding of piece ids."""

from __future__ import annotations

from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, lit, make_valid_utf8, when, xxhash64

from shapescan.llm.buffers import (
    split_batches,
    lengths_to_offsets,
    offsets_to_segment_ids,
    iter_slices_by_size,
)
from shapescan.llm.lattice import Lattice
from shapescan.llm.pieces import PieceVocabulary
from shapescan.llm.texts import select_id_and_text

_SAMPLES_SCHEMA = (
    "doc_id long, sample_no long, piece_ids array<int>, log_probability double, log_inclusion double, "
    "round_trips boolean"
)


def sample_segmentations(
    docs: DataFrame,
    model_path: str | Path,
    n_samples: int = 3,
    alpha: float = 0.5,
    seed: int = 0,
) -> DataFrame:
    """Sample ``n_samples`` distinct segmentations of each full text (all of them if it has fewer), one per row.

    Segmentations are drawn without replacement, weighted by their probability to the power ``alpha``.
    ``sample_no`` is the zero-based draw order. ``log_probability`` is the log probability in a single draw, and
    ``log_inclusion`` is the log inclusion probability given the highest perturbed score outside the sample.
    Weighting the samples by ``exp(log_probability - log_inclusion)`` therefore gives an unbiased estimate.

    ``round_trips`` indicates whether the ids decode to the original text; it is false only when the model's
    normalisation or an unknown piece changes it. A null or empty text has a single empty segmentation. Texts
    and unbroken runs of any length are sampled from their full lattice, in linear time and memory.
    The noise depends only on ``seed`` and ``doc_id``, so reruns, task retries and duplicate rows give the
    same results. No shuffle is required.
    """
    if n_samples < 1:
        raise ValueError(f"At least one sample is needed, not {n_samples}")
    vocabulary = PieceVocabulary(Path(model_path).read_bytes())

    def sample_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            seeds = batch["seed"].to_numpy().view(np.uint64).tolist()
            samples = list(
                Lattice(vocabulary, batch["text"], alpha).sample(seeds, n_samples)
            )
            offsets = lengths_to_offsets([len(doc_samples) for doc_samples in samples])
            rows = batch.take(offsets_to_segment_ids(offsets))
            ids, log_probability, log_inclusion = zip(
                *(sample for doc_samples in samples for sample in doc_samples)
            )
            id_lists = pa.ListArray.from_arrays(
                lengths_to_offsets([len(piece_ids) for piece_ids in ids]),
                np.concatenate(ids),
            )
            yield pa.record_batch(
                {
                    "doc_id": rows["doc_id"],
                    "sample_no": np.arange(len(ids))
                    - offsets[offsets_to_segment_ids(offsets)],
                    "piece_ids": id_lists,
                    "log_probability": log_probability,
                    "log_inclusion": log_inclusion,
                    "round_trips": pc.equal(
                        vocabulary.decode(id_lists),
                        rows["text"].cast(pa.large_binary()),
                    ),
                }
            )

    return (
        select_id_and_text(docs)
        .withColumn("seed", xxhash64(lit(seed), "doc_id"))
        .mapInArrow(sample_partition, _SAMPLES_SCHEMA)
    )


def decode_pieces(piece_ids: Column, model_path: str | Path) -> Column:
    """Decode an array of piece ids to text, returning null for null input.

    Out-of-vocabulary ids decode as the unknown piece, and invalid UTF-8 bytes are replaced with U+FFFD.
    """
    vocabulary = PieceVocabulary(Path(model_path).read_bytes())

    def decode_batch(id_lists: pa.Array) -> pa.Array:
        chunks = iter_slices_by_size(
            4 * id_lists.value_lengths().fill_null(0).to_numpy()
        )
        return pa.concat_arrays(
            [vocabulary.decode(id_lists[chunk]) for chunk in chunks]
        ).cast(pa.binary())

    return when(
        piece_ids.isNotNull(),
        make_valid_utf8(arrow_udf(decode_batch, "binary")(piece_ids).cast("string")),
    )

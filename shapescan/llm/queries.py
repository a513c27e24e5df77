"""Ready-made reports on a corpus. Each is a function of ``(spark, data_dir)``, where ``data_dir`` holds
``documents.parquet`` (doc_id, text, lang, source) and ``labels.parquet`` (doc_id, quality, toxic).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    sha2,
    size,
    transform,
)

from shapescan.llm.exact_dedup import find_exact_duplicates
from shapescan.llm.language import fit_dictionaries, identify_language
from shapescan.llm.mixing import cycling_weights, mix_sources
from shapescan.llm.personal_data import CORE_RECOGNIZERS, find_personal_data
from shapescan.llm.quality import QualityRules, fit_line_model, build_quality_report
from shapescan.llm.segmentation import sample_segmentations
from shapescan.llm.simhash import find_near_duplicates
from shapescan.llm.storage import resolve_tokenizer_path
from shapescan.llm.token_files import read_token_files, write_token_files
from shapescan.llm.toxicity import fit_toxicity, score_toxicity
from shapescan.plans.staging import scratch_path
from shapescan.sources.files import Location
from shapescan.sources.tables import read_table

SOURCE_WEIGHTS = cycling_weights([5, 2, 1])
BYTE_TOKENIZER = "byte_bpe_50k.json"
PIECE_MODEL = "piece_bpe_32k.model"

_EOS_TOKEN_ID = 0
_TOXICITY_THRESHOLD = 0.7


def build_quality_rules(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> QualityRules:
    """Build quality rules with a line model trained on the labelled ``docs``, or the default if there are no labels."""
    labels = _read_labels(spark, data_dir)
    return (
        QualityRules() if labels is None else QualityRules(fit_line_model(docs, labels))
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's word, symbol and repetition counts, content line ratio, and whether it is kept."""
    docs = _read_documents(spark, data_dir)
    return build_quality_report(docs, build_quality_rules(spark, docs, data_dir))


def token_file_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as token files, and read back each document's offset, token count and CRC-32."""
    path = scratch_path(spark, "tokens")
    write_token_files(
        _read_documents(spark, data_dir, spread=False),
        path,
        resolve_tokenizer_path(BYTE_TOKENIZER),
        _EOS_TOKEN_ID,
    )
    tokens_df = read_token_files(spark, path, packed=True)
    return tokens_df.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's exact-duplicate group and which member is kept."""
    return find_exact_duplicates(_read_documents(spark, data_dir, spread=False))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the texts or labels of the held-out third."""
    docs = _read_documents(spark, data_dir)
    model = fit_toxicity(docs.filter(~_is_held_out()), _read_labels(spark, data_dir))
    predicted = (col("score") >= _TOXICITY_THRESHOLD).cast("int").alias("predicted")
    return score_toxicity(docs, model.classifier).select(
        "doc_id", _is_held_out(), "score", predicted
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with dictionaries trained without the held-out third.

    ``lang_pred`` is the top prediction even when the margin is too small; ``lang_accepted`` is then ``und``.
    """
    docs = _read_documents(spark, data_dir)
    predictions = identify_language(
        docs, fit_dictionaries(docs.filter(~_is_held_out()))
    )
    renamed_df = predictions.withColumnsRenamed(
        {"best_language": "lang_pred", "language": "lang_accepted"}
    )
    return renamed_df.select(
        "doc_id",
        _is_held_out(),
        "lang_pred",
        "score",
        "margin",
        "rejected",
        "lang_accepted",
    )


def sampled_segmentations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample three distinct SentencePiece encodings per document, each with a round-trip check."""
    return sample_segmentations(
        _read_documents(spark, data_dir), resolve_tokenizer_path(PIECE_MODEL)
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's SimHash over four-word shingles and its connected component at Hamming distance <= 4."""
    return find_near_duplicates(
        _read_documents(spark, data_dir), shingle_words=4, radius=4
    )


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's PII spans as ``kind:start:end``, with counts and a digest for the core kinds."""

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
            ",",
        )

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    core_kinds = [recognizer.kind for recognizer in CORE_RECOGNIZERS]
    return find_personal_data(_read_documents(spark, data_dir)).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in core_kinds
        ),
        sha2(format_spans(filter_spans(*core_kinds)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words each document contributes to a corpus-sized mixture capped at three epochs."""
    return mix_sources(
        _read_documents(spark, data_dir), SOURCE_WEIGHTS, share=1.0, max_epochs=3
    ).usage()


def _read_documents(
    spark: SparkSession, data_dir: str, spread: bool = True
) -> DataFrame:
    return read_table(spark, data_dir, "documents", spread)


def _read_labels(spark: SparkSession, data_dir: str) -> DataFrame | None:
    if not Location(spark, data_dir).holds("labels.parquet"):
        return None
    return read_table(spark, data_dir, "labels", spread=False)


def _is_held_out() -> Column:
    return (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1).alias("held_out")

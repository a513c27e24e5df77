"""Size-bounded sampling of training data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    broadcast,
    coalesce,
    col,
    count,
    explode,
    get,
    lit,
    row_number,
    sequence,
    transform,
    when,
    xxhash64,
)

from shapescan.llm.offsets import uniform_hash
from shapescan.llm.texts import document_id, select_id_and_text, words
from shapescan.plans.lookup import skew_aware_join, null_safe_join
from shapescan.plans.staging import stage

_NUM_MINHASHES = 3


def sample_by_hash(
    df: DataFrame, max_rows: int, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Sample up to ``max_rows`` distinct rows per group by lowest ``doc_id`` hash. Intended for narrow rows.

    Groups are counted first, so that only slightly more rows than needed are shuffled and ranked.
    """
    id_hash = uniform_hash("doc_id")
    oversample_size = 1.1 * max_rows + 100
    if not group_cols:
        return (
            df.filter(id_hash * df.count() < oversample_size)
            .distinct()
            .orderBy(id_hash, *df.columns)
            .limit(max_rows)
        )
    with_counts = skew_aware_join(
        df, stage(df.groupBy(*group_cols).agg(count("*").alias("_n"))), group_cols, "_n"
    )
    candidates = with_counts.filter(id_hash * col("_n") < oversample_size).distinct()
    rank = row_number().over(
        Window.partitionBy(*group_cols).orderBy(id_hash, *df.columns)
    )
    return (
        candidates.withColumn("_rank", rank)
        .filter(col("_rank") <= max_rows)
        .drop("_n", "_rank")
    )


def resolve_document_labels(labels: DataFrame, label_col: str) -> DataFrame:
    """Return one 0/1 ``label`` per ``doc_id``, dropping nulls and ids with conflicting labels."""
    binary_labels = labels.select(
        document_id(), (col(label_col).cast("int") != 0).cast("int").alias("label")
    ).dropna()
    consensus_label = when(F.min("label") == F.max("label"), F.min("label"))
    return binary_labels.groupBy("doc_id").agg(consensus_label.alias("label")).dropna()


def join_deduplicated_texts(sample_df: DataFrame, docs: DataFrame) -> DataFrame:
    """Join document texts onto ``sample_df`` by ``doc_id``, stage them for reuse and drop near duplicates.

    Among rows that share any of three MinHashes, only the lowest ``doc_id`` is kept. Otherwise a large group
    of exact and near duplicates would count as many independent examples.
    """
    joined_df = skew_aware_join(select_id_and_text(docs), stage(sample_df), ["doc_id"])
    unique_docs = joined_df.groupBy(*sample_df.columns).agg(F.min("text").alias("text"))
    with_signatures = stage(
        unique_docs.withColumn("_min_hashes", _minhash_signature(col("text")))
    ).frame
    group_cols = [name for name in sample_df.columns if name != "doc_id"]
    hashes = with_signatures.select(
        *sample_df.columns, explode("_min_hashes").alias("_min_hash")
    )
    min_id_per_hash = hashes.groupBy("_min_hash", *group_cols).agg(
        F.min("doc_id").alias("doc_id")
    )
    keys_to_keep = (
        min_id_per_hash.groupBy(*sample_df.columns)
        .count()
        .filter(col("count") == _NUM_MINHASHES)
    )
    return null_safe_join(
        with_signatures.drop("_min_hashes"),
        broadcast(keys_to_keep),
        sample_df.columns,
        "left_semi",
    )


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, label_col: str, max_rows: int
) -> DataFrame:
    """Sample at most ``max_rows`` labelled documents, returning ``doc_id``, ``text`` and ``label``."""
    matched_labels = resolve_document_labels(labels, label_col).join(
        docs.select(document_id()).distinct(), "doc_id", "left_semi"
    )
    return join_deduplicated_texts(
        sample_by_hash(stage(matched_labels).frame, max_rows), docs
    )


def _minhash_signature(text: Column) -> Column:
    """Compute the MinHash signature of the text's word trigrams, with one value per seed."""

    def build_signature(hashes: Column) -> Column:
        def compute_minhash(seed: Column) -> Column:
            trigram_hashes = transform(
                hashes,
                lambda h, i: xxhash64(seed, h, get(hashes, i + 1), get(hashes, i + 2)),
            )
            return coalesce(array_min(trigram_hashes), seed)

        return transform(sequence(lit(1), lit(_NUM_MINHASHES)), compute_minhash)

    return transform(
        array(transform(words(text), lambda word: xxhash64(word))), build_signature
    )[0]

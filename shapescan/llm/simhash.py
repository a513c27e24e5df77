"""Near-duplicate detection with 64-bit SimHash fingerprints.

Each text is lowercased (A-Z only) and split on ASCII whitespace. Shingles are sliding windows of
``shingle_words`` words joined by spaces; a shorter text forms a single shingle. A fingerprint bit is set if
it is set in more than half of the shingles' XXH64 hashes. A null or blank text has fingerprint zero and is
matched like any other. Fingerprints within Hamming distance ``radius`` are connected, with no false negatives.

Only distinct fingerprints are compared, so exact duplicates add no comparisons. Fingerprints are bucketed into
cells so that every matching pair shares at least one, and each cell is compared within a task using bit slicing.
Oversized cells are split into tiles across several tasks. Each tile emits a spanning forest instead of all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from shapescan.llm.bit_slices import unpack_bits, find_hamming_pairs
from shapescan.llm.components import connected_components, union_components
from shapescan.llm.texts import document_id, document_text, text_key, row_struct
from shapescan.plans.lookup import skew_aware_join
from shapescan.plans.settings import estimate_task_count
from shapescan.plans.staging import StagedTable, stage

_FINGERPRINT_BITS = 64
_HASH_SEED = 42
_SHINGLE_BATCH_SIZE = (1 << 16) - 1
_CELLS_PER_TILE = 8
_ROW_KEY = ("doc_id", "text_key")


def simhash(text: Column, shingle_words: int = 4) -> Column:
    """Compute the 64-bit SimHash fingerprint of a non-null text as a long."""

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        packed = b"".join(
            _compute_fingerprint(text.as_py(), shingle_words) for text in texts
        )
        return pa.array(np.frombuffer(packed, "<i8"))

    return arrow_udf(compute_fingerprints, "long")(text.cast("binary"))


def find_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, radius: int = 4, tile_size: int = 8192
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` (16 hex digits), ``component_id`` and ``component_size``.

    ``component_id`` is the smallest ``doc_id`` in the row's connected component, including its own. Each tile
    compares at most about ``tile_size`` by ``tile_size`` fingerprints.
    """
    doc_fingerprints = _fingerprint_documents(docs, shingle_words)
    joined_df = skew_aware_join(
        doc_fingerprints,
        _find_duplicate_groups(doc_fingerprints, radius, tile_size),
        ["fingerprint"],
        "n_rows",
        how="left",
    )
    return joined_df.selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "if(keeper IS NULL, doc_id, keeper.doc_id) AS component_id",
        "coalesce(component_size, 1L) AS component_size",
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, radius: int = 4, tile_size: int = 8192
) -> DataFrame:
    """Keep exactly one row with the smallest ``doc_id`` per connected component, preserving all columns."""
    doc_fingerprints = _fingerprint_documents(docs, shingle_words)
    group_members = skew_aware_join(
        doc_fingerprints,
        _find_duplicate_groups(doc_fingerprints, radius, tile_size),
        ["fingerprint"],
        "n_rows",
    )
    key_counts = group_members.groupBy(
        *_ROW_KEY, (struct(*_ROW_KEY) == col("keeper")).alias("stays")
    ).count()
    duplicate_keys = stage(
        key_counts.filter("NOT stays OR count > 1"), any_stays=F.max("stays")
    )
    keyed_df = docs.select(document_id(), text_key(), row_struct())
    deduplicated_df = skew_aware_join(
        keyed_df, duplicate_keys, _ROW_KEY, how="left_anti"
    )
    if duplicate_keys.observed["any_stays"]:
        canonical_duplicates = skew_aware_join(
            keyed_df,
            duplicate_keys.projected(duplicate_keys.frame.filter("stays")),
            _ROW_KEY,
            how="left_semi",
        )
        deduplicated_df = deduplicated_df.union(
            canonical_duplicates.dropDuplicates(list(_ROW_KEY))
        )
    return deduplicated_df.select("row.*")


def find_similarity_edges(
    fingerprints: StagedTable, radius: int, tile_size: int
) -> DataFrame:
    """Return edges (``a``, ``b``) between distinct ``fingerprint`` values.

    The edges produce the same connected components as the full set of pairs within ``radius``.
    """
    if not 0 <= radius < _FINGERPRINT_BITS:
        raise ValueError(
            f"The radius must be from 0 to {_FINGERPRINT_BITS - 1}, not {radius}"
        )
    n_cells = 1 + fingerprints.n_rows * _CELLS_PER_TILE // tile_size
    masks = _build_blocking_masks(radius, n_cells)
    blocking_keys = (col("fingerprint").bitwiseAND(lit(mask)) for mask in masks)
    cells = (
        pmod(xxhash64(key), lit(n_cells)) + mask_index * n_cells
        for mask_index, key in enumerate(blocking_keys)
    )
    bucketed_df = fingerprints.frame.select(
        "fingerprint", explode(array(*cells)).alias("cell")
    )

    oversized_cells = (
        bucketed_df.groupBy("cell").count().filter(col("count") > tile_size)
    )
    cell_splits = stage(
        oversized_cells.selectExpr(
            "cell", "count", f"int(ceil(count / {tile_size})) AS n_parts"
        )
    )
    salted_df = (
        skew_aware_join(bucketed_df, cell_splits, ["cell"], "count", how="left")
        .fillna({"n_parts": 1})
        .selectExpr(
            "fingerprint",
            "cell",
            "pmod(hash(fingerprint), n_parts) AS part",
            "explode(sequence(0, n_parts - 1)) AS other",
        )
    )
    tile_key = ["cell", "low", "high"]
    partitioned_df = salted_df.selectExpr(
        "*", "least(part, other) AS low", "greatest(part, other) AS high"
    ).repartition(
        estimate_task_count(bucketed_df.sparkSession, fingerprints.n_rows * len(masks)),
        *tile_key,
    )
    tiles = partitioned_df.groupBy(*tile_key).agg(
        collect_list(when(col("part") == col("low"), col("fingerprint"))).alias(
            "queries"
        ),
        collect_list(when(col("part") == col("high"), col("fingerprint"))).alias(
            "targets"
        ),
    )

    def build_spanning_forests(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for queries, targets in zip(batch["queries"], batch["targets"]):
                yield _spanning_forest(
                    queries.values.to_numpy(), targets.values.to_numpy(), radius
                )

    return tiles.select("queries", "targets").mapInArrow(
        build_spanning_forests, "a long, b long"
    )


def _compute_fingerprint(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    shingles = zip(
        *(
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        )
    )
    hashes = map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(_HASH_SEED))
    n_shingles = 0
    bit_counts = np.zeros(_FINGERPRINT_BITS, np.int64)
    while len(
        hash_batch := np.fromiter(islice(hashes, _SHINGLE_BATCH_SIZE), np.uint64)
    ):
        n_shingles += len(hash_batch)
        bit_counts += unpack_bits(hash_batch).sum(axis=0, dtype=np.uint16)
    return np.packbits(2 * bit_counts > n_shingles, bitorder="little").tobytes()


def _fingerprint_documents(docs: DataFrame, shingle_words: int) -> DataFrame:
    fingerprint = simhash(document_text(), shingle_words).alias("fingerprint")
    return stage(docs.select(document_id(), text_key(), fingerprint)).frame


def _find_duplicate_groups(
    doc_fingerprints: DataFrame, radius: int, tile_size: int
) -> StagedTable:
    """Return ``n_rows``, ``keeper`` and ``component_size`` for each fingerprint in a multi-row component.

    ``keeper`` is the key of the component's canonical row.
    """
    min_row_key = F.min(struct(*_ROW_KEY)).alias("first")
    unique_fingerprints = stage(
        doc_fingerprints.groupBy("fingerprint").agg(
            min_row_key, count("*").alias("n_rows")
        )
    )
    roots = connected_components(
        find_similarity_edges(unique_fingerprints, radius, tile_size)
    )
    with_roots = skew_aware_join(
        unique_fingerprints.frame.withColumn("node", col("fingerprint")),
        roots,
        ["node"],
        how="left",
    )
    duplicates = with_roots.filter("root IS NOT NULL OR n_rows > 1").withColumn(
        "root", coalesce("root", "fingerprint")
    )
    size = F.sum("n_rows").alias("component_size")
    components = stage(
        duplicates.groupBy("root").agg(F.min("first").alias("keeper"), size)
    )
    groups = skew_aware_join(duplicates, components, ["root"], "component_size")
    return stage(groups.select("fingerprint", "n_rows", "keeper", "component_size"))


def _build_blocking_masks(radius: int, n_cells: int) -> list[int]:
    """Build bit masks such that fingerprints within ``radius`` match under at least one.

    Follows Manku, Jain and Das Sarma (2007): with ``radius + k`` bands, ``radius`` differing bits leave at
    least ``k`` bands identical. ``k`` is the smallest value that gives at least as many keys as cells, so the
    mask count grows only for very large inputs. For radius 4 there are 5 masks up to about 4 million
    fingerprints, 15 up to a billion and 35 up to 100 billion.
    """
    if n_cells == 1:
        return [0]
    bands_per_mask = next(
        k
        for k in range(1, _FINGERPRINT_BITS)
        if k + radius == _FINGERPRINT_BITS
        or 1 << _FINGERPRINT_BITS // (radius + k) * k >= n_cells
    )
    bands = [
        sum(1 << int(bit) for bit in band)
        for band in np.array_split(
            np.arange(_FINGERPRINT_BITS), radius + bands_per_mask
        )
    ]
    return [
        int(np.uint64(sum(mask_bands)).astype(np.int64))
        for mask_bands in combinations(bands, bands_per_mask)
    ]


def _spanning_forest(
    queries: np.ndarray, targets: np.ndarray, radius: int
) -> pa.RecordBatch:
    nodes, node_indices = np.unique(
        np.concatenate([queries, targets]), return_inverse=True
    )
    roots = np.arange(len(nodes))
    for query_indices, target_indices in find_hamming_pairs(queries, targets, radius):
        union_components(
            roots,
            node_indices[query_indices],
            node_indices[len(queries) + target_indices],
        )
    non_roots = np.flatnonzero(roots != np.arange(len(nodes)))
    return pa.record_batch({"a": nodes[non_roots], "b": nodes[roots[non_roots]]})

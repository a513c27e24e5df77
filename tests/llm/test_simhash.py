from __future__ import annotations

import numpy as np
import pytest
import xxhash

from shapescan.llm import queries
from shapescan.llm.bit_slices import find_hamming_pairs
from shapescan.llm.components import connected_components
from shapescan.llm.simhash import (
    find_similarity_edges,
    drop_near_duplicates,
    find_near_duplicates,
)
from shapescan.plans.staging import stage
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    ascii_lower,
    documents,
    no_documents,
    odd_documents,
    generate_text,
    read_pandas_table,
    words_of,
)
from tests.support import assert_same_rows, table


def compute_simhash(text):
    words = words_of(ascii_lower(text))
    shingles = [
        " ".join(words[start : start + 4])
        for start in range(max(len(words) - 3, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes >> bit & 1) > len(hashes)
    )


def find_component_roots(fingerprints, radius):
    """Return the lowest index in each fingerprint's connected component, using an all-pairs comparison."""
    adjacency = np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= radius
    roots = np.arange(len(fingerprints))
    while not np.array_equal(
        new_roots := np.where(adjacency, roots, len(roots)).min(axis=1), roots
    ):
        roots = new_roots[new_roots]
    return roots


def generate_near_duplicate_fingerprints(size, seed, max_flips=6):
    """Generate fingerprints that are either random or copies of an earlier one with a few bits flipped."""
    rng = np.random.default_rng(seed)
    values = [0, 2**64 - 1]
    while len(values) < size:
        flip_mask = sum(
            1 << int(bit)
            for bit in rng.choice(64, rng.integers(1, max_flips + 1), replace=False)
        )
        is_new = rng.random() < 0.2
        values.append(
            int.from_bytes(rng.bytes(8))
            if is_new
            else values[rng.integers(len(values))] ^ flip_mask
        )
    return np.unique(np.array(values, np.uint64))


@pytest.mark.parametrize("radius", [0, 3, 4, 7, 8, 20, 33])
def test_bit_sliced_hamming_pairs_match_popcount(radius):
    targets = generate_near_duplicate_fingerprints(1300, radius, radius + 2)
    query_hashes, pairs = targets[300:], set()
    for query_indices, target_indices in find_hamming_pairs(
        query_hashes, targets, radius
    ):
        pairs |= set(zip(query_indices.tolist(), target_indices.tolist()))
    assert pairs == set(
        map(
            tuple,
            np.argwhere(
                np.bitwise_count(query_hashes[:, None] ^ targets) <= radius
            ).tolist(),
        )
    )


@pytest.mark.parametrize(
    ("radius", "tile_size"), [(4, 8192), (4, 40), (7, 16), (0, 40)]
)
def test_bucketing_and_tiling_preserve_connected_components(spark, radius, tile_size):
    skewed_values = np.arange(300, dtype=np.uint64) << 50 | 12345
    values = np.unique(
        np.concatenate(
            [generate_near_duplicate_fingerprints(900, 1, radius + 2), skewed_values]
        )
    )
    edges = find_similarity_edges(
        stage(table(spark, "fingerprint long", zip(values.view(np.int64).tolist()))),
        radius,
        tile_size,
    )
    roots = dict(connected_components(edges).frame.collect())
    actual = [roots.get(value, value) for value in values.view(np.int64).tolist()]
    assert [actual.index(root) for root in actual] == find_component_roots(
        values, radius
    ).tolist()


def test_connected_components_on_chain_and_star_graphs(spark, any_size):
    edges = (
        spark.range(600)
        .where("id != 400")
        .selectExpr("id AS a", "if(id < 400, id + 1, 999) AS b")
    )
    roots = dict(connected_components(edges).frame.collect())
    assert len(roots) == 601 and all(
        (root == roots[0]) == (node <= 400) for node, root in roots.items()
    )
    assert len(set(roots.values())) == 2


def test_deduplication_keeps_smallest_id_per_group(spark, any_size):
    text = generate_text(1, 3000)
    rows = [(9, text), (4, text + " more"), (7, text.upper()), (5, generate_text(2))]
    rows += [(doc_id, generate_text(3)) for doc_id in range(100, 200)]
    assert sorted(
        row.doc_id for row in drop_near_duplicates(documents(spark, rows)).collect()
    ) == [4, 5, 100]


def test_edge_case_rows(spark):
    docs = odd_documents(spark)
    groups = {0: (0, 3), 1: (0, 3), 2: (0, 3), 3: (-5, 2), -5: (-5, 2), 20: (20, 2)}
    expected = [
        (doc_id, f"{compute_simhash(text):016x}", *groups.get(doc_id, (doc_id, 1)))
        for doc_id, text in EDGE_CASE_ROWS
    ]
    assert_same_rows(find_near_duplicates(docs).collect(), expected)
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.dtypes == docs.dtypes
    assert_same_rows(
        deduped_df.select("doc_id", "text").collect(),
        {row for row in EDGE_CASE_ROWS if row[0] not in (1, 2, 3)},
    )


def test_empty_input(spark):
    assert (
        find_near_duplicates(no_documents(spark)).isEmpty()
        and drop_near_duplicates(no_documents(spark)).isEmpty()
    )


def test_stored_corpus_groups_match_brute_force(spark, data_dir):
    docs = read_pandas_table(data_dir).sort_values("doc_id")
    fingerprints = np.array([compute_simhash(text) for text in docs.text], np.uint64)
    components = docs.doc_id.to_numpy()[find_component_roots(fingerprints, 4)].tolist()
    actual = (
        queries.near_duplicate_groups(spark, data_dir).drop("component_size").collect()
    )
    assert_same_rows(
        actual,
        zip(docs.doc_id, (f"{value:016x}" for value in fingerprints), components),
    )

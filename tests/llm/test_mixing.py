from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, count_distinct

from shapescan.llm import queries
from shapescan.llm.mixing import (
    cycling_weights,
    mix_sources,
    named_weights,
    permute_index,
)
from shapescan.plans.settings import BROADCAST_BYTES
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    odd_documents,
    read_pandas_table,
    words_of,
)
from tests.support import by, get_physical_plan, session_settings, written_plans

SIZES = {"a": [3, 0, 40, 7], "B": [25] * 20, "é": [1, 2], None: [11] * 9, "empty": [0]}


def make_numbered_documents(spark, partitions=3):
    """Build documents in which each word has the form ``doc_id:position``."""
    doc_sizes = [(source, size) for source, sizes in SIZES.items() for size in sizes]
    rows = [
        (doc_id, " \n".join(f"{doc_id}:{pos}" for pos in range(size)), source)
        for doc_id, (source, size) in enumerate(doc_sizes)
    ]
    return documents(
        spark, rows[::-1] if partitions == 1 else rows, "source string", partitions
    )


def compute_capped_shares(sizes, weights):
    targets, budget = {}, sum(sizes.values())
    while True:
        uncapped = {
            source: weight
            for source, weight in weights.items()
            if source not in targets
        }
        words_per_weight = (budget - sum(targets.values())) / sum(uncapped.values())
        shares = {
            source: words_per_weight * weight for source, weight in uncapped.items()
        }
        capped = {
            source: 3.0 * sizes[source]
            for source in uncapped
            if shares[source] > 3 * sizes[source]
        }
        if not capped:
            return targets | shares
        targets |= capped


def test_permutations_are_bijective_and_differ_by_key(spark):
    sizes_df = spark.range(1, 70).selectExpr("id AS n", "explode(array(1, 2)) AS key")
    indices_df = sizes_df.selectExpr("*", "explode(sequence(0, n - 1)) AS i")
    permuted = (
        indices_df.withColumn("to", permute_index(col("i"), col("n"), col("key")))
        .toPandas()
        .sort_values("i")
    )
    permutations = permuted.groupby(["n", "key"]).to.agg(list)
    assert all(
        sorted(permutation) == list(range(n))
        for (n, _), permutation in permutations.items()
    )
    assert (
        permutations[69, 1] != permutations[69, 2]
        and abs(np.corrcoef(permutations[69, 1], range(69))[0, 1]) < 0.4
    )


def test_usage_blocks_and_documents_have_consistent_word_counts(spark, any_size):
    with written_plans() as plans:
        mixture = mix_sources(
            make_numbered_documents(spark),
            cycling_weights([5, 2, 1]),
            block_words=8,
            shard_blocks=10,
        )
    assert not re.search(
        "Python|Arrow|Cartesian|NestedLoop",
        "".join([*plans, get_physical_plan(mixture.documents())]),
    )
    usage = by(mixture.usage(), "doc_id")
    weights = {"B": 5, "a": 2, "empty": 1, "é": 5, None: 2}
    targets = compute_capped_shares(
        {source: sum(sizes) for source, sizes in SIZES.items()}, weights
    )
    for source, target in targets.items():
        source_rows = [row for row in usage.values() if row.source == source]
        assert source_rows[0].target == pytest.approx(target) and sum(
            row.taken for row in source_rows
        ) == round(target)

    blocks = mixture.blocks().collect()
    token_counts = Counter(token for block in blocks for token in block.tokens)
    assert (
        max(token_counts.values()) == 3
        and max(len(block.tokens) for block in blocks) == 8
    )
    assert (
        max(
            Counter(
                (block.source, block.epoch) for block in blocks if len(block.tokens) < 8
            ).values()
        )
        == 1
    )
    assert all(
        usage[int(token.split(":")[0])].source == block.source
        for block in blocks
        for token in block.tokens
    )
    tokens_per_doc = Counter(
        int(token.split(":")[0]) for token in token_counts.elements()
    )
    assert tokens_per_doc == {
        doc_id: row.taken for doc_id, row in usage.items() if row.taken
    }
    assert (
        Counter(
            word for row in mixture.documents().collect() for word in words_of(row.text)
        )
        == token_counts
    )


def test_mixture_depends_on_seed_but_not_partitioning(spark):
    def collect_usage(partitions, seed):
        weights = named_weights({"B": 1, None: 1})
        mixture = mix_sources(
            make_numbered_documents(spark, partitions),
            weights,
            share=0.5,
            block_words=8,
            seed=seed,
        )
        return sorted(mixture.usage().collect())

    baseline = collect_usage(1, seed=0)
    assert baseline == collect_usage(5, seed=0) != collect_usage(1, seed=1)
    assert {row.source for row in baseline if row.taken} == {"B", None}


def test_shard_counts_have_multinomial_variance(spark):
    docs = spark.range(3000).selectExpr(
        "id AS doc_id", "repeat('w ', 20) AS text", "string(id % 2) AS source"
    )
    spans = mix_sources(
        docs, named_weights({"0": 1, "1": 3}), block_words=4, shard_blocks=50
    ).spans
    counts = (
        spans.groupBy("shard")
        .pivot("source")
        .agg(count_distinct("draw"))
        .toPandas()
        .fillna(0)
    )
    assert (
        len(counts) == 300
        and counts["0"].sum() == 3750
        and (counts["0"] + counts["1"]).between(47, 53).all()
    )
    assert counts["0"].var() == pytest.approx(50 * 0.25 * 0.75, rel=0.25)


def test_handles_edge_case_rows(spark):
    docs = odd_documents(spark)
    mixture = mix_sources(docs, cycling_weights([1]))
    usage = mixture.usage().collect()
    mixed_df = mixture.documents()
    assert Counter(row[:2] for row in usage) == Counter(
        (doc_id, len(words_of(text))) for doc_id, text in EDGE_CASE_ROWS
    )
    assert mixed_df.dtypes == docs.dtypes
    n_words = sum(len(words_of(row.text)) for row in mixed_df.collect())
    assert n_words == sum(row.taken for row in usage) == sum(row.size for row in usage)


@pytest.mark.parametrize("rows", [[], [(1, None, None), (2, " ", "a")]])
def test_empty_or_blank_input_produces_empty_mixture(spark, rows):
    mixture = mix_sources(
        documents(spark, rows, "source string"), cycling_weights([5, 2, 1])
    )
    assert [(row.target, row.taken) for row in mixture.usage().collect()] == [
        (0.0, 0)
    ] * len(rows)
    assert mixture.documents().isEmpty() and mixture.blocks().isEmpty()


def test_rejects_negative_weights(spark):
    with pytest.raises(ValueError, match="negative weight"):
        mix_sources(make_numbered_documents(spark), cycling_weights([1, -1]))


def test_mixture_matches_targets_on_stored_corpus(spark, data_dir):
    docs = read_pandas_table(data_dir).assign(
        words=lambda docs: docs.text.map(words_of).map(len)
    )
    sizes = docs.groupby("source").words.sum().to_dict()
    targets = compute_capped_shares(
        sizes, dict(zip(sorted(sizes), [5, 2, 1] * len(sizes)))
    )
    actual = queries.source_mixture(spark, data_dir).toPandas().merge(docs)
    assert (
        len(actual) == len(docs)
        and (actual["size"] == actual.words).all()
        and (actual.taken <= 3 * actual.words).all()
    )
    assert (actual.source_size == actual.source.map(sizes)).all()
    assert actual.target.tolist() == pytest.approx(actual.source.map(targets).tolist())
    assert actual.groupby("source").taken.sum().to_dict() == pytest.approx(
        targets, abs=0.5
    )


def test_falls_back_to_sort_merge_join_when_spans_exceed_hash_join_limit(spark):
    mixture = mix_sources(
        make_numbered_documents(spark), cycling_weights([5, 2, 1]), block_words=8
    )
    hash_join_df = mixture.documents()
    with session_settings(spark, {BROADCAST_BYTES: "16"}):
        merge_join_df = mixture.documents()
    assert "ShuffledHashJoin" in get_physical_plan(
        hash_join_df
    ) and "ShuffledHashJoin" not in get_physical_plan(merge_join_df)
    assert Counter(merge_join_df.collect()) == Counter(hash_join_df.collect())

from __future__ import annotations

import hashlib

from pyspark.sql.functions import col, expr

from shapescan.llm import queries, queries_sql
from shapescan.llm.bloom import split_duplicate_candidates
from shapescan.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    ascii_lower,
    documents,
    no_documents,
    odd_documents,
)
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    get_physical_plan,
    get_shuffled_columns,
)


def test_duplicate_groups_match_reference_sql(spark, data_dir):
    assert_matches_sql(
        queries.exact_duplicate_groups(spark, data_dir),
        queries_sql.EXACT_DUPLICATE_GROUPS,
        data_dir,
    )


def test_lowercases_ascii_only_and_treats_null_as_empty(spark, any_size):
    texts = ["École A", "École a", "école a", None, "", "K", "k", "K"]
    canonical_ids = [1, 1, 2, 4, 4, 5, 7, 7]
    expected = [
        (
            doc_id,
            canonical_id,
            canonical_ids.count(canonical_id),
            doc_id == canonical_id,
            hashlib.sha256(ascii_lower(text).encode()).hexdigest(),
        )
        for doc_id, (text, canonical_id) in enumerate(zip(texts, canonical_ids))
    ]
    docs = documents(spark, enumerate(texts))
    assert_same_rows(find_exact_duplicates(docs).collect(), expected)
    assert sorted(
        row.doc_id for row in drop_exact_duplicates(docs).collect()
    ) == sorted(set(canonical_ids))


def test_deduplicates_edge_case_rows(spark):
    docs = odd_documents(spark)
    deduped_df = drop_exact_duplicates(docs)
    report = find_exact_duplicates(docs).collect()
    expected = set(EDGE_CASE_ROWS) - {(0, None), (-5, "one")}
    assert deduped_df.dtypes == docs.dtypes and len(report) == len(EDGE_CASE_ROWS)
    assert_same_rows(deduped_df.select("doc_id", "text").collect(), expected)
    assert_same_rows(
        [row[:1] for row in report if row.kept], [row[:1] for row in expected]
    )


def test_handles_empty_input(spark):
    assert (
        find_exact_duplicates(no_documents(spark)).isEmpty()
        and drop_exact_duplicates(no_documents(spark)).isEmpty()
    )


def test_bloom_filter_has_no_false_negatives_for_any_group_size(spark, any_size):
    key = expr(
        "CASE WHEN id < 10000 THEN -1 WHEN id < 12000 THEN -2 - floor(sqrt(2 * (id - 9998))) ELSE id END"
    )
    df = spark.range(30_000).withColumn("key", key)
    unique_df, candidates_df = split_duplicate_candidates(df, col("key"), 30_000)
    assert (
        unique_df.filter("key < 0").isEmpty()
        and unique_df.count() + candidates_df.count() == 30_000
    )


def test_most_unique_rows_skip_shuffle(spark):
    unique_df, candidates_df = split_duplicate_candidates(
        spark.range(30_000), col("id"), 30_000
    )
    assert candidates_df.count() < 900 and not get_shuffled_columns(
        get_physical_plan(unique_df)
    )

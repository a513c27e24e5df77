"""Exact deduplication that shuffles only the duplicate candidates flagged by a Bloom filter.

Texts are compared after ASCII lowercasing, with null treated as empty. Each duplicate group keeps the
row with the largest ``doc_id``. If that row is itself duplicated, exactly one copy is kept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lower,
    max_by,
    monotonically_increasing_id,
    sha2,
    struct,
)

from shapescan.llm.bloom import split_duplicate_candidates
from shapescan.llm.texts import ascii_lower, document_id, document_text, row_struct
from shapescan.plans.lookup import skew_aware_join
from shapescan.plans.staging import stage


def find_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for each input row.

    Texts are read once, and both Bloom filter passes run on the staged digests. To avoid skew, candidates are
    pre-aggregated before the shuffle and the largest groups are broadcast rather than sent to a single task.
    """
    digest = _digest(document_text()).alias("text_sha256")
    digests = stage(
        docs.select(
            document_id(), digest, monotonically_increasing_id().alias("row_no")
        )
    )
    unique_df, candidates_df = split_duplicate_candidates(
        digests.frame, col("text_sha256"), digests.n_rows
    )
    canonical_row = F.max(struct("doc_id", "row_no")).alias("keeper")
    groups = stage(
        candidates_df.groupBy("text_sha256").agg(
            canonical_row, count("*").alias("group_size")
        )
    )
    resolved_df = skew_aware_join(
        candidates_df, groups, ["text_sha256"], weight="group_size"
    ).selectExpr(
        "doc_id",
        "keeper.doc_id AS keep_id",
        "group_size",
        "row_no = keeper.row_no AS kept",
        "text_sha256",
    )
    return resolved_df.union(
        unique_df.selectExpr("doc_id", "doc_id", "1L", "true", "text_sha256")
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return the deduplicated rows with all their columns. Rows the Bloom filter finds unique skip the shuffle.

    The filter is keyed on the Unicode-lowercased text, which is faster to compute and only adds false positives.
    """
    input_df = docs.select(document_id(), document_text(), row_struct())
    unique_df, candidates_df = split_duplicate_candidates(
        input_df, lower("text"), docs.count()
    )
    deduplicated_df = candidates_df.groupBy(_digest(col("text"))).agg(
        max_by("row", struct("doc_id")).alias("row")
    )
    return unique_df.select("row").union(deduplicated_df.select("row")).select("row.*")


def _digest(text: Column) -> Column:
    return sha2(ascii_lower(text), 256)

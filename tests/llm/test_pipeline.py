from __future__ import annotations

import pytest

import corpus_pipeline
from tests.llm.corpus import (
    documents,
    no_documents,
    odd_documents,
    generate_text,
    words_of,
)
from tests.support import get_file_mtimes


def test_each_stage_consumes_previous_stage_output(spark, tmp_path):
    long_text = generate_text(100, 3000)
    injected_texts = {
        20: None,
        21: "too short",
        22: generate_text(22).replace(" ", " | "),
        23: generate_text(23),
        24: generate_text(23).lower(),
        25: long_text,
        26: long_text + " More.",
    }
    texts = {doc_id: generate_text(doc_id) for doc_id in range(20)} | injected_texts
    rows = [
        (doc_id, text, "ab"[doc_id % 2], len(text or ""))
        for doc_id, text in texts.items()
    ]
    docs = documents(spark, rows, "source string, n_chars long")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    encoded = corpus_pipeline.run_pipeline(
        spark, str(tmp_path), str(tmp_path / "out")
    ).collect()

    *filtered, mixed = (
        spark.read.parquet(str(tmp_path / "out" / name))
        for name, _ in corpus_pipeline.STAGES[:-1]
    )
    assert all(result.dtypes == docs.dtypes for result in (*filtered, mixed))
    dropped_ids = [
        set(texts) - {row.doc_id for row in result.collect()} for result in filtered
    ]
    assert dropped_ids == [{20, 21, 22}, {20, 21, 22, 23}, {20, 21, 22, 23, 26}]
    mixed = mixed.collect()
    words_per_source = {
        source: sum(len(words_of(row.text)) for row in mixed if row.source == source)
        for source in "ab"
    }
    assert words_per_source == {"a": round(5520 * 5 / 7), "b": round(5520 * 2 / 7)}
    assert all(
        row.n_chars == len(row.text) and row.text in texts[row.doc_id] for row in mixed
    )
    assert sorted(row.doc_id for row in encoded if row.sample_no == 0) == sorted(
        row.doc_id for row in mixed
    )
    assert all(row.round_trips for row in encoded)


@pytest.mark.parametrize(
    ("make", "any_left"), [(odd_documents, True), (no_documents, False)]
)
def test_handles_edge_case_and_empty_tables(spark, tmp_path, make, any_left):
    make(spark).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty() != any_left


def test_resuming_failed_run_skips_completed_stages(spark, tmp_path, monkeypatch):
    def run_stages(second_condition, resume):
        first_stage = ("first", lambda spark, docs, folder: docs.filter("doc_id > 0"))
        second_stage = (
            "second",
            lambda spark, docs, folder: docs.filter(second_condition),
        )
        monkeypatch.setattr(corpus_pipeline, "STAGES", [first_stage, second_stage])
        return corpus_pipeline.run_pipeline(
            spark, str(tmp_path), str(tmp_path / "out"), resume
        )

    documents(spark, enumerate("abc"), partitions=1).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    with pytest.raises(Exception, match="stopped on purpose"):
        run_stages(
            "assert_true(doc_id < 2, 'stopped on purpose') IS NULL", resume=False
        )
    first_stage_mtimes = get_file_mtimes(tmp_path / "out" / "first")
    with pytest.raises(FileExistsError):
        run_stages("doc_id < 2", resume=False)
    assert run_stages("doc_id < 2", resume=True).collect() == [(1, "b")]
    assert get_file_mtimes(tmp_path / "out" / "first") == first_stage_mtimes

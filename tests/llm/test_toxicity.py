"""Tests for toxicity scoring. The insults in these texts are synthetic test data."""

from __future__ import annotations

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import expr

from shapescan.llm import queries
from shapescan.llm.label_model import fit_label_model
from shapescan.llm.samples import sample_by_hash, join_deduplicated_texts
from shapescan.llm.toxicity import fit_toxicity, score_toxicity
from shapescan.llm.voters import compute_vote_bitmasks, default_labeling_functions
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    no_documents,
    odd_documents,
    generate_text,
    read_pandas_table,
)
from tests.support import table


def test_labeling_functions_match_whole_words_stems_and_patterns():
    labeling_functions = default_labeling_functions(["grum*"])
    expected = {
        "A classy oxymoron on a trashcan.": set(),
        "“IDIOT”, " + generate_text(1, 200): {"insults"},
        "Shut up, you're such a grumble and stup1d scum": {
            "dismissal",
            "name_calling",
            "masked_word",
            "dehumanising",
            "learned_stems",
            "several_terms",
            "dense_terms",
        },
        "": set(),
    }
    bitmasks = compute_vote_bitmasks(pa.array(expected), labeling_functions)
    actual = [
        {lf.name for bit, lf in enumerate(labeling_functions) if bitmask >> bit & 1}
        for bitmask in bitmasks
    ]
    assert actual == list(expected.values())


def test_label_model_estimates_accuracies_and_correlations_without_labels():
    rng = np.random.default_rng(0)
    true_labels = rng.random(40_000) < 0.2
    rates = np.array(
        [[0.02, 0.01, 0.03, 0.02, 0.1, 0.3], [0.7, 0.5, 0.8, 0.6, 0.6, 0.3]]
    )
    votes = rng.random((len(true_labels), 6)) < rates[true_labels.astype(int)]
    votes = np.column_stack(
        [votes, votes[:, 4] & (rng.random(len(true_labels)) < 0.95)]
    ).astype(int)
    vote_patterns, counts = np.unique(votes, axis=0, return_counts=True)
    model = fit_label_model(vote_patterns, counts, np.full(len(vote_patterns), np.nan))
    assert model.prevalence == pytest.approx(0.2, abs=0.01)
    assert model.accuracies == pytest.approx(
        true_labels @ votes / votes.sum(axis=0), abs=0.02
    )
    assert (
        model.parents[6] == 4
        and model.correlations[4, 6] > 0.9
        and abs(model.correlations[0, 1]) < 0.05
    )
    p_correlated, p_independent = model.posterior(
        np.array([[0, 0, 0, 0, 1, 0, 1], [1, 1, 0, 0, 0, 0, 0]])
    )
    assert p_correlated < 0.1 and p_independent > 0.9


def test_learns_out_of_lexicon_words_from_cooccurrence(spark):
    rng = random.Random(1)

    def make_toxic_text(seed):
        lexicon_words = rng.sample(["idiot", "scum", "stupid", "loser"], 2)
        return " ".join([generate_text(seed, 60), *lexicon_words, "zorgle", "zorgling"])

    model = fit_toxicity(
        documents(
            spark,
            [
                (i, make_toxic_text(i) if i % 8 == 0 else generate_text(i, 60))
                for i in range(800)
            ],
        )
    )
    assert any(term.startswith("zorg") for term in model.classifier.terms)
    unseen = [
        generate_text(900, 60),
        generate_text(901, 60) + " zorgled zorgles zorgle",
        generate_text(902, 60) + " you vile imbecile bastard",
    ]
    scored_df = score_toxicity(documents(spark, enumerate(unseen)), model.classifier)
    scores = [row.score for row in sorted(scored_df.collect())]
    assert scores[0] < 0.05 and min(scores[1:]) > 0.7


def test_edge_case_rows(spark):
    labels = table(
        spark,
        "doc_id long, toxic int",
        [(0, 0), (1, 0), (20, 0), (20, 1), (21, None), (None, 1)],
    )
    docs = odd_documents(spark)
    scores = score_toxicity(docs, fit_toxicity(docs, labels).classifier).collect()
    assert len(scores) == len(EDGE_CASE_ROWS) and all(
        0 < row.score < 0.5 for row in scores
    )


def test_empty_training_set_falls_back_to_lexicon(spark):
    classifier = fit_toxicity(no_documents(spark)).classifier
    assert score_toxicity(no_documents(spark), classifier).isEmpty()
    empty_score, benign_score, toxic_score = classifier.scores(
        pa.array(["", "good morning", "you stupid idiot"])
    )
    assert empty_score == benign_score < 0.1 and toxic_score > 0.7


def test_sample_is_bounded_deterministic_and_deduplicated(spark, any_size):
    df = spark.range(9000).selectExpr(
        "id AS doc_id", "if(id < 5, NULL, 'large') AS kind"
    )
    sampled_rows = set(sample_by_hash(df, 40, ["kind"]).collect())
    assert len(sampled_rows) == 45 and sampled_rows == set(
        sample_by_hash(df.repartition(5), 40, ["kind"]).collect()
    )
    docs = documents(spark, [(i, generate_text(min(i, 3))) for i in range(30)])
    assert sorted(
        row.doc_id
        for row in join_deduplicated_texts(docs.select("doc_id"), docs).collect()
    ) == [0, 1, 2, 3]
    near_duplicates = documents(
        spark,
        [(i, f"{generate_text(0, 300)} {generate_text(i, 10)}") for i in range(500)],
    )
    assert (
        join_deduplicated_texts(
            near_duplicates.select("doc_id"), near_duplicates
        ).count()
        <= 2
    )


def test_held_out_predictions_are_accurate_without_label_leakage(
    spark, data_root, tmp_path
):
    data_dir = f"{data_root}/sf0.1"
    scored = queries.toxicity_scores(spark, data_dir).toPandas().sort_values("doc_id")
    assert scored.held_out.tolist() == [
        zlib.crc32(str(doc_id).encode()) % 3 == 1 for doc_id in scored.doc_id
    ]
    holdout = scored[scored.held_out].merge(read_pandas_table(data_dir, "labels"))
    assert (
        holdout[holdout.predicted == 1].toxic.mean() > 0.97
        and holdout[holdout.toxic == 1].predicted.mean() > 0.9
    )

    (tmp_path / "documents.parquet").symlink_to(f"{data_dir}/documents.parquet")
    flipped_label = expr("if(crc32(string(doc_id)) % 3 = 1, 1 - toxic, toxic)")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    labels.withColumn("toxic", flipped_label).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    rescored = (
        queries.toxicity_scores(spark, str(tmp_path)).toPandas().sort_values("doc_id")
    )
    assert rescored.score.tolist() == pytest.approx(scored.score.tolist(), abs=1e-4)

from __future__ import annotations

import random

import pytest

from shapescan.llm import queries
from shapescan.llm.language import fit_dictionaries, identify_language
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    no_documents,
    odd_documents,
    generate_text,
    read_pandas_table,
    words_of,
)

# Two synthetic languages of 300 words each.
VOCABULARIES = {
    "aa": words_of(generate_text(1, 300, "aeklmnr").lower()),
    "oo": words_of(generate_text(2, 300, "oöustvz").lower()),
}


def generate_language_text(language, seed, n_words=80):
    return " ".join(random.Random(seed).choices(VOCABULARIES[language], k=n_words))


def make_training_documents(spark):
    rows = [
        (doc_id, generate_language_text(language, doc_id), language)
        for doc_id, language in enumerate(["aa"] * 10 + ["oo"] * 30)
    ]
    return documents(
        spark,
        [
            *rows,
            (50, generate_language_text("aa", 50), None),
            (51, None, "aa"),
            (52, "42", "xx"),
        ],
        "lang string",
    )


@pytest.fixture(scope="module")
def dictionaries(spark):
    return fit_dictionaries(make_training_documents(spark))


def test_dictionaries_end_with_most_frequent_words(spark, dictionaries, any_size):
    assert list(dictionaries) == ["oo", "aa"]
    for language, content in fit_dictionaries(
        make_training_documents(spark), dictionary_bytes=200
    ).items():
        assert 180 < len(content) <= 200 and dictionaries[language].endswith(content)


def test_predicts_best_compressing_language_unless_margin_is_low(spark, dictionaries):
    mixed_text = (
        generate_language_text("aa", 3, 2000)
        + " "
        + generate_language_text("oo", 4, 9000)
    )
    uppercase_text = generate_language_text("oo", 101).upper().replace(" ", "!! ")
    texts = [
        generate_language_text("aa", 100),
        uppercase_text,
        mixed_text,
        "привет мир " * 9,
        "q",
    ]
    predictions = sorted(
        identify_language(documents(spark, enumerate(texts)), dictionaries).collect()
    )
    assert [row.language for row in predictions] == ["aa", "oo", "oo", "und", "und"]
    assert [row.rejected for row in predictions] == [False, False, False, True, True]
    assert predictions[0].score > 0.99 and (
        predictions[4].best_language,
        predictions[4].score,
        predictions[4].margin,
    ) == ("oo", 0.5, 0.0)


def test_handles_edge_case_rows(spark):
    docs = odd_documents(spark)
    predictions = identify_language(docs, fit_dictionaries(docs, "source")).collect()
    assert len(predictions) == len(EDGE_CASE_ROWS) and all(
        0 <= row.score <= 1 for row in predictions
    )
    assert sorted(row.doc_id for row in predictions if row.best_language == "und") == [
        0,
        1,
        2,
        6,
    ]


def test_handles_empty_input_and_fewer_than_two_languages(spark, dictionaries):
    assert fit_dictionaries(no_documents(spark)) == {}
    assert identify_language(no_documents(spark), dictionaries).isEmpty()
    docs = documents(spark, [(1, "word")])
    assert identify_language(docs, {}).first().language == "und"
    assert identify_language(docs, {"aa": b" a "}).first().language == "aa"


def test_held_out_accuracy(spark, data_dir):
    predictions = (
        queries.document_languages(spark, data_dir)
        .where("held_out")
        .toPandas()
        .merge(read_pandas_table(data_dir))
    )
    is_correct = predictions.lang_pred == predictions.lang
    assert (
        is_correct.mean() > 0.98
        and is_correct[~predictions.rejected].mean() > 0.995
        and predictions.rejected.mean() < 0.03
    )

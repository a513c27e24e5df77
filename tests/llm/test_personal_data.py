"""All addresses and card, account and phone numbers in these tests are synthetic or published test values."""

from __future__ import annotations

import hashlib
import random
import re

from shapescan.llm import queries
from shapescan.llm.personal_data import CORE_RECOGNIZERS, find_personal_data
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    no_documents,
    odd_documents,
    read_pandas_table,
)
from tests.support import assert_same_rows, get_physical_plan


def extract_digits(text):
    return [int(char) for char in text if char in "0123456789"]


def passes_luhn(digits):
    return (
        sum(
            sum(divmod(digit * (1 + pos % 2), 10))
            for pos, digit in enumerate(reversed(digits))
        )
        % 10
        == 0
    )


PII_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda text: True),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda text: all(int(octet) <= 255 for octet in text.split(".")),
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda text: 14 <= len(extract_digits(text)) <= 19
        and passes_luhn(extract_digits(text)),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda text: 10 <= len(extract_digits(text)) <= 15,
    ),
}


def core_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in PII_RULES.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def collect_personal_data(spark, texts, **options):
    return sorted(
        find_personal_data(documents(spark, enumerate(texts)), **options).collect()
    )


def test_core_spans_match_reference_regexes(spark):
    fragments = [
        *"@@..-- +()_aé😀\n",
        "0",
        "12",
        "255.",
        "256.",
        "0000001.",
        "1.2.3.4",
        "+49 30 1234567",
        "x@y.z",
    ]
    fragments += ["4111 1111 ", "1111 1111", "30569309025904"]
    rng = random.Random(0)
    texts = ["".join(rng.choices(fragments, k=40)) for _ in range(1500)]
    actual = [
        [span[:3] for span in row.spans]
        for row in collect_personal_data(spark, texts, recognizers=CORE_RECOGNIZERS)
    ]
    assert actual == [core_spans(text) for text in texts]
    assert {span[0] for spans in actual for span in spans} == set(PII_RULES)


def test_redaction_uses_checksums_and_context(spark):
    expected = {
        "Pay DE89 3704 0044 0532 0130 00 NOW or GB82WEST12345698765432.": "Pay <IBAN> NOW or <IBAN>.",
        "Pay DE88 3704 0044 0532 0130 00": None,
        "card 4111-1111-1111-1111, not 4111-1111-1111-1112": "card <CARD>, not 4111-1111-1111-1112",
        "SSN: 078-05-1120": "SSN: <SSN>",
        "SSN: 666-05-1120": None,
        "see 078-05-1120 and 011000015 and 202-555-0143": None,
        "011000015 (routing), not 011000016": "<ROUTING_NUMBER> (routing), not 011000016",
        "Call (202) 555-0143 or 202.555.0199": "Call <LOCAL_PHONE> or <LOCAL_PHONE>",
        "call about order 202-555-0143": None,
        "recall 202-555-0143": None,
        "host 2001:db8::8a2e:370:7334 at 12:30:45 in std::vector": "host <IPV6> at 12:30:45 in std::vector",
        "﻿😀 1.2.3.4@example.org﻿ é +1 202 555 0143": "﻿😀 <EMAIL>﻿ é <PHONE>",
    }
    assert [row.redacted for row in collect_personal_data(spark, expected)] == [
        redacted or text for text, redacted in expected.items()
    ]


def test_context_words_adjust_score(spark):
    texts = [
        "server 10.0.0.1",
        "it is 10.0.0.1",
        "version 10.0.0.1",
        "server" + " " * 40 + "10.0.0.1",
    ]
    assert [row.spans[0].score for row in collect_personal_data(spark, texts)] == [
        1.0,
        0.75,
        0.5,
        0.75,
    ]
    assert [
        len(row.spans) for row in collect_personal_data(spark, texts, min_score=0.7)
    ] == [1, 1, 0, 1]


def test_context_window_extends_past_other_numbers(spark):
    texts = [
        "card 12/25, 03/27, no. 4111111111111111",
        "4111111111111111, 12/25, card",
        "12/25, 4111111111111111",
    ]
    assert [row.spans[0].score for row in collect_personal_data(spark, texts)] == [
        1.0,
        1.0,
        0.8,
    ]


def test_ignores_words_truncated_by_context_window(spark):
    before = "😀" * 36 + " 202-555-0143"
    after = "202-555-0143 " + "😀" * 16
    texts = [
        f"tel{before}",
        f"hotel{before}",
        f"tel {before}",
        f"{after}tel",
        f"{after}telescope",
        f"{after} tel",
    ]
    assert [len(row.spans) for row in collect_personal_data(spark, texts)] == [
        1,
        0,
        0,
        1,
        0,
        0,
    ]


def test_handles_long_character_runs_and_many_spans(spark):
    n = 150_000
    runs = [
        "11" * n,
        "1 " * n,
        "aa" * n + "@",
        "a@" + "b." * n,
        "+1" + "((" * n,
        "1:" * n,
    ]
    *long_run_rows, many_spans_row = collect_personal_data(
        spark, [*runs, "é a@example.org " * 30_000]
    )
    assert [len(row.spans) for row in long_run_rows] == [0, 0, 0, 1, 0, 0]
    assert [span.start for span in many_spans_row.spans] == list(range(2, 480_000, 16))
    assert many_spans_row.redacted == "é <EMAIL> " * 30_000


def test_edge_case_rows_are_not_redacted(spark):
    actual = find_personal_data(odd_documents(spark)).collect()
    assert_same_rows(
        actual, [(doc_id, [], text or "") for doc_id, text in EDGE_CASE_ROWS]
    )
    assert find_personal_data(no_documents(spark)).isEmpty()


def test_plan_has_no_python_udfs_or_shuffles(spark):
    plan = get_physical_plan(
        find_personal_data(
            spark.range(3).selectExpr("id AS doc_id", "string(id) AS text")
        )
    )
    assert not re.search("Python|Arrow|Exchange", plan)


def test_report_matches_reference_on_stored_corpus(spark, data_dir):
    docs, expected = read_pandas_table(data_dir), []
    for doc_id, spans in zip(docs.doc_id, map(core_spans, docs.text)):
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        counts = [sum(span[0] == kind for span in spans) for kind in PII_RULES]
        expected.append(
            (
                doc_id,
                *counts,
                hashlib.sha256(serialized_spans.encode()).hexdigest(),
                serialized_spans,
            )
        )
    assert_same_rows(queries.personal_data_report(spark, data_dir).collect(), expected)

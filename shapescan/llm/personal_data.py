"""Detect and redact personal data (PII) using only Spark SQL functions.

A regular expression finds candidate spans, a checksum or range check validates them, and context words
raise or lower their score. Each row is processed independently, so no shuffle is needed. Offsets are in
code points, and end offsets are exclusive.
"""

from __future__ import annotations

import string
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_join,
    array_max,
    array_position,
    call_function,
    coalesce,
    col,
    concat,
    concat_ws,
    decode,
    encode,
    forall,
    get,
    greatest,
    least,
    left,
    lit,
    log2,
    position,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    replace,
    reverse,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    upper,
    when,
)

from shapescan.llm.texts import select_id_and_text

_CHARS_BEFORE, _CHARS_AFTER = 40, 20
_SUPPORT, _DOUBT = 0.35, 0.25
_SPAN_TYPE = "struct<kind:string,start:int,end:int,score:double>"


@dataclass(frozen=True)
class Recognizer:
    """Detection rules for one kind of personal data.

    ``pattern`` finds leftmost, non-overlapping matches; those that fail the ``confirms`` validator are
    dropped and not retried. ``needs`` is a prefilter regex: texts that do not match it are skipped.
    A valid span starts at ``score``, gains 0.35 if a ``supporting`` word is in its context and loses 0.25
    if a ``doubting`` word is. A context word must lie entirely within the 40 code points before the span
    or the 20 after it.
    """

    kind: str
    pattern: str
    confirms: Callable[[Column], Column]
    score: float
    supporting: Sequence[str] = ()
    doubting: Sequence[str] = ()
    needs: str = "[0-9]"


def passes_luhn(digits: Column) -> Column:
    """Validate the Luhn checksum: with every second digit from the right doubled, the digit sum is 0 mod 10."""
    terms = transform(
        _to_base36_values(reverse(digits)),
        lambda d, i: when((i % 2 == 1) & (d < 9), 2 * d % 9).otherwise(d),
    )
    return _array_sum(terms) % 10 == 0


def passes_mod_97(account: Column) -> Column:
    """Validate the ISO 13616 checksum: with its first four characters moved to the end, the number is 1 mod 97."""
    rotated = concat(substr(account, lit(5)), left(account, lit(4)))
    return (
        aggregate(
            _to_base36_values(rotated),
            lit(0),
            lambda acc, x: (acc * when(x > 9, 100).otherwise(10) + x) % 97,
        )
        == 1
    )


def _to_base36_values(characters: Column) -> Column:
    """Map digits to 0-9 and the letters A-Z to 10-35."""
    alphabet = lit(string.digits + string.ascii_uppercase)
    return transform(
        regexp_extract_all(characters, lit("[0-9A-Z]"), 0),
        lambda c: position(c, alphabet) - 1,
    )


def _array_sum(numbers: Column) -> Column:
    return aggregate(numbers, lit(0), lambda acc, x: acc + x)


def _extract_digits(match: Column) -> Column:
    return regexp_replace(match, "[^0-9]+", "")


def _always_true(match: Column) -> Column:
    return lit(True)


def _is_ipv4(match: Column) -> Column:
    return forall(
        split(match, r"\."),
        lambda octet: coalesce(octet.try_cast("int") <= 255, lit(False)),
    )


def _is_ipv6(match: Column) -> Column:
    n_groups = regexp_count(match, lit("[^:]+"))
    n_double_colons = regexp_count(match, lit("::"))
    has_valid_groups = ((n_double_colons == 0) & (n_groups == 8)) | (
        (n_double_colons == 1) & n_groups.between(3, 7)
    )
    return has_valid_groups & ~match.rlike(":::|[^:]:$")


def _is_card(match: Column) -> Column:
    return F.length(_extract_digits(match)).between(14, 19) & passes_luhn(
        _extract_digits(match)
    )


def _is_phone(match: Column) -> Column:
    return F.length(_extract_digits(match)).between(10, 15)


def _is_iban(match: Column) -> Column:
    return passes_mod_97(replace(match, lit(" ")))


def _is_social_security_number(match: Column) -> Column:
    return ~match.rlike("^(?:000|666|9)|-00-|0000$")


def _is_routing_number(match: Column) -> Column:
    return (
        _array_sum(
            transform(
                _to_base36_values(match),
                lambda digit, i: digit * get(lit([3, 7, 1]), i % 3),
            )
        )
        % 10
        == 0
    )


# Country codes grouped by IBAN length.
_IBAN_COUNTRIES_BY_LENGTH = {
    15: "NO",
    16: "BE",
    18: "DK FI FO GL NL",
    19: "MK SI",
    20: "AT BA EE KZ LT LU XK",
    21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL IQ TL",
    24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "PT",
    26: "IS TR",
    27: "FR GR IT MC MR SM",
    28: "AL AZ BY CY DO GT HU LB PL SV",
    29: "BR EG PS QA UA",
    30: "JO KW MU",
    31: "MT SC",
}
_IBAN_PATTERN = "|".join(
    f"(?:{countries.replace(' ', '|')})[0-9]{{2}}(?: ?[A-Z0-9]){{{length - 4}}}"
    for length, countries in _IBAN_COUNTRIES_BY_LENGTH.items()
)
_PHONE_CONTEXT_WORDS = (
    "phone",
    "telephone",
    "tel",
    "call",
    "mobile",
    "cell",
    "fax",
    "telefon",
    "téléphone",
    "teléfono",
)
_NEGATIVE_CONTEXT_WORDS = (
    "order",
    "invoice",
    "serial",
    "isbn",
    "tracking",
    "part",
    "sku",
)

# Lookbehinds and possessive quantifiers keep matching linear and avoid stack overflows on very long inputs.
CORE_RECOGNIZERS = (
    Recognizer(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        _always_true,
        0.85,
        supporting=("email", "mail", "contact", "courriel", "correo"),
        needs="@",
    ),
    Recognizer(
        "ip",
        r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
        _is_ipv4,
        0.75,
        supporting=("ip", "address", "host", "server", "client"),
        doubting=("version", "release", "section"),
    ),
    Recognizer(
        "card",
        r"[0-9](?:[ -]?[0-9])++",
        _is_card,
        0.8,
        supporting=(
            "card",
            "credit",
            "debit",
            "visa",
            "mastercard",
            "amex",
            "karte",
            "carte",
            "tarjeta",
        ),
        doubting=_NEGATIVE_CONTEXT_WORDS,
    ),
    Recognizer(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        _is_phone,
        0.75,
        _PHONE_CONTEXT_WORDS,
        _NEGATIVE_CONTEXT_WORDS,
    ),
)
RECOGNIZERS = (
    *CORE_RECOGNIZERS,
    Recognizer(
        "iban",
        rf"(?=[A-Z]{{2}}[0-9])(?<![A-Za-z0-9])(?:{_IBAN_PATTERN})(?![A-Za-z0-9])",
        _is_iban,
        0.8,
        supporting=("iban", "account", "bank", "transfer", "konto", "compte", "cuenta"),
    ),
    Recognizer(
        "ipv6",
        r"(?<![\w:])[0-9A-Fa-f]{1,4}+(?::[0-9A-Fa-f]{0,4}+){2,7}+(?![\w:])",
        _is_ipv6,
        0.6,
        supporting=("ip", "ipv6", "address", "host", "server", "client"),
        needs=":",
    ),
    Recognizer(
        "ssn",
        r"[0-9](?<![\w-].)[0-9]{2}-[0-9]{2}-[0-9]{4}(?![\w-])",
        _is_social_security_number,
        0.4,
        supporting=("ssn", "social security", "taxpayer"),
        doubting=_NEGATIVE_CONTEXT_WORDS,
    ),
    Recognizer(
        "routing_number",
        r"[0-9](?<![\w.-].)[0-9]{8}(?![\w-])",
        _is_routing_number,
        0.25,
        supporting=("routing", "aba", "bank", "wire"),
        doubting=_NEGATIVE_CONTEXT_WORDS,
    ),
    Recognizer(
        "local_phone",
        r"(?=[0-9(])(?<![\w+.-])(?<![0-9] )(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![\w-])",
        _always_true,
        0.35,
        supporting=_PHONE_CONTEXT_WORDS,
        doubting=_NEGATIVE_CONTEXT_WORDS,
    ),
)


def find_personal_data(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = 0.5,
) -> DataFrame:
    """Return ``doc_id``, the detected ``spans`` and the ``redacted`` text per row. Null text is treated as empty.

    Each span has ``kind``, ``start``, ``end`` and a ``score`` of at least ``min_score``. Spans are sorted by
    start offset, then by recognizer order; spans of different kinds may overlap. At the default ``min_score``,
    valid matches from core recognizers are kept regardless of context, and the lowest-scoring recognizers
    require a supporting context word.
    """
    text = col("text")
    prefilter_cols = {
        pattern: f"_cue_{i}"
        for i, pattern in enumerate(sorted({r.needs for r in recognizers}))
    }
    rows = select_id_and_text(docs).withColumns(
        {name: text.rlike(pattern) for pattern, name in prefilter_cols.items()}
    )
    empty = array().cast(f"array<{_SPAN_TYPE}>")
    spans = concat(
        empty,
        *(
            when(col(prefilter_cols[r.needs]), _find_spans(text, r)).otherwise(empty)
            for r in recognizers
        ),
    )
    kinds = lit([recognizer.kind for recognizer in recognizers]).cast("array<string>")
    keyed_spans = transform(
        F.filter(spans, lambda span: span["score"] >= min_score),
        lambda span: struct(
            span["start"], array_position(kinds, span["kind"]), span.alias("span")
        ),
    )
    doc_spans = rows.withColumn("spans", sort_array(keyed_spans)["span"])
    return doc_spans.select(
        "doc_id", "spans", redact(text, col("spans")).alias("redacted")
    )


def redact(text: Column, spans: Column) -> Column:
    """Replace each span with a tag such as ``<EMAIL>``. Spans must be sorted; overlapping spans share one tag."""

    def replace_spans(code_points: Column, max_ends: Column) -> Column:
        def build_segment(span: Column, i: Column) -> Column:
            prev_end = coalesce(get(max_ends, i - 1), lit(0))
            tag = concat(lit("<"), upper(span["kind"]), lit(">"))
            return when(
                span["start"] >= prev_end,
                concat(_substring_utf32(code_points, prev_end, span["start"]), tag),
            )

        suffix = _substring_utf32(code_points, array_max(max_ends), F.length(text))
        return concat(array_join(transform(spans, build_segment), ""), suffix)

    redacted = _let(
        replace_spans, encode(text, "UTF-32"), _prefix_scan(spans["end"], greatest)
    )
    return when(size(spans) > 0, redacted).otherwise(text)


def _substring_utf32(code_points: Column, start: Column, end: Column) -> Column:
    """Slice UTF-32 text by code point offset. UTF-32 allows random access, whereas UTF-8 needs a linear scan."""
    byte_slice = substr(code_points, 4 * start + 1, 4 * (end - start))
    return decode(concat(lit("\ufeff".encode("utf-32-be")), byte_slice), "UTF-32")


def _find_spans(text: Column, recognizer: Recognizer) -> Column:
    """Find and score valid matches. The context has one extra code point on each side to detect word boundaries."""
    n_before = _CHARS_BEFORE + 1
    n_after = _CHARS_AFTER + 1
    padded = encode(concat(lit(" " * n_before), text, lit(" ")), "UTF-32")

    def score_span(code_points: Column, span: Column) -> Column:
        start, end = span["start"], span["end"]
        contexts = _substring_utf32(
            code_points, start, start + n_before
        ), _substring_utf32(code_points, n_before + end, n_before + end + n_after)
        return struct(
            lit(recognizer.kind),
            start,
            end,
            _score_context(concat_ws(" ", *contexts), recognizer),
        ).cast(_SPAN_TYPE)

    def score_spans(spans: Column) -> Column:
        code_points = when(size(spans) > 0, padded)
        return _let(
            lambda encoded: transform(spans, lambda span: score_span(encoded, span)),
            code_points,
        )

    return _let(score_spans, _find_valid_match_offsets(text, recognizer))


def _find_valid_match_offsets(text: Column, recognizer: Recognizer) -> Column:
    """Return the start and end offsets of matches that pass validation.

    Spark does not expose match positions, so they are derived from the cumulative lengths of the matches
    and the gaps between them.
    """

    def compute_offsets(matches: Column, gaps: Column) -> Column:
        def build_span(end: Column, i: Column) -> Column:
            bounds = (end - F.length(matches[i])).alias("start"), end.alias("end")
            return when(recognizer.confirms(matches[i]), struct(*bounds))

        lengths = transform(
            matches, lambda match, i: F.length(gaps[i]) + F.length(match)
        )
        return array_compact(
            transform(_prefix_scan(lengths, lambda a, b: a + b), build_span)
        )

    def locate_matches(matches: Column) -> Column:
        return _let(
            lambda gaps: compute_offsets(matches, gaps),
            when(size(matches) > 0, split(text, recognizer.pattern)),
        )

    return _let(locate_matches, regexp_extract_all(text, lit(recognizer.pattern), 0))


def _score_context(context: Column, recognizer: Recognizer) -> Column:
    score = lit(recognizer.score)
    for context_words, delta in (
        (recognizer.supporting, _SUPPORT),
        (recognizer.doubting, -_DOUBT),
    ):
        if context_words:
            alternation = "|".join(rf"\Q{word}\E" for word in context_words)
            score += when(
                context.rlike(rf"(?iu)\P{{L}}(?:{alternation})\P{{L}}"), delta
            ).otherwise(0.0)
    return F.round(greatest(lit(0.0), least(lit(1.0), score)), 4)


def _prefix_scan(
    numbers: Column, combine: Callable[[Column, Column], Column]
) -> Column:
    """Compute inclusive prefix sums or maxima of non-negative numbers.

    The stride doubles on each pass (Hillis-Steele scan), because appending to an array would take quadratic time.
    """

    def step(acc: Column, exponent: Column) -> Column:
        stride = call_function("shiftleft", lit(1), exponent)
        return transform(
            acc, lambda value, i: combine(value, coalesce(get(acc, i - stride), lit(0)))
        )

    def scan(values: Column) -> Column:
        return aggregate(
            sequence(lit(0), log2(size(values) + 1).cast("int")), values, step
        )

    return _let(scan, numbers.cast("array<int>"))


def _let(body: Callable[..., Column], *values: Column) -> Column:
    """Return ``body(*values)``, evaluating each value only once even if a lambda in ``body`` reuses it."""
    bindings = struct(*(value.alias(f"v{i}") for i, value in enumerate(values)))
    return transform(
        array(bindings), lambda row: body(*(row[f"v{i}"] for i in range(len(values))))
    )[0]

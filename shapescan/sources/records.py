"""Parse biopsy records from the lines of headerless CSV files.

Lines are split on every comma; quotes are treated as literal characters. A line is *blank* if it
contains only spaces, *malformed* if it has too many fields or a non-missing field of the wrong type,
and otherwise a *record*. Short lines are padded with nulls.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    count_if,
    get,
    lit,
    transform,
    when,
)

from shapescan.functions.fields import (
    MISSING_MARKERS,
    is_integer,
    is_missing,
    is_number,
    unless_missing,
)
from shapescan.plans.lookup import skew_aware_join
from shapescan.plans.projections import with_non_inlined_column
from shapescan.plans.ranking import with_ranks
from shapescan.plans.staging import stage
from shapescan.sources.files import require_input
from shapescan.sources.layout import FEATURES, FIELDS

# Fast path: nearly every line matches this regex, which only accepts numbers too short to overflow.
# Only the remaining lines are validated field by field.
_MARKER = "|".join(map(re.escape, MISSING_MARKERS))
_SHORT_NUMBER = r"\d{1,99}+\.\d*|\d{1,99}+|-\d{1,99}+(?:\.\d*)?"
_PLAIN_RECORD = rf"\A(?:\d{{1,18}}+|{_MARKER})(?:,[^,]*+(?:,(?:{_SHORT_NUMBER}|{_MARKER})){{0,{len(FEATURES)}}})?\z"


class ParsedLines(NamedTuple):
    records: DataFrame
    malformed: DataFrame
    n_records: int


def read_lines(
    spark: SparkSession, path: str, line_sep: str | None = "\n", streaming: bool = False
) -> DataFrame:
    """Read the ``file_path`` and ``line_text`` of every line in a file, directory or glob.

    If ``line_sep`` is None, both LF and CRLF line endings are accepted.
    """
    require_input(spark, path)
    reader = spark.readStream if streaming else spark.read
    lines = reader.text(path, lineSep=line_sep or "\n", recursiveFileLookup=True)
    text_expr = (
        "value"
        if line_sep
        else r"if(endswith(value, '\r'), left(value, length(value) - 1), value)"
    )
    return lines.selectExpr("_metadata.file_path", f"{text_expr} AS line_text")


def read_deliveries(
    spark: SparkSession, path: str, line_sep: str | None = "\n"
) -> DataFrame:
    """Like ``read_lines``, but add a 1-based ``line_no`` and a ``delivery_id`` hashed from path and content.

    A reused file name with different content is therefore a new delivery. Large files are still read in
    splits, which are ordered by their start offset.
    """
    lines_with_offsets = read_lines(spark, path, line_sep).selectExpr(
        "*", "_metadata.file_block_start", "monotonically_increasing_id() AS seen"
    )
    ranked = with_ranks(
        stage(lines_with_offsets), ["file_path"], ["file_block_start", "seen"], lit(1)
    )
    lines = stage(
        ranked.selectExpr("n_before + 1 AS line_no", "file_path", "line_text")
    ).frame
    deliveries = lines.groupBy("file_path").agg(
        F.expr(
            "xxhash64(file_path, bit_xor(xxhash64(line_no, line_text))) AS delivery_id"
        ),
        F.expr("count(1) AS n_lines"),
    )
    return skew_aware_join(lines, stage(deliveries), ["file_path"], "n_lines").select(
        "delivery_id", *lines.columns
    )


def is_blank() -> Column:
    return F.expr("trim(line_text) = ''")


def is_malformed() -> Column:
    matches_fast_path = col("line_text").rlike(_PLAIN_RECORD)
    is_invalid = (n_fields() > len(FIELDS)) | (_first_invalid_field_position() > 0)
    return when(matches_fast_path | is_blank(), False).otherwise(is_invalid)


def n_fields() -> Column:
    return F.expr("octet_length(line_text) - octet_length(replace(line_text, ',')) + 1")


def split_nullable_fields() -> Column:
    """Split the line into fields, replacing missing values with null."""
    return transform(_split_line(), unless_missing)


def parse_records(lines: DataFrame, field_names: Sequence[str] = FIELDS) -> DataFrame:
    """Parse each record in ``line_text`` into typed columns, placed after the other columns of ``lines``."""
    return _parse_fields(
        _with_pushdown_barrier(lines).filter(~is_blank() & ~is_malformed()), field_names
    )


def parse_and_validate_lines(
    lines: DataFrame, field_names: Sequence[str] = FIELDS
) -> ParsedLines:
    """Return the typed records and the output of ``get_malformed_lines`` in a single pass over the text."""
    flagged = with_non_inlined_column(
        _with_pushdown_barrier(lines).filter(~is_blank()),
        "_is_malformed",
        is_malformed(),
    )
    separated = flagged.withColumns(
        {
            "_malformed_text": F.expr("if(_is_malformed, line_text, NULL)"),
            "line_text": F.expr("if(_is_malformed, NULL, line_text)"),
        }
    )
    staged = stage(
        _parse_fields(separated, field_names), n_records=count_if(~col("_is_malformed"))
    )
    malformed = staged.frame.filter("_is_malformed").withColumnRenamed(
        "_malformed_text", "line_text"
    )
    records = staged.frame.filter("NOT _is_malformed").select(*field_names)
    return ParsedLines(
        records,
        get_malformed_lines(malformed.select(*lines.columns)),
        staged.observed["n_records"],
    )


def get_malformed_lines(lines: DataFrame) -> DataFrame:
    """Return the malformed lines unchanged, with the rejection reason and the first invalid field."""
    has_too_many_fields = col("n_fields") > len(FIELDS)
    reason = when(has_too_many_fields, "too_many_fields").when(
        col("field_no") == 1, "bad_id"
    )
    return (
        _with_pushdown_barrier(lines)
        .filter(is_malformed())
        .withColumn("n_fields", n_fields())
        .withColumn(
            "field_no", when(~has_too_many_fields, _first_invalid_field_position())
        )
        .select(
            *lines.columns,
            "n_fields",
            reason.otherwise("bad_number").alias("reason"),
            "field_no",
            get(_split_line(), col("field_no") - 1).alias("field_text"),
        )
    )


def _parse_fields(lines: DataFrame, field_names: Sequence[str]) -> DataFrame:
    passthrough_columns = [name for name in lines.columns if name != "line_text"]
    numbers = transform(
        F.slice("_fields", 3, len(FEATURES)),
        lambda text: unless_missing(text).try_cast("double"),
    )
    field_exprs = [
        "try_cast(_fields[0] AS bigint)",
        "_diagnosis",
        *(f"get(_numbers, {i})" for i in range(len(FEATURES))),
    ]
    return (
        lines.withColumn("_fields", _split_line())
        .withColumns(
            {"_diagnosis": unless_missing(get("_fields", 1)), "_numbers": numbers}
        )
        .selectExpr(
            *passthrough_columns,
            *(
                f"{expr} AS {name}"
                for expr, name in zip(field_exprs, field_names, strict=True)
            ),
        )
    )


def _with_pushdown_barrier(lines: DataFrame) -> DataFrame:
    """Keep expensive line validation from being pushed below a filtering join or a repartitioning shuffle."""
    return with_non_inlined_column(lines, "line_text", col("line_text"))


def _split_line() -> Column:
    return F.expr("split(line_text, ',')")


def _first_invalid_field_position() -> Column:
    """Return the 1-based position of the first field that fails its type check, or 0 if all pass."""

    def is_valid(text: Column, index: Column) -> Column:
        return (
            (index == 1)
            | is_missing(text)
            | when(index == 0, is_integer(text)).otherwise(is_number(text))
        )

    return array_position(transform(_split_line(), is_valid), False).cast("int")

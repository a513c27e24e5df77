"""Parse CSV files into rows and fields in parallel, even when quoted fields contain line breaks.

Outside quotes, a comma ends a field, and LF, CRLF or CR ends a row. A field that starts with ``"`` is
quoted up to the next ``"`` that is not doubled; any trailing text is appended to the field, and any other
quote is a literal character. Rows containing only spaces and tabs are skipped, as is a byte order mark.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    explode,
    expr,
    lag,
    last,
    lit,
    monotonically_increasing_id,
    regexp_extract,
    regexp_extract_all,
    replace,
    size,
    split,
    transform,
    when,
)

from shapescan.plans.lookup import skew_aware_join
from shapescan.plans.staging import stage
from shapescan.sources.records import read_lines

_QUOTED = r'(?:[^"]++|"")*+'
_FIELD = rf'(?:"{_QUOTED}"|(?!"))[^,\r]*+'
_ENDS_OUTSIDE_QUOTES = rf"\A{_FIELD}(?:[,\r]{_FIELD})*+\z"
_ROW = rf"(?s)\G({_FIELD}(?:,{_FIELD})*+|.+)\r"
_PARTITION_KEYS = ("file_path", "part")


def read_rows(
    spark: SparkSession, path: str, n_fields: int, multi_line: bool = True
) -> DataFrame:
    """Return the ``file_path`` and ``fields`` of each row. Malformed rows have ``row_text`` and a ``reason``
    instead of ``fields``: ``too_many_fields``, or ``open_quote`` for each line of an unclosed quoted field.

    If ``multi_line`` is False, every line feed ends a row, which saves a pass over the data.
    """
    lines_df = read_lines(spark, path)
    logical_lines_df = (
        _join_quoted_lines(lines_df)
        if multi_line
        else lines_df.withColumn("is_cut_off", lit(False))
    )
    line, row = col("line_text"), col("row_text")
    cr_split_rows = regexp_extract_all(concat(line, lit("\r")), lit(_ROW), 1)
    rows = when(line.contains("\r") & ~col("is_cut_off"), cr_split_rows).otherwise(
        array(line)
    )
    has_unclosed_quote = col("is_cut_off") | (
        row.contains('"') & ~row.rlike(_ENDS_OUTSIDE_QUOTES)
    )
    reason = when(col("fields").isNull(), "open_quote").when(
        size("fields") > n_fields, "too_many_fields"
    )
    return (
        logical_lines_df.withColumn("row_text", explode(rows))
        .filter(~row.rlike(r"\A[ \t]*+\z"))
        .withColumn("fields", when(~has_unclosed_quote, _split_fields(row)))
        .withColumn("reason", reason)
        .selectExpr(
            "file_path",
            "if(reason IS NULL, fields, NULL) AS fields",
            "if(reason IS NULL, NULL, row_text) AS row_text",
            "reason",
        )
    )


def _split_fields(row: Column) -> Column:
    def unquote(field: Column) -> Column:
        quoted_text, suffix = (
            regexp_extract(field, rf'(?s)\A"({_QUOTED})"(.*)', group)
            for group in (1, 2)
        )
        unescaped = replace(quoted_text, lit('""'), lit('"'))
        return when(field.startswith('"'), concat(unescaped, suffix)).otherwise(field)

    raw_fields = regexp_extract_all(concat(row, lit(",")), lit(rf"\G({_FIELD}),"), 1)
    return when(row.contains('"'), transform(raw_fields, unquote)).otherwise(
        split(row, ",")
    )


def _join_quoted_lines(lines_df: DataFrame) -> DataFrame:
    """Concatenate lines spanned by a quoted field, and flag lines that follow an unclosed quote.

    Whether a line starts inside quotes depends on all preceding lines, so each line records its end state
    (1 for inside quotes) for both start states: ``from_outside`` and ``from_inside``. These state transitions
    are composed within each file split (the ``part`` read by one task), and then across splits.
    """
    text = col("line_text")

    def ends_in_quotes(prefix: str) -> Column:
        return when(
            text.contains('"'), ~concat(lit(prefix), text).rlike(_ENDS_OUTSIDE_QUOTES)
        ).otherwise(bool(prefix))

    transitions_df = lines_df.select(
        "*",
        col("_metadata.file_block_start").alias("part"),
        monotonically_increasing_id().alias("line"),
        ends_in_quotes("").cast("int").alias("from_outside"),
        ends_in_quotes('"').cast("int").alias("from_inside"),
    )
    staged = stage(transitions_df, n_opening=F.sum("from_outside"))
    if not staged.observed["n_opening"]:
        return staged.frame.selectExpr("file_path", "line_text", "false AS is_cut_off")
    annotated_df = stage(_with_row_start_lines(staged.frame)).frame
    is_standalone = "is_last_open OR (first_line = line AND NOT ends_inside)"
    concat_expr = "array_join(sort_array(collect_list(struct(part, line, line_text))).line_text, '\\n')"
    multiline_df = annotated_df.filter(f"NOT ({is_standalone})")
    merged_df = multiline_df.groupBy("file_path", "first_line").agg(
        expr(f"{concat_expr} AS line_text")
    )
    standalone_df = annotated_df.filter(is_standalone).selectExpr(
        "file_path", "line_text", "first_line != line AS is_cut_off"
    )
    return standalone_df.union(merged_df.selectExpr("file_path", "line_text", "false"))


def _with_row_start_lines(lines_df: DataFrame) -> DataFrame:
    """Annotate each line with its row's ``first_line`` and ``is_last_open`` (quote unclosed at end of file).

    ``own_first[s]`` is the most recent line in the split that starts a row, given that the split begins in state ``s``.
    """
    split_window = Window.partitionBy(*_PARTITION_KEYS).orderBy("line")
    states_df = lines_df.withColumn(
        "after", array(*(_quote_state_after(s, split_window) for s in (0, 1)))
    )
    row_starts = (
        when(lag(col("after")[s], 1, s).over(split_window) == 0, col("line"))
        for s in (0, 1)
    )
    states_df = states_df.withColumn("starts", array(*row_starts))
    states_df = states_df.withColumn(
        "own_first",
        array(*(F.max(col("starts")[s]).over(split_window) for s in (0, 1))),
    )

    file_window = Window.partitionBy("file_path").orderBy("part")
    full_file_window = file_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    splits_df = (
        states_df.groupBy(*_PARTITION_KEYS)
        .agg(
            expr("max_by(after[0], line) AS from_outside"),
            expr("max_by(after[1], line) AS from_inside"),
            expr("array(max(starts[0]), max(starts[1])) AS own_first"),
        )
        .withColumn("exit", _quote_state_after(0, file_window))
        .withColumn("entry", lag("exit", 1, 0).over(file_window))
        .withColumn(
            "last_first",
            last(expr("own_first[entry]"), ignorenulls=True).over(file_window),
        )
        .select(
            *_PARTITION_KEYS,
            "entry",
            lag("last_first").over(file_window).alias("earlier_first"),
            last(expr("if(exit = 1, last_first, NULL)"))
            .over(full_file_window)
            .alias("open_first"),
        )
    )
    first_line_expr = "coalesce(own_first[entry], earlier_first)"
    return skew_aware_join(states_df, stage(splits_df), _PARTITION_KEYS).selectExpr(
        *_PARTITION_KEYS,
        "line",
        "line_text",
        "after[entry] = 1 AS ends_inside",
        f"{first_line_expr} AS first_line",
        f"{first_line_expr} <=> open_first AS is_last_open",
    )


def _quote_state_after(initial_state: int, window: WindowSpec) -> Column:
    """Return the quote state after each row in ``window``, starting from ``initial_state``.

    Each transition preserves, toggles or resets the state, so it suffices to count toggles since the last reset.
    """
    n_toggles = F.sum(expr("int(from_outside > from_inside)")).over(window)
    reset_offset = when(
        expr("from_outside = from_inside"), col("from_outside") + n_toggles
    )
    return (
        (
            coalesce(
                last(reset_offset, ignorenulls=True).over(window), lit(initial_state)
            )
            + n_toggles
        )
        % 2
    ).cast("int")

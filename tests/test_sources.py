from __future__ import annotations

import csv
import random
from contextlib import ExitStack
from datetime import date, datetime
from decimal import Decimal

import pandas as pd
import pytest
from pyspark.errors import PySparkException

from shapescan.plans.settings import packing_small_files
from shapescan.sources.csv import read_csv, read_written_csv, scan_csv, write_csv
from shapescan.sources.csv_rows import read_rows
from shapescan.sources.layout import FIELDS
from shapescan.sources.records import (
    get_malformed_lines,
    parse_records,
    read_deliveries,
    read_lines,
)
from shapescan.sources.stores import (
    DatePartitionedTable,
    VersionedTable,
    overwrite_partitions,
    replace_table,
)
from tests.brute_force import parse_csv_rows
from tests.samples import make_record_line
from tests.support import (
    INF,
    NAN,
    assert_fields,
    assert_same_rows,
    by,
    get_file_mtimes,
    session_settings,
    table,
)


def test_classifies_lines_as_blank_malformed_or_valid(spark):
    # Synthetic lines that deliberately cover every kind of malformed input the format defines.
    valid_cases = {
        make_record_line(): {
            "id": 1,
            "diagnosis": "B",
            "radius_mean": 1.0,
            "fractal_dimension_worst": 30.0,
        },
        make_record_line(" +007 ", ' "m'): {"id": 7, "diagnosis": ' "m'},
        make_record_line(radius_mean=" .5e1 ", area_se="-1.#IND"): {
            "radius_mean": 5.0,
            "area_se": None,
        },
        make_record_line("N/A", "null"): {"id": None, "diagnosis": None},
        make_record_line("1.#IND", radius_mean="-5.", area_se="-nan"): {
            "id": None,
            "radius_mean": -5.0,
            "area_se": None,
        },
        "9223372036854775807,M,3": {
            "id": 2**63 - 1,
            "radius_mean": 3.0,
            "texture_mean": None,
        },
        ",": {"id": None, "diagnosis": None},
    }
    malformed_cases = {
        make_record_line("x") + ",": (33, "too_many_fields", None, None),
        ",".join([make_record_line()] * 400): (12_800, "too_many_fields", None, None),
        ",".join(FIELDS): (32, "bad_id", 1, "id"),
        "9223372036854775808": (1, "bad_id", 1, "9223372036854775808"),
        "1.0,B": (2, "bad_id", 1, "1.0"),
        "\t": (1, "bad_id", 1, "\t"),
        make_record_line(texture_mean="1e999", area_mean="?"): (
            32,
            "bad_number",
            4,
            "1e999",
        ),
        make_record_line(radius_mean="9" * 400): (32, "bad_number", 3, "9" * 400),
        make_record_line(radius_mean=" NA"): (32, "bad_number", 3, " NA"),
        make_record_line() + "\r": (32, "bad_number", 32, "30\r"),
    }
    lines_df = table(
        spark,
        "text string, line_text string",
        [(text, text) for text in [*valid_cases, *malformed_cases, "", "   "]],
    )
    parsed = by(parse_records(lines_df), "text")
    assert set(parsed) == set(valid_cases)
    for text, expected in valid_cases.items():
        assert_fields(parsed[text], expected)
    assert {
        row.line_text: tuple(row[2:]) for row in get_malformed_lines(lines_df).collect()
    } == malformed_cases


def test_numbers_lines_across_file_splits(spark, tmp_path, any_size):
    files = {
        "long.csv": [str(i) if i % 7 else "" for i in range(400)],
        "short.csv": ["a", "b"],
    }
    for name, lines in files.items():
        (tmp_path / name).write_text("".join(f"{line}\n" for line in lines))
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "100"}):
        rows = read_deliveries(spark, str(tmp_path)).collect()
    assert len({row.delivery_id for row in rows}) == 2
    for name, lines in files.items():
        numbered_lines = sorted(
            (row.line_no, row.line_text) for row in rows if row.file_path.endswith(name)
        )
        assert numbered_lines == list(enumerate(lines, 1))


def test_schema_inference_matches_pandas(spark, tmp_path):
    path = tmp_path / "input.csv"
    path.write_text('1,1.5,"a,""b""",NA,7\n\n2,NA,null,,x\n3,1e3,c\n4,-Inf\n')
    column_names = ["id", "a.b", "text", "nothing", "spoilt"]
    df = read_csv(spark, str(path), column_names)
    assert df.dtypes == list(
        zip(column_names, ["bigint", "double", "string", "double", "string"])
    )
    expected = pd.read_csv(path, header=None, names=column_names).astype(object)
    assert_same_rows(
        df.collect(), expected.where(expected.notna(), None).values.tolist()
    )


@pytest.mark.parametrize("multi_line", [False, True])
def test_rejects_rows_with_extra_fields_and_skips_blank_rows(
    spark, tmp_path, multi_line
):
    path = tmp_path / "input.csv"
    column_names = ["id", "diagnosis", "a", "ok"]
    path.write_bytes(
        b"\xef\xbb\xbf1,B,1.5,True\r\n  \t\n2,M,17,99,10,38\n3,M\r4,B,2,FALSE"
    )
    with pytest.raises(ValueError, match="too_many_fields"):
        read_csv(spark, str(path), column_names, multi_line=multi_line)
    scan = scan_csv(spark, str(path), column_names, multi_line=multi_line)
    assert [dtype for _, dtype in scan.records.dtypes] == [
        "bigint",
        "string",
        "double",
        "boolean",
    ]
    assert_same_rows(
        scan.records.collect(),
        [(1, "B", 1.5, True), (3, "M", None, None), (4, "B", 2.0, False)],
    )
    assert [row.row_text for row in scan.malformed.collect()] == ["2,M,17,99,10,38"]


def test_explicit_schema_overrides_inference(spark, tmp_path):
    (tmp_path / "input.csv").write_text("007,2024-02-29\nNA,NA\n")
    df = read_csv(spark, str(tmp_path), schema="code string, day date")
    assert_same_rows(df.collect(), [("007", date(2024, 2, 29)), (None, None)])


def test_parses_quoted_line_breaks_across_file_splits(spark, tmp_path):
    # Synthetic files with random quotes, commas and line endings.
    rng = random.Random(3)
    tokens = ['"', '"', '""', ",", ",", "\n", "\n", "\r\n", "\r", "a", "b ", " ", "\\"]
    files = {
        f"{i}.csv": "".join(rng.choices(tokens, k=rng.randrange(300)))
        for i in range(25)
    }
    files["long.csv"] = 'x,"' + "line\n" * 90 + '",y\nz,"never\nclosed\n'
    for name, content in files.items():
        (tmp_path / name).write_bytes(content.encode())
    with session_settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "120",
            "spark.sql.files.openCostInBytes": "1",
        },
    ):
        rows = read_rows(spark, str(tmp_path), n_fields=3)
    rows = rows.collect()
    for name, content in files.items():
        expected, ends_inside_quotes = parse_csv_rows(content)
        file_rows = [row for row in rows if row.file_path.endswith(f"/{name}")]
        assert sorted(row.fields for row in file_rows if not row.reason) == sorted(
            row for row in expected if len(row) <= 3
        )
        assert sum(row.reason == "too_many_fields" for row in file_rows) == sum(
            len(row) > 3 for row in expected
        )
        assert (
            any(row.reason == "open_quote" for row in file_rows) == ends_inside_quotes
        )


def test_small_files_share_tasks_but_are_parsed_independently(spark, tmp_path):
    # Synthetic files, each with a byte order mark and deliberately truncated inside a quoted field.
    n_cores = spark.sparkContext.defaultParallelism
    for i in range(100 * n_cores):
        (tmp_path / f"{i}.csv").write_bytes(f'\ufeff{i},a\r\n0,"cut'.encode())
    scan = scan_csv(spark, str(tmp_path), ["id", "text"], multi_line=False)
    assert len(scan.records.inputFiles()) <= n_cores + 1
    assert sorted(scan.records.collect()) == [(i, "a") for i in range(100 * n_cores)]
    assert scan.malformed.select("file_path").distinct().count() == 100 * n_cores


def test_packing_small_files_restores_session_config(spark):
    open_cost_key = "spark.sql.files.openCostInBytes"
    with ExitStack() as first_stack, ExitStack() as second_stack:
        first_stack.enter_context(packing_small_files(spark))
        second_stack.enter_context(packing_small_files(spark))
        first_stack.close()
        assert spark.conf.get(open_cost_key) == "65536"
    assert spark.conf.get(open_cost_key, None) is None
    with session_settings(spark, {open_cost_key: "7"}):
        with packing_small_files(spark):
            assert spark.conf.get(open_cost_key) == "7"
        assert spark.conf.get(open_cost_key) == "7"


def test_missing_input_raises_file_not_found(spark, tmp_path):
    for path in (tmp_path / "absent.csv", tmp_path / "*.csv"):
        with pytest.raises(FileNotFoundError, match="No input found"):
            read_lines(spark, str(path))


def test_csv_round_trip(spark, tmp_path):
    # Synthetic notes covering CSV quoting and encoding edge cases.
    notes = [
        " a ",
        "a,b",
        'say "hi"',
        '"',
        '""',
        "back\\slash\\",
        '\\"',
        "two\nlines",
        "cr\ronly",
        "cr\r\nlf",
        "\n",
    ]
    notes += [
        "NA",
        "null",
        "#first",
        " ",
        "\t",
        "é",
        "é",
        "\U0001f600",
        " ",
        "nul\0byte",
        "long " * 9000,
    ]
    timestamp = datetime(2024, 3, 10, 2, 30, 0, 123456)
    other_values = (date(2024, 2, 29), Decimal("1.5"), True)
    rows = [(note, INF, timestamp, *other_values) for note in notes]
    schema = "note string, x float, at timestamp_ntz, day date, mass decimal(5,1), flag boolean"
    df = table(spark, schema, [*rows, ("", NAN, None, None, None, None)])
    path = str(tmp_path / "new" / "export")
    write_csv(df.limit(1), path)
    write_csv(df, path)
    assert_same_rows(
        read_written_csv(spark, path, df.schema).collect(), [*rows, (None,) * 6]
    )

    stdlib_notes = []
    for part_file in (tmp_path / "new" / "export").glob("part-*"):
        with part_file.open(newline="", encoding="utf-8") as file:
            stdlib_notes += [record["note"] for record in csv.DictReader(file)]
    assert sorted(stdlib_notes) == sorted([*notes, ""])


@pytest.mark.parametrize("write", [write_csv, replace_table])
def test_does_not_overwrite_unrelated_files(spark, tmp_path, write):
    (tmp_path / "thesis.txt").write_text("keep me")
    for path in (tmp_path, tmp_path / "thesis.txt"):
        with pytest.raises(FileExistsError):
            write(spark.range(1), str(path))
    assert (tmp_path / "thesis.txt").read_text() == "keep me"


@pytest.mark.parametrize("write", [write_csv, replace_table])
def test_overwrites_only_library_owned_output(spark, tmp_path, write):
    (tmp_path / "by_year" / "year=2024").mkdir(parents=True)
    (tmp_path / "by_year" / "year=2024" / "mine.txt").write_text("keep me")
    spark.range(3).write.parquet(str(tmp_path / "other_table"))
    for _ in range(2):
        write(spark.range(1), str(tmp_path / "added_to"))
    (tmp_path / "added_to" / "part-00099-mine.csv").write_text("keep me")
    mtimes_before = get_file_mtimes(tmp_path)
    for name in ("by_year", "other_table", "added_to"):
        with pytest.raises(FileExistsError):
            write(spark.range(1), str(tmp_path / name))
    assert get_file_mtimes(tmp_path) == mtimes_before


def test_overwrites_partitions_only_in_library_owned_tables(spark, tmp_path):
    df = spark.range(4).selectExpr("id", "id % 2 AS day")
    df.write.parquet(str(tmp_path / "foreign"), partitionBy="day")
    mtimes_before = get_file_mtimes(tmp_path)
    with pytest.raises(FileExistsError):
        overwrite_partitions(df, str(tmp_path / "foreign"), "day")
    assert get_file_mtimes(tmp_path) == mtimes_before
    for batch_df in (df, df.where("id = 3")):
        overwrite_partitions(batch_df, str(tmp_path / "own"), "day")
    assert sorted(
        row.id for row in spark.read.parquet(str(tmp_path / "own")).collect()
    ) == [0, 2, 3]


def test_compaction_bounds_file_count_per_date_partition(spark, tmp_path):
    days = ["2025-01-01", "2025-01-02"]
    df = table(
        spark,
        "id long, day date",
        [(i, date(2025, 1, 1 + (i == 0))) for i in range(10)],
    )
    partition_dir = tmp_path / "day=2025-01-01"
    (partition_dir / "stored_fold=1").mkdir(parents=True)
    (partition_dir / "stored_fold=1" / "part-0.parquet").write_text(
        "made up: left by a copy that was stopped"
    )
    partitioned_table = DatePartitionedTable(spark, str(tmp_path), "day", fold_after=2)
    for i in range(10):
        partitioned_table.add(df.where(df.id == i), days)
    partitioned_table.add(df.limit(0), [])
    result_df = DatePartitionedTable(spark, str(tmp_path), "day").read(days, df.schema)
    assert_same_rows(result_df.collect(), df.collect())
    assert len(result_df.inputFiles()) <= 3 and len(list(partition_dir.iterdir())) == 3


def ids(versioned_table):
    return sorted(row.id for row in versioned_table.read().collect())


def test_failed_or_replayed_write_leaves_versioned_table_unchanged(spark, tmp_path):
    versioned_table = VersionedTable(spark, str(tmp_path))
    versioned_table.replace(spark.range(2), version=0)
    versioned_table.append(spark.range(2, 3), version=1)
    with pytest.raises(PySparkException):
        versioned_table.replace(
            spark.range(9).where("assert_true(id < 5) IS NULL"), version=2
        )
    reopened_table = VersionedTable(spark, str(tmp_path))
    reopened_table.append(spark.range(7), version=1)
    assert (reopened_table.last_version(), ids(reopened_table)) == (1, [0, 1, 2])
    reopened_table.replace(spark.range(5, 6), version=2)
    assert ids(versioned_table) == [5]


def test_compaction_bounds_directory_count_and_preserves_other_runs(spark, tmp_path):
    VersionedTable(spark, str(tmp_path)).append(spark.range(99, 100, 1, 1))
    (other_run_dir,) = tmp_path.iterdir()
    versioned_table = VersionedTable(
        spark, str(tmp_path), fold=lambda df: df.distinct(), fold_after=2
    )
    for i in range(12):
        versioned_table.append(spark.range(i % 3, i % 3 + 1, 1, 1))
    assert set(ids(versioned_table)) == {0, 1, 2, 99}
    assert other_run_dir.exists() and len(list(tmp_path.iterdir())) <= 7

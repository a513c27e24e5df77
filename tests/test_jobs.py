from __future__ import annotations

from datetime import date, datetime, timedelta

import numpy as np
import pandas as pd
import pytest

from shapescan import Features
from shapescan.cli import main
from shapescan.jobs import deliveries
from shapescan.jobs.csv_profile import profile_csv
from shapescan.jobs.diagnosis import predict_diagnoses, score_records
from shapescan.jobs.dictionaries import DictionaryStore
from shapescan.jobs.readings import (
    DailyProfileStore,
    store_daily_summaries,
    estimate_weekly_quartiles,
)
from shapescan.jobs.reports import export_group_summaries
from shapescan.jobs.revisions import RecordStore, refresh_profile_history
from shapescan.jobs.specimens import publish_specimen_features
from shapescan.jobs.validation import validate_records
from shapescan.sources.layout import (
    FEATURES,
    FIELDS,
    MEASURES,
    STATISTIC_FIRST_FEATURES,
)
from shapescan.sources.records import parse_records, read_lines
from tests import brute_force
from tests.brute_force import describe
from tests.samples import READING_SCHEMA, REVISION_SCHEMA, make_record_line
from tests.support import (
    INF,
    NAN,
    assert_fields,
    assert_same_rows,
    by,
    get_file_mtimes,
    stop_before_writing,
    table,
    written_plans,
)


def get_single_part_file(directory):
    (part_file,) = directory.glob("part-*")
    return part_file


def make_lines_table(spark, files):
    rows = [
        (delivery_id, line_no, line)
        for delivery_id, lines in files.items()
        for line_no, line in enumerate(lines, 1)
    ]
    return table(spark, "delivery_id long, line_no long, line_text string", rows)


@pytest.fixture
def records_file(tmp_path):
    """Write a synthetic CSV with a header and a blank line; return its path and the matching pandas DataFrame."""
    rng = np.random.default_rng(1)
    pdf = pd.DataFrame(
        rng.lognormal(2, np.linspace(0.05, 1, 30), (80, 30)).round(2), columns=FEATURES
    )
    pdf = pdf.mask(rng.random(pdf.shape) < 0.05)
    pdf.insert(0, "diagnosis", rng.choice(["B", "B", "M"], 80))
    pdf.insert(0, "id", np.arange(80) * 7)
    (tmp_path / "records.csv").write_text(pdf.to_csv(index=False, na_rep="NA") + "\n")
    return str(tmp_path / "records.csv"), pdf


def test_describe_command_matches_pandas(spark, records_file, tmp_path):
    path, pdf = records_file
    out_dir = tmp_path / "out"
    for _ in range(2):
        main(["describe", path, str(out_dir)], spark)
    summary = pd.read_csv(
        get_single_part_file(out_dir / "numeric_summary"), index_col="feature"
    )
    assert list(summary.index) == ["id", *FEATURES]
    for name, row in summary.iterrows():
        assert row.to_dict() == pytest.approx(
            {key: describe(pdf[name])[key] for key in summary.columns}
        )
    diagnosis = pd.read_csv(get_single_part_file(out_dir / "diagnosis_summary")).iloc[0]
    assert (diagnosis["mode_category"], diagnosis["mean"]) == (
        "B",
        pytest.approx((pdf.diagnosis == "M").mean()),
    )
    counts = pdf.diagnosis.value_counts()
    codes = get_single_part_file(out_dir / "diagnosis_codes").read_text()
    assert codes == f"code,category,frequency\n0,B,{counts.B}\n1,M,{counts.M}\n"
    assert [
        row.line_text
        for row in spark.read.parquet(str(out_dir / "quarantine")).collect()
    ] == [",".join(FIELDS)]


def test_distributions_command_writes_summary_csv(spark, records_file, tmp_path):
    path, pdf = records_file
    out_dir = tmp_path / "new" / "out"
    main(["distributions", path, str(out_dir)], spark)
    expected = ["Feature,Skewness,Kurtosis,IQR/Range,Shapiro-Wilk p-value,Normal?"]
    for display_name, name in zip(STATISTIC_FIRST_FEATURES, FEATURES):
        stats = describe(pdf[name])
        p = brute_force.shapiro_wilk(pdf[name])["p_value"]
        formatted = f"{stats['skewness']:.3f},{stats['kurtosis']:.3f},{stats['iqr_ratio']:.2%},{p:.6f}"
        expected.append(f"{display_name},{formatted},{'Yes' if p > 0.05 else 'No'}")
    assert (
        get_single_part_file(out_dir / "distribution_summary").read_text().splitlines()
        == expected
    )
    bins = pd.read_csv(get_single_part_file(out_dir / "histograms"))
    assert bins.frequency.tolist() == [
        n for name in FEATURES for n in np.histogram(pdf[name].dropna(), 30)[0]
    ]
    assert (
        pd.read_csv(get_single_part_file(out_dir / "report"))
        .conclusion.str.startswith("Distribution")
        .all()
    )
    assert (
        get_single_part_file(out_dir / "input_size").read_text()
        == "n_records,n_features\n80,30\n"
    )


def test_load_command_handles_crlf_line_endings(spark, tmp_path):
    (tmp_path / "records.csv").write_bytes(
        f"{make_record_line(7)}\r\n{make_record_line(8)}\r\n".encode()
    )
    main(["load", str(tmp_path / "records.csv"), str(tmp_path)], spark)
    records = deliveries.DeliveryLoader(spark, str(tmp_path / "loaded")).records.read()
    assert_same_rows(
        records.select("line_no", "id", FEATURES[-1]).collect(),
        [(1, 7, 30.0), (2, 8, 30.0)],
    )


def test_same_filename_with_changed_content_is_new_delivery(spark, tmp_path):
    for ids in ([1, 2], [7, 8, 9], [7, 8, 9]):
        (tmp_path / "records.csv").write_text(
            "".join(f"{make_record_line(record_id)}\n" for record_id in ids)
        )
        main(["load", str(tmp_path / "records.csv"), str(tmp_path)], spark)
    records = deliveries.DeliveryLoader(spark, str(tmp_path / "loaded")).records.read()
    assert sorted(row.id for row in records.collect()) == [1, 2, 7, 8, 9]


@pytest.mark.parametrize("command", ["describe", "distributions"])
def test_jobs_read_mixed_line_endings_in_single_scan(spark, tmp_path, command):
    (tmp_path / "records.csv").write_bytes(
        f"{make_record_line(7)}\r\n{make_record_line(8)}\njunk\r\n".encode()
    )
    with written_plans() as plans:
        main([command, str(tmp_path / "records.csv"), str(tmp_path / "out")], spark)
    assert sum("Scan text" in plan for plan in plans) == 1
    assert [
        row.line_text
        for row in spark.read.parquet(str(tmp_path / "out" / "quarantine")).collect()
    ] == ["junk"]


def test_csv_with_arbitrary_schema_is_profiled_in_column_order(spark, tmp_path):
    rng = np.random.default_rng(2)
    pdf = pd.DataFrame(
        {
            "temp. (°C)": rng.normal(20, 2, 60).round(1),
            "lab name": rng.choice(["north, upper", 'the "old" one', "two\nlines"], 60),
            "count": rng.integers(0, 9, 60),
            "category": rng.random(60) < 0.3,
        }
    )
    with_overlong_row = (
        pdf.to_csv(header=False, index=False, lineterminator="\r\n") + ",,,,"
    )
    (tmp_path / "sheet.csv").write_bytes(with_overlong_row.encode())
    out_dir = tmp_path / "out"
    for _ in range(2):
        main(
            ["profile-csv", str(tmp_path / "sheet.csv"), str(out_dir), *pdf.columns],
            spark,
        )
    numeric = pd.read_csv(
        get_single_part_file(out_dir / "numeric_summary"), index_col="feature"
    )
    assert list(numeric.index) == ["temp. (°C)", "count"]
    for name, row in numeric.iterrows():
        assert row.to_dict() == pytest.approx(
            {key: describe(pdf[name])[key] for key in numeric.columns}
        )
    categorical = pd.read_csv(
        get_single_part_file(out_dir / "categorical_summary"), index_col="feature"
    )
    assert list(categorical.index) == ["lab name", "category"]
    for name, row in categorical.iterrows():
        assert row["mean"] == pytest.approx(
            pdf[name].astype("category").cat.codes.mean()
        )
    codes = pd.concat(
        map(pd.read_csv, sorted((out_dir / "category_codes").glob("part-*")))
    )
    assert (
        codes.frequency.tolist()[:3]
        == pdf["lab name"].value_counts().sort_index().tolist()
    )
    bins = pd.read_csv(get_single_part_file(out_dir / "histograms")).frequency.tolist()
    assert bins == [n for name in numeric.index for n in np.histogram(pdf[name], 30)[0]]
    assert pd.read_csv(
        get_single_part_file(out_dir / "distribution_summary")
    ).Feature.tolist() == list(numeric.index)
    assert [
        row.reason for row in spark.read.parquet(str(out_dir / "quarantine")).collect()
    ] == ["too_many_fields"]


def test_profile_csv_handles_duplicate_column_names_and_extreme_values(spark, tmp_path):
    (tmp_path / "sheet.csv").write_text(
        "1e308,9223372036854775807,x\n-1e308,1,\ninf,2,y\n"
    )
    fields = profile_csv(
        spark, str(tmp_path / "sheet.csv"), ["km", "KM", "km"], str(tmp_path / "out")
    )
    expected = [
        (1, "km", "numeric", 2, -1e308),
        (2, "KM", "numeric", 3, 1.0),
        (3, "km", "categorical", 2, 0.0),
    ]
    assert_same_rows(
        fields.select("field_no", "feature", "kind", "n", "mode").collect(), expected
    )


def test_follow_command_reads_each_file_once(spark, tmp_path, capsys):
    (tmp_path / "inbox").mkdir()
    for name, radius in [("monday.csv", 100), ("tuesday.csv", 301)]:
        (tmp_path / "inbox" / name).write_text(
            make_record_line(radius_mean=radius) + "\n"
        )
        main(["follow", str(tmp_path / "inbox"), str(tmp_path / "out")], spark)
    assert "200.5" in capsys.readouterr().out


def test_cli_reports_missing_input(spark, tmp_path, capsys):
    with pytest.raises(SystemExit):
        main(["describe", str(tmp_path / "absent"), str(tmp_path / "out")], spark)
    assert (
        "No input found" in capsys.readouterr().err and not (tmp_path / "out").exists()
    )


def test_cli_lists_and_writes_reports(spark, data_root, tmp_path, capsys):
    main(["list"])
    assert "table_shape" in capsys.readouterr().out
    main(["report", "table_shape", f"{data_root}/sf0.001", str(tmp_path)], spark)
    main(["profile", f"{data_root}/sf0.001/labs.parquet", str(tmp_path)], spark)
    assert spark.read.parquet(str(tmp_path / "table_shape")).first().n_features == 30
    assert spark.read.parquet(str(tmp_path / "profiles")).count() == 3


@pytest.mark.parametrize(
    ("name", "pattern"),
    [
        ("lab_summary_export", "summaries/*/*.csv"),
        ("csv_export", "export/*.csv"),
        ("record_validation", "clean/part-*"),
    ],
)
def test_report_artifacts_persist_in_output_directory(
    spark, data_root, tmp_path, name, pattern
):
    main(["report", name, f"{data_root}/sf0.001", str(tmp_path)], spark)
    assert list((tmp_path / f"{name}_outputs").glob(pattern))


def test_report_is_displayed_in_column_order(spark, data_root, tmp_path, capsys):
    main(["report", "mean", f"{data_root}/sf0.001", str(tmp_path)], spark)
    assert [
        word
        for word in capsys.readouterr().out.replace("|", " ").split()
        if word in FEATURES
    ] == list(FEATURES)


def test_each_group_gets_one_summary_file_in_feature_order(spark, tmp_path):
    names = list("zyxwvutsrqpo")
    rows = [
        (lab, *[float(value)] * 12)
        for lab in (1, 2, None)
        for value in (1, 2, 3, 4, 10)
    ]
    schema = ", ".join(["lab long", *(f"{name} double" for name in names)])
    export_group_summaries(
        Features.wide(table(spark, schema, rows), by=["lab"]), str(tmp_path)
    )
    files = [
        get_single_part_file(directory).read_text().splitlines()[1:]
        for directory in (tmp_path / "summaries").glob("lab=*")
    ]
    assert files == [[f"{name},1.138,-0.212,26.32%,0.153613,Yes" for name in names]] * 3


def test_reloading_deliveries_appends_only_new_lines(spark, tmp_path):
    deliveries.DeliveryLoader(spark, str(tmp_path)).load(
        make_lines_table(spark, {1: ["1,B", "junk"]})
    )
    loader = deliveries.DeliveryLoader(spark, str(tmp_path))
    loader.load(
        make_lines_table(spark, {1: ["1,B", "junk", "1,B"], 2: ["", "junk", "2,M"]})
    )
    records = loader.records.read().select("delivery_id", "line_no", "id")
    assert_same_rows(records.collect(), [(1, 1, 1), (1, 3, 1), (2, 3, 2)])
    assert_same_rows(
        loader.quarantine.read().select("delivery_id", "line_text").collect(),
        [(1, "junk"), (2, "junk")],
    )


def test_audit_accounts_for_every_line_and_delivery(spark):
    lines = make_lines_table(
        spark,
        {
            1: [make_record_line(5, area_se="NA"), " 05 ,B,1", "  ", "junk", "NA"],
            3: [""],
        },
    )
    manifest = table(
        spark,
        "delivery_id long, lab_id long, file_name string",
        [(1, 9, "a.csv"), (2, None, "b.csv")],
    )
    assert_same_rows(
        deliveries.audit_deliveries(lines, manifest).collect(),
        [
            (1, 9, "a.csv", 5, 1, 1, 3, 2, 60, 1),
            (2, None, "b.csv", *[0] * 7),
            (3, None, None, 1, 1, *[0] * 5),
        ],
    )


def test_distinguishes_exact_duplicates_from_conflicting_versions(spark):
    files = {
        1: ["1,B,1.50,NA", "2,B,1", "3,B", "3,B,junk", "NA,B"],
        2: ["+01,B,1.5", "2,b,1,2", "2,B,1", "NA,B"],
    }
    assert_same_rows(
        deliveries.find_duplicate_ids(make_lines_table(spark, files)).collect(),
        [(1, 2, 2, 1, []), (2, 3, 2, 2, ["diagnosis", "texture_mean"])],
    )


def test_backfill_resumes_after_failure_between_writes(spark, tmp_path, any_size):
    lines = make_lines_table(
        spark, {1: ["1,B,1", "2,B,3"], 2: ["junk"], 3: ["3,M,5"], 4: ["4,M"]}
    )
    with stop_before_writing("finished"):
        deliveries.DeliveryProfiles(spark, str(tmp_path)).backfill(lines, steps=2)
    profiles = deliveries.DeliveryProfiles(spark, str(tmp_path))
    assert profiles.read().count() == 30
    profiles.backfill(lines)
    stored = by(profiles.read().where("feature = 'radius_mean'"), "delivery_id")
    assert {delivery_id: (row.n, row.mean) for delivery_id, row in stored.items()} == {
        1: (2, 2.0),
        3: (1, 5.0),
        4: (0, None),
    }
    mtimes_before = get_file_mtimes(tmp_path)
    profiles.backfill(lines)
    assert get_file_mtimes(tmp_path) == mtimes_before


def test_validation_reports_all_rule_violations(spark, tmp_path):
    def make_record(record_id, diagnosis="B", **overrides):
        return record_id, diagnosis, *(overrides.get(name, 0.1234) for name in FEATURES)

    rows = [
        make_record(1, radius_se=0.0, area_se=-0.0, area_worst=12340.0),
        make_record(2, None, radius_mean=NAN, texture_mean=None),
        make_record(3, "В", area_worst=-1.2345, radius_mean=INF),
    ]
    schema = ", ".join(
        ["id long", "diagnosis string", *(f"{name} double" for name in FEATURES)]
    )
    with written_plans() as plans:
        violations = validate_records(table(spark, schema, rows), str(tmp_path))
    assert len(plans) == 3 and not any("Join" in plan for plan in plans)
    expected = [
        (2, name, "missing") for name in ("diagnosis", "radius_mean", "texture_mean")
    ]
    expected += [
        (3, "area_worst", rule)
        for rule in ("out_of_range", "too_precise", "worst_below_mean")
    ]
    expected += [
        (3, "diagnosis", "unknown_diagnosis"),
        (3, "radius_mean", "out_of_range"),
    ]
    assert_same_rows(violations.collect(), expected)
    assert_same_rows(spark.read.parquet(str(tmp_path / "clean")).collect(), rows[:1])
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "quarantine")).collect(), rows[1:]
    )


def test_specimen_features_deduplicate_nuclei(spark, tmp_path, any_size):
    nuclei = [
        (1, 7, 9.0),
        (1, 7, 9.0),
        (2, 7, 9.0),
        (3, 7, 1.0),
        (4, 7, 2.0),
        (5, 7, INF),
    ]
    nuclei += [(6, 8, 12345.6), (7, 9, NAN)]
    schema = ", ".join(
        [
            "nucleus_id long",
            "specimen_id long",
            *(f"{name} double" for name in MEASURES),
        ]
    )
    df = table(spark, schema, [(*row, *[row[2]] * 9) for row in nuclei])
    features = publish_specimen_features(df, str(tmp_path))
    assert_same_rows(
        features.select(
            "specimen_id", "n_nuclei", "area_mean", "area_se", "area_worst"
        ).collect(),
        [
            (7, 5, 5.25, np.std([9, 9, 1, 2], ddof=1) / 2, 20 / 3),
            (8, 1, 12345.6, None, 12345.6),
            (9, 1, None, None, None),
        ],
    )
    written = parse_records(read_lines(spark, str(tmp_path / "records"))).select(
        "id", "diagnosis", "area_worst"
    )
    assert_same_rows(
        written.collect(), [(7, None, 6.667), (8, None, 12350.0), (9, None, None)]
    )


def timestamp_on_day(day_offset, hour=0):
    return datetime(2025, 1, 1, hour) + timedelta(day_offset)


def generate_revisions(n_revisions):
    rng = np.random.default_rng(5)
    rows = []
    for revision_id in range(n_revisions):
        record_id, revised_day, delay = (
            int(rng.integers(limit)) for limit in (14, 8, 12)
        )
        operation = ["withdraw", "upsert", "Withdraw"][revision_id % 3]
        value = (
            [1e15, None, NAN][revision_id % 7] if revision_id % 7 < 3 else rng.normal()
        )
        rows.append(
            (
                revision_id,
                record_id,
                operation,
                timestamp_on_day(revised_day),
                timestamp_on_day(revised_day + delay),
                "M",
                value,
            )
        )
    return rows + rows[:5]


BASE_RECORDS = [(record_id, "B", record_id / 7) for record_id in range(5, 18)]


def test_applying_revisions_is_order_independent(spark, tmp_path):
    revisions = generate_revisions(45)
    store = RecordStore(spark, str(tmp_path))
    store.create(table(spark, "id long, diagnosis string, x double", BASE_RECORDS))
    store.apply(table(spark, REVISION_SCHEMA, revisions[30:]))
    with stop_before_writing("changes"):
        store.apply(table(spark, REVISION_SCHEMA, revisions[:15]))
    assert_same_rows(
        store.read().collect(),
        brute_force.replay_revisions(BASE_RECORDS, revisions[30:]),
    )
    store.apply(table(spark, REVISION_SCHEMA, revisions[:15]))
    store.compact()
    store.apply(table(spark, REVISION_SCHEMA, revisions[15:30]))
    assert_same_rows(
        store.read().collect(), brute_force.replay_revisions(BASE_RECORDS, revisions)
    )
    mtimes_before = get_file_mtimes(tmp_path)
    store.apply(table(spark, REVISION_SCHEMA, revisions))
    assert get_file_mtimes(tmp_path) == mtimes_before


@pytest.mark.parametrize("n_revised", [3, 300])
def test_batch_diff_contains_only_revised_records(spark, tmp_path, n_revised):
    store = RecordStore(spark, str(tmp_path), sorted_by_id=True)
    store.create(
        spark.range(5000).selectExpr("id", "'B' AS diagnosis", "double(id) AS x")
    )
    revisions = [
        (
            i,
            7 * i,
            "upsert" if i else "withdraw",
            timestamp_on_day(0),
            timestamp_on_day(0),
            "M",
            -1.0,
        )
        for i in range(n_revised)
    ]
    diff_df = store.difference(store.decisive(table(spark, REVISION_SCHEMA, revisions)))
    expected = [(7 * i, 7.0 * i, -1) for i in range(n_revised)] + [
        (7 * i, -1.0, 1) for i in range(1, n_revised)
    ]
    assert_same_rows(diff_df.select("id", "x", "_sign").collect(), expected)


def test_profile_history_matches_full_recompute_for_each_day(spark, tmp_path):
    revisions = generate_revisions(45)
    inputs = (
        table(spark, "id long, diagnosis string, x double", BASE_RECORDS),
        table(spark, REVISION_SCHEMA, revisions),
        ["x"],
    )
    refresh_profile_history(*inputs, str(tmp_path))
    history = by(
        refresh_profile_history(*inputs, str(tmp_path), since=date(2025, 1, 10)),
        "as_of",
    )
    assert set(history) == {row[4].date() for row in revisions}
    for as_of, row in history.items():
        records = brute_force.replay_revisions(
            BASE_RECORDS,
            [revision for revision in revisions if revision[4].date() <= as_of],
        )
        assert_fields(row, describe(record[2] for record in records))


def test_late_readings_update_only_affected_partitions(spark, tmp_path):
    rows = [
        (1, 1, "f", 1.0, timestamp_on_day(0), timestamp_on_day(0)),
        (2, 1, "f", 5.0, timestamp_on_day(1), timestamp_on_day(1)),
        (3, 1, "f", NAN, timestamp_on_day(2), timestamp_on_day(2)),
    ]
    rows += [(4, 1, "f", 2.0, timestamp_on_day(0, 23), timestamp_on_day(9))] * 2 + [
        (5, 1, "f", 7.0, None, timestamp_on_day(9))
    ]
    readings = table(spark, READING_SCHEMA, rows)
    DailyProfileStore(spark, str(tmp_path)).load(readings, until=timestamp_on_day(2))
    partition_mtimes = get_file_mtimes(
        tmp_path / "daily_profiles" / "measured_on=2025-01-02"
    )
    with stop_before_writing("progress"):
        DailyProfileStore(spark, str(tmp_path)).catch_up(readings)
    profiles = DailyProfileStore(spark, str(tmp_path))
    assert profiles.loaded_until() == timestamp_on_day(2)
    profiles.catch_up(readings)
    stored = profiles.read().select("measured_on", "n", "median").collect()
    assert_same_rows(stored, [(date(2025, 1, 1), 2, 1.5), (date(2025, 1, 2), 1, 5.0)])
    assert (
        partition_mtimes
        and get_file_mtimes(tmp_path / "daily_profiles" / "measured_on=2025-01-02")
        == partition_mtimes
    )
    mtimes_before = get_file_mtimes(tmp_path)
    profiles.load(readings, until=timestamp_on_day(9))
    assert get_file_mtimes(tmp_path) == mtimes_before


def test_no_readings_are_lost_across_batch_boundaries(spark, tmp_path):
    first, same_timestamp, earlier = [
        (i, 1, "f", float(i), timestamp_on_day(0), timestamp_on_day(arrival_day))
        for i, arrival_day in enumerate([3, 3, 1])
    ]
    profiles = DailyProfileStore(spark, str(tmp_path))
    profiles.load(table(spark, READING_SCHEMA, [first]), until=timestamp_on_day(3))
    profiles.load(
        table(spark, READING_SCHEMA, [same_timestamp]), until=timestamp_on_day(3)
    )
    assert profiles.read().first().n == 2
    profiles.catch_up(
        table(spark, READING_SCHEMA, [first, same_timestamp, earlier, first])
    )
    assert_fields(profiles.read().first(), describe([0, 1, 2]))


def test_incremental_load_reads_only_affected_partitions(spark, tmp_path):
    rows = [
        (i, 1, "f", float(i), timestamp_on_day(measured_day), timestamp_on_day(i))
        for i, measured_day in enumerate([0, 1, 1])
    ]
    profiles = DailyProfileStore(spark, str(tmp_path))
    profiles.load(table(spark, READING_SCHEMA, rows[:2]))
    (unaffected_dir,) = (tmp_path / "readings" / "measured_on=2025-01-01").iterdir()
    get_single_part_file(unaffected_dir).write_text("deliberately made unreadable")
    profiles.catch_up(table(spark, READING_SCHEMA, rows))
    assert sorted(row.n for row in profiles.read().collect()) == [1, 2]


def test_weekly_quartiles_use_stored_sketches_and_monday_week_start(spark, tmp_path):
    sunday = datetime(2025, 1, 12, 23, 59)
    monday = datetime(2025, 1, 13)
    readings = [
        (1.0, sunday),
        (2.0, monday),
        (3.0, monday),
        (3.0, monday),
        (INF, monday),
        (9.0, None),
    ]
    store_daily_summaries(
        table(spark, READING_SCHEMA, [(0, 1, "f", *row, monday) for row in readings]),
        str(tmp_path),
    )
    weekly_df = estimate_weekly_quartiles(
        spark.read.parquet(str(tmp_path / "daily_summaries"))
    )
    assert_same_rows(
        weekly_df.select("week_start", "n", "minimum", "q3").collect(),
        [
            (date(2025, 1, 6), 1, 1.0, 1.0),
            (date(2025, 1, 13), 3, 2.0, 3.0),
            (None, 4, 1.0, 3.0),
        ],
    )


def test_records_with_invalid_diagnoses_are_scored_but_excluded_from_training(
    spark, tmp_path
):
    valid = [("B", float(size)) for size in range(10)] + [
        ("M", float(size)) for size in range(20, 30)
    ]
    invalid = [("m", 1.0)] * 30 + [(" B", 28.0), (None, NAN)]
    records = table(
        spark,
        "id long, diagnosis string, x double",
        [(i, *r) for i, r in enumerate(valid + invalid)],
    )
    scores = sorted(predict_diagnoses(records, str(tmp_path), ["x"]).collect())
    assert (
        "".join(row.predicted for row in scores[:-1])
        == "B" * 10 + "M" * 10 + "B" * 30 + "M"
    )
    assert [row.is_labelled for row in scores] == [True] * 20 + [False] * 32
    assert (
        sorted(
            score_records(
                records, spark.read.parquet(str(tmp_path / "model"))
            ).collect()
        )
        == scores
    )


def test_new_categories_shift_only_subsequent_codes(spark, tmp_path):
    store = DictionaryStore(spark, str(tmp_path), ["side"])
    for load_no, sides in [
        (0, ["a", "c", "c", None]),
        (1, ["b", "c"]),
        (1, ["b", "c"]),
    ]:
        store.merge(table(spark, "side string", zip(sides)), load_no)
    entries = store.read().select(
        "category", "code", "old_code", "frequency", "n_rows_to_recode"
    )
    assert_same_rows(
        entries.collect(), [("a", 0, 0, 1, 0), ("b", 1, None, 1, 0), ("c", 2, 1, 3, 2)]
    )

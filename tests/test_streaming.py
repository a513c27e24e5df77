"""Test streaming job recovery: every job is restarted between batches, and most also after a mid-batch failure."""

from __future__ import annotations

from datetime import date, datetime, timedelta
from pathlib import Path

import numpy as np
import pytest

from shapescan.streaming.categories import StreamingCategoryCounts
from shapescan.streaming.deliveries import StreamingDeliveryProfile
from shapescan.streaming.normality import StreamingNormalityTest
from shapescan.streaming.readings import (
    StreamingDailyProfile,
    StreamingHistogram,
    StreamingOutlierAlerts,
)
from shapescan.streaming.revisions import StreamingRevisedProfile
from tests import brute_force
from tests.brute_force import describe
from tests.samples import READING_SCHEMA, REVISION_SCHEMA
from tests.support import (
    INF,
    NAN,
    assert_fields,
    assert_same_rows,
    by,
    session_settings,
    stop_before_writing,
    table,
)


@pytest.fixture
def folder(tmp_path):
    return str(tmp_path / "job")


@pytest.fixture
def deliver(spark, tmp_path):
    """Yield a helper that appends rows to the streaming source and runs a job on all available input.

    If ``stop_at`` is set, the job fails once before writing that table and is then rerun.
    """

    def append_and_process(job, schema, rows, stop_at=None):
        table(spark, schema, rows, 1).write.parquet(
            str(tmp_path / "feed"), mode="append"
        )
        stream_df = spark.readStream.schema(schema).parquet(str(tmp_path / "feed"))
        if stop_at:
            with stop_before_writing(stop_at):
                job.catch_up(stream_df)
        job.catch_up(stream_df)
        return job

    with session_settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield append_and_process


def timestamp_at_hour(hours):
    return datetime(2025, 3, 8) + timedelta(hours=hours)


def test_delivery_profile(spark, folder, deliver):
    job = deliver(
        StreamingDeliveryProfile(spark, folder), "line_text string", zip(["junk", ""])
    )
    assert [row.n for row in job.current().collect()] == [0] * 30
    deliver(
        StreamingDeliveryProfile(spark, folder),
        "line_text string",
        zip(["1,B,1,7", "1,B,1,7"]),
        stop_at="profile",
    )
    job = deliver(
        StreamingDeliveryProfile(spark, folder),
        "line_text string",
        zip(["2,M,10,NA", "3,M,?"]),
    )
    profile = by(job.current(), "feature")
    for name, values in {
        "radius_mean": [1, 1, 10],
        "texture_mean": [7, 7],
        "area_se": [],
    }.items():
        assert_fields(profile[name], describe(values))
    assert sorted(row.line_text for row in job.quarantine().collect()) == [
        "3,M,?",
        "junk",
    ]


@pytest.mark.parametrize("partitions", ["12", "40"])
def test_delivery_profile_with_empty_state_partitions(
    spark, folder, deliver, partitions
):
    settings = {
        "spark.sql.shuffle.partitions": partitions,
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with session_settings(spark, settings):
        deliver(
            StreamingDeliveryProfile(spark, folder),
            "line_text string",
            zip(["1,B,1,7", "2,B,4"]),
        )
        job = deliver(
            StreamingDeliveryProfile(spark, folder),
            "line_text string",
            zip(["3,M,10,9"]),
        )
    profile = by(job.current(), "feature")
    assert len(profile) == 30
    for name, values in {
        "radius_mean": [1, 4, 10],
        "texture_mean": [7, 9],
        "area_se": [],
    }.items():
        assert_fields(profile[name], describe(values))


def test_daily_profile_drops_no_data_after_future_dated_reading(spark, folder, deliver):
    first_batch = [
        (1, 1, "f", 1.0, timestamp_at_hour(1), timestamp_at_hour(1)),
        (2, 1, "f", 5.0, timestamp_at_hour(9000), timestamp_at_hour(2)),
        (3, 1, "f", NAN, timestamp_at_hour(2), timestamp_at_hour(30)),
    ]
    second_batch = [
        first_batch[2],
        (4, 1, "f", 2.0, timestamp_at_hour(3), timestamp_at_hour(51)),
        (5, 1, "f", 4.0, timestamp_at_hour(4), timestamp_at_hour(51)),
    ]
    second_batch += [
        (6, 1, "f", 9.0, timestamp_at_hour(3), timestamp_at_hour(51.001)),
        (7, 1, "f", 9.0, None, timestamp_at_hour(52)),
    ]
    deliver(StreamingDailyProfile(spark, folder), READING_SCHEMA, first_batch * 2)
    job = deliver(
        StreamingDailyProfile(spark, folder),
        READING_SCHEMA,
        second_batch,
        stop_at="batch_summaries",
    )
    daily_profiles = by(job.current(), "measured_on")
    assert set(daily_profiles) == {date(2025, 3, 8), timestamp_at_hour(9000).date()}
    assert_fields(
        daily_profiles[date(2025, 3, 8)], {**describe([1, 2, 4]), "n_missing": 1}
    )
    assert sorted(row.reading_id for row in job.set_aside().collect()) == [6, 7]


def test_daily_profile_deduplicates_out_of_order_readings(spark, folder, deliver):
    rows = [
        (
            i,
            1,
            "f",
            float(i),
            timestamp_at_hour(24 * days),
            timestamp_at_hour(24 * days + 1),
        )
        for i, days in enumerate([3, 4, 0])
    ]
    for batch in ([rows[0]], [rows[1]], [rows[2]], [rows[2], rows[0]]):
        job = deliver(StreamingDailyProfile(spark, folder), READING_SCHEMA, batch)
    assert sorted((row.mean, row.n) for row in job.current().collect()) == [
        (0.0, 1),
        (1.0, 1),
        (2.0, 1),
    ]


def uses_rocksdb_state_store(job_dir):
    (offset_log,) = Path(job_dir).glob("checkpoints/*/offsets/0")
    return "RocksDB" in offset_log.read_text()


def test_histogram_deduplicates_late_readings(spark, folder, deliver):
    ranges = [
        ("f", 0.0, 3.0),
        ("equal", 1.0, 1.0),
        ("open", 0.0, INF),
        ("unset", None, 1.0),
    ]
    limits_df = table(
        spark, "feature string, lower_limit double, upper_limit double", ranges
    )
    readings = [("f", value) for value in (-0.1, -0.0, 0.1, 3.0, 3.1, INF)]
    readings += [(name, 1.0) for name in ("equal", "open", "unset", "F")]
    rows = [
        (i, 1, *reading, timestamp_at_hour(0), timestamp_at_hour(0))
        for i, reading in enumerate(readings)
    ]
    deliver(
        StreamingHistogram(spark, folder, limits_df),
        READING_SCHEMA,
        [
            *rows[:3],
            (99, 1, "f", 0.05, timestamp_at_hour(9000), timestamp_at_hour(9000)),
        ],
    )
    job = deliver(
        StreamingHistogram(spark, folder, limits_df),
        READING_SCHEMA,
        rows,
        stop_at="counts",
    )
    assert {row.bin: row.frequency for row in job.current().collect()} == {
        -1: 1,
        0: 2,
        1: 1,
        29: 1,
        30: 1,
    }
    assert uses_rocksdb_state_store(folder)
    assert "RocksDB" not in spark.conf.get(
        "spark.sql.streaming.stateStore.providerClass"
    )


def test_alerts_are_raised_once_against_fixed_baseline(spark, folder, deliver):
    history = [
        (i, 1, "f", float(i), timestamp_at_hour(0), timestamp_at_hour(0))
        for i in (1, 2, 3, 4, 5, 5, 5)
    ] + [(6, 1, "flat", 1.0, None, timestamp_at_hour(0))]
    new_readings = [
        ("f", 7.0),
        ("f", 7.1),
        ("f", -2.0),
        ("f", INF),
        ("flat", 1.1),
        ("new", 99.0),
    ]
    new_readings = [
        (i, None, *reading, None, timestamp_at_hour(24))
        for i, reading in enumerate(new_readings, 10)
    ]
    job = StreamingOutlierAlerts(spark, folder, since=timestamp_at_hour(24))
    job.store_baseline(table(spark, READING_SCHEMA, history + new_readings))
    job.store_baseline(table(spark, READING_SCHEMA, history[:1]))
    deliver(job, READING_SCHEMA, history + new_readings[:2])
    job = deliver(
        StreamingOutlierAlerts(spark, folder, since=timestamp_at_hour(24)),
        READING_SCHEMA,
        new_readings,
    )
    assert_same_rows(
        job.current().drop("lab_id").collect(),
        [
            (11, "f", 7.1, 2.0, 4.0, "high"),
            (12, "f", -2.0, 2.0, 4.0, "low"),
            (14, "flat", 1.1, 1.0, 1.0, "high"),
        ],
    )
    assert uses_rocksdb_state_store(folder)


def test_new_category_shifts_subsequent_codes(spark, folder, deliver):
    deliver(
        StreamingCategoryCounts(spark, folder, ["side"]),
        "side string",
        zip(["r", "r", "l", None]),
    )
    job = deliver(
        StreamingCategoryCounts(spark, folder, ["side"]),
        "side string",
        zip(["", "l"]),
        stop_at="counts",
    )
    expected = [(0, "", 1, False), (1, "l", 2, True), (2, "r", 2, False)]
    assert_same_rows(job.current().drop("feature").collect(), expected)


def test_normality_sample_is_bounded_and_reproducible(spark, folder, deliver):
    schema = "id long, x double, sparse double, empty double"
    features = ["x", "sparse", "empty"]
    rows = [
        (i, x, x * x if i % 9 == 0 else NAN, None)
        for i, x in enumerate(np.random.default_rng(1).normal(size=150))
    ]
    deliver(
        StreamingNormalityTest(spark, folder, "id", features, cap=20),
        schema,
        rows[:90] * 2,
    )
    job = deliver(
        StreamingNormalityTest(spark, folder, "id", features, cap=20),
        schema,
        rows[40:],
        stop_at="verdicts",
    )
    verdicts = by(job.current(), "feature")
    for column_index, name in enumerate(features, 1):
        sample = brute_force.sample_by_hash(
            {row[0]: row[column_index] for row in rows}, 20
        )
        assert_fields(
            verdicts[name],
            {"n_tested": len(sample), **brute_force.shapiro_wilk(sample)},
        )
    assert job.sample().count() == 20 + 17


@pytest.mark.parametrize("stop_at", ["sums", "changes", "profile"])
def test_revised_profile_fully_retracts_replaced_values(
    spark, folder, deliver, stop_at
):
    initial_rows = [
        (1, "B", 1e18),
        (2, "B", 0.1),
        (3, "B", 0.2),
        (4, "U", 1.0),
        (5, None, NAN),
        (6, "M", 3.0),
    ]
    first_batch = [
        (1, 1, "upsert", timestamp_at_hour(5), timestamp_at_hour(5), "M", 5.0),
        (2, 4, "withdraw", timestamp_at_hour(5), timestamp_at_hour(5), None, None),
    ]
    second_batch = [
        first_batch[0],
        (3, 4, "upsert", timestamp_at_hour(1), timestamp_at_hour(9), "U", 1.0),
        (4, 7, "upsert", timestamp_at_hour(1), timestamp_at_hour(9), "B", 0.4),
    ]
    job = StreamingRevisedProfile(spark, folder, ["x"], by="diagnosis")
    job.create(table(spark, "id long, diagnosis string, x double", initial_rows))
    deliver(job, REVISION_SCHEMA, first_batch)
    job = StreamingRevisedProfile(spark, folder, ["x"], by="diagnosis")
    deliver(job, REVISION_SCHEMA, second_batch, stop_at=stop_at)
    profile = by(job.current(), "diagnosis")
    expected = {"B": [0.1, 0.2, 0.4], "M": [3.0, 5.0], None: [NAN]}
    assert set(profile) == set(expected)
    for diagnosis, values in expected.items():
        assert_fields(
            profile[diagnosis], {"n_records": len(values), **describe(values)}, 1e-14
        )

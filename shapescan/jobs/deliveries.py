"""Load, audit and profile delivered files, represented as rows of delivery_id, line_no and line_text."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, percentile_approx, when

from shapescan.operators.columns import name_at
from shapescan.operators.features import Features
from shapescan.operators.numeric import numeric_profile, small_group_profile
from shapescan.operators.ordered import small_group_limit
from shapescan.plans.concurrency import run_concurrently
from shapescan.plans.lookup import skew_aware_join
from shapescan.plans.staging import scratch_scope, stage
from shapescan.sources.csv import infer_field_types
from shapescan.sources.layout import FEATURES, FIELDS
from shapescan.sources.records import (
    split_nullable_fields,
    is_blank,
    is_malformed,
    get_malformed_lines,
    n_fields,
    parse_records,
)
from shapescan.sources.stores import VersionedTable

_LINE_KEY = ["delivery_id", "line_no"]


class DeliveryLoader:
    """Loads parsed lines into the typed ``records`` table and malformed lines into ``quarantine``."""

    def __init__(self, spark: SparkSession, base_dir: str) -> None:
        self.records = VersionedTable(spark, f"{base_dir}/records")
        self.quarantine = VersionedTable(spark, f"{base_dir}/quarantine")

    def load(self, lines: DataFrame) -> None:
        """Append only lines that are not already stored, so reloading a delivery is idempotent."""
        run_concurrently(
            lines.sparkSession,
            lambda: self.records.append(
                parse_records(_exclude_stored_lines(lines, self.records))
            ),
            lambda: self.quarantine.append(
                get_malformed_lines(_exclude_stored_lines(lines, self.quarantine))
            ),
        )


class DeliveryProfiles:
    """Stores a numeric profile per delivery, populated by a resumable backfill."""

    def __init__(self, spark: SparkSession, base_dir: str) -> None:
        self._profiles = VersionedTable(spark, f"{base_dir}/profiles")
        self.finished = VersionedTable(spark, f"{base_dir}/finished")

    def backfill(
        self, lines: DataFrame, steps: int = 1, stop_after: int | None = None
    ) -> None:
        """Profile pending deliveries in ``steps`` batches by id range, committing each batch as it completes.

        ``stop_after`` limits the number of batches processed and leaves the rest for the next run.
        """
        with scratch_scope(lines.sparkSession):
            upper_bounds = percentile_approx(
                "delivery_id", [(step + 1) / steps for step in range(steps)]
            )
            pending = stage(
                self._pending(lines), ends=upper_bounds, most_lines=F.max("n_lines")
            )
            if not pending.n_rows and self._profiles.exists():
                return
            for range_filter in _build_delivery_range_filters(
                pending.observed["ends"] or ()
            )[:stop_after]:
                batch_df = skew_aware_join(
                    lines.filter(range_filter), pending, ["delivery_id"], "n_lines"
                )
                with scratch_scope(lines.sparkSession):
                    self._profiles.append(
                        _profile_deliveries(
                            batch_df, pending.observed["most_lines"] or 0
                        )
                    )
                self.finished.append(pending.frame.filter(range_filter))

    def read(self) -> DataFrame:
        return self._profiles.read()

    def _pending(self, lines: DataFrame) -> DataFrame:
        """Return line counts for deliveries that have not been profiled.

        A run can be interrupted between the two writes, so deliveries with a stored profile also count as finished.
        """
        pending_df = lines.groupBy("delivery_id").agg(expr("count(1) AS n_lines"))
        for table in (self.finished, self._profiles):
            if table.exists():
                pending_df = pending_df.join(
                    table.read().select("delivery_id").distinct(),
                    "delivery_id",
                    "left_anti",
                )
        return pending_df


def audit_deliveries(lines: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Compute line counts and data quality metrics for every delivery that is registered or has lines."""
    line_kind = (
        when(is_blank(), "blank").when(is_malformed(), "malformed").otherwise("record")
    )
    non_null_count_sql = f"size(array_compact(slice(fields, 3, {len(FEATURES)})))"
    metrics = {
        "n_lines": "count(1)",
        "n_blank": "count_if(kind = 'blank')",
        "n_malformed": "count_if(kind = 'malformed')",
        "n_records": "count(fields)",
        "n_short": f"count_if(array_size(fields) < {len(FIELDS)})",
        "n_missing_values": f"sum(if(kind = 'record', {len(FEATURES)} - {non_null_count_sql}, 0))",
        "n_distinct_ids": "count(DISTINCT try_cast(fields[0] AS bigint))",
    }
    audit_df = (
        lines.withColumn("kind", line_kind)
        .withColumn("fields", when(col("kind") == "record", split_nullable_fields()))
        .groupBy("delivery_id")
        .agg(*(expr(f"{sql} AS {name}") for name, sql in metrics.items()))
    )
    return deliveries.join(audit_df, "delivery_id", "full").selectExpr(
        "delivery_id",
        "lab_id",
        "file_name",
        *(f"coalesce({name}, 0) AS {name}" for name in metrics),
    )


def infer_delivery_types(lines: DataFrame) -> DataFrame:
    """Return the inferred type of each field per delivery, with the supporting counts."""
    parseable_df = lines.filter(~is_blank() & (n_fields() <= len(FIELDS)))
    fields_df = parseable_df.selectExpr(
        "delivery_id", "split(line_text, ',') AS fields"
    )
    types_df = infer_field_types(fields_df, len(FIELDS), ["delivery_id"])
    return types_df.select(
        *types_df.columns[:2],
        name_at(FIELDS, "field_no").alias("feature"),
        *types_df.columns[2:],
    )


def find_duplicate_ids(lines: DataFrame) -> DataFrame:
    """Return duplicate ids with their record, delivery and version counts and the fields that differ.

    Candidates are identified from the first field alone, so only their lines are parsed and compared.
    """
    keyed_df = lines.selectExpr(
        "*", "try_cast(substring_index(line_text, ',', 1) AS bigint) AS first_field"
    )
    keyed_df = keyed_df.filter("first_field IS NOT NULL")
    candidate_ids = stage(
        keyed_df.groupBy("first_field")
        .agg(expr("count(1) AS n_lines"))
        .filter("n_lines > 1")
    )
    candidate_lines = stage(
        skew_aware_join(keyed_df, candidate_ids, ["first_field"], "n_lines").select(
            "delivery_id", "line_text"
        )
    )
    records = parse_records(candidate_lines.frame)
    value_columns = FIELDS[1:]
    counts_df = records.groupBy("id").agg(
        expr("count(1) AS n_records"),
        expr("count(DISTINCT delivery_id) AS n_deliveries"),
    )
    differing_fields_sql = ", ".join(
        f"if(min({name}) < max({name}) OR count({name}) NOT IN (0, count(1)), '{name}', NULL)"
        for name in value_columns
    )
    versions_df = (
        records.select(*FIELDS)
        .distinct()
        .groupBy("id")
        .agg(
            expr("count(1) AS n_versions"),
            expr(f"array_compact(array({differing_fields_sql})) AS differing_fields"),
        )
    )
    return counts_df.filter("n_records > 1").join(versions_df, "id")


def _build_delivery_range_filters(upper_bounds: Sequence[int]) -> list[Column]:
    """Build predicates that partition delivery ids at ``upper_bounds``. The last range is unbounded above."""
    delivery_id = col("delivery_id")
    boundaries = sorted(set(upper_bounds))[:-1]
    lower_filters = [lit(True), *(delivery_id > boundary for boundary in boundaries)]
    upper_filters = [*(delivery_id <= boundary for boundary in boundaries), lit(True)]
    return [lower & upper for lower, upper in zip(lower_filters, upper_filters)]


def _profile_deliveries(lines: DataFrame, max_lines: int) -> DataFrame:
    """Profile each delivery, choosing the strategy by ``n_lines``. Most are small enough for a single shuffle."""

    def parse_features(df: DataFrame) -> Features:
        return Features.wide(parse_records(df), FEATURES, by=["delivery_id"])

    limit = small_group_limit(lines.sparkSession, len(FEATURES))
    small_profiles_df = small_group_profile(
        parse_features(lines.filter(f"n_lines <= {limit}"))
    )
    if max_lines <= limit:
        return small_profiles_df
    return small_profiles_df.union(
        numeric_profile(parse_features(lines.filter(f"n_lines > {limit}")))
    )


def _exclude_stored_lines(lines: DataFrame, table: VersionedTable) -> DataFrame:
    """Anti-join ``lines`` against ``table``, reading only the incoming range of delivery ids."""
    if not table.exists():
        return lines
    min_id, max_id = lines.agg(F.min("delivery_id"), F.max("delivery_id")).first()
    stored_df = table.read().filter(col("delivery_id").between(min_id, max_id))
    return lines.join(stored_df.select(*_LINE_KEY), _LINE_KEY, "left_anti")

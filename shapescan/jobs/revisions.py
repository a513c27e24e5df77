"""Change data capture for records that are inserted, updated or deleted after the initial load.

For each id, the revision with the latest ``revised_at`` takes effect, with ties broken by the highest
``revision_id``. A ``revision_kind`` of ``withdraw`` deletes the record; any other kind is an upsert
that carries the full new record.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    lead,
    lit,
    row_number,
    struct,
    to_date,
    unix_date,
)

from shapescan.operators.features import Features, append_null_row
from shapescan.operators.moments import (
    merge_summaries,
    moment_summaries,
    with_moment_statistics,
)
from shapescan.plans.lookup import skew_aware_join
from shapescan.plans.staging import StagedTable, scratch_scope, stage
from shapescan.sources.stores import VersionedTable, overwrite_partitions

_MAX_LISTED_IDS = 256
_REVISION_ORDER_COLUMNS = ("revised_at", "revision_id")
_BLOCK_KEYS = ("level", "block")
_REVISION_TYPES = {
    "revised_at": "timestamp_ntz",
    "revision_id": "bigint",
    "revision_kind": "string",
}
_IS_NOT_WITHDRAWN = "NOT revision_kind <=> 'withdraw'"
_HISTORY_SCHEMA = "feature string, n bigint, mean double, variance double, as_of date"


class RecordStore:
    """A merge-on-read record table that applies each batch of revisions atomically.

    A batch writes only the revisions that take effect, so its cost scales with the changes rather than
    the table size. Reads merge those changes with the base table until ``compact`` rewrites it.
    Withdrawals are kept as tombstones, so a late-arriving older revision cannot restore a deleted record.
    """

    def __init__(
        self, spark: SparkSession, folder: str, sorted_by_id: bool = False
    ) -> None:
        self._spark = spark
        self._sorted_by_id = sorted_by_id
        self._base = VersionedTable(spark, f"{folder}/base")
        self._changes = VersionedTable(
            spark, f"{folder}/changes", lambda df: get_latest_revisions(df, ["id"])
        )

    def create(self, records: DataFrame) -> None:
        """Write the initial base table if it does not already exist."""
        null_revision_columns = {
            name: lit(None).cast(data_type)
            for name, data_type in _REVISION_TYPES.items()
        }
        self._base.replace(
            self._clustered(records.withColumns(null_revision_columns)), version=0
        )

    def apply(self, revisions: DataFrame) -> None:
        """Apply inserts, updates and deletes, ignoring duplicate or superseded revisions."""
        with scratch_scope(self._spark):
            self.commit(self.decisive(revisions))

    def decisive(self, revisions: DataFrame) -> StagedTable:
        """Return the revisions that would change the table, at most one per id."""
        base = self._base.read()
        typed = revisions.withColumns(
            {
                name: col(name).cast(data_type)
                for name, data_type in _REVISION_TYPES.items()
            }
        )
        latest = get_latest_revisions(typed, ["id"])
        applied = base.filter("revision_id IS NOT NULL").unionByName(
            self._all_changes(base)
        )
        applied = applied.select(
            col("id").alias("applied_id"),
            struct(*_REVISION_ORDER_COLUMNS).alias("applied_stamp"),
        )
        is_superseded = (col("id") == col("applied_id")) & (
            struct(*_REVISION_ORDER_COLUMNS) <= col("applied_stamp")
        )
        return stage(
            latest.join(applied, is_superseded, "left_anti").select(*base.columns)
        )

    def difference(self, changes: StagedTable) -> DataFrame:
        """Return the records that ``commit`` would add (``_sign`` = 1) and remove (``_sign`` = -1).

        For a small batch, the id filter is pushed down to the scan so a sorted table can skip other pages.
        """
        ids = StagedTable(
            changes.frame.select("id"), changes.n_rows, 16 * changes.n_rows
        )
        if changes.n_rows <= _MAX_LISTED_IDS:
            removed = self.read().filter(
                col("id").isin([row.id for row in ids.frame.collect()])
            )
        else:
            removed = skew_aware_join(self.read(), ids, ["id"], how="left_semi")
        added = changes.frame.filter(_IS_NOT_WITHDRAWN).select(*removed.columns)
        return added.withColumn("_sign", lit(1)).union(
            removed.withColumn("_sign", lit(-1))
        )

    def commit(self, changes: StagedTable) -> None:
        """Append the revisions returned by ``decisive`` to the change log."""
        if changes.n_rows:
            self._changes.append(changes.frame)

    def read(self) -> DataFrame:
        """Return the current records with their effective ``revision_id``, which is null if never revised."""
        return (
            self._resolved()
            .filter(_IS_NOT_WITHDRAWN)
            .drop("revised_at", "revision_kind")
        )

    def compact(self) -> None:
        """Merge the change log into the base table, then clear the log."""
        merged = self._resolved()
        self._base.replace(self._clustered(merged))
        self._changes.replace(merged.limit(0))

    def compact_if_worthwhile(self) -> None:
        """Compact if the change log has more than a quarter as many rows as the base table."""
        if (
            self._changes.exists()
            and 4 * self._changes.read().count() > self._base.read().count()
        ):
            self.compact()

    def _resolved(self) -> DataFrame:
        base = self._base.read()
        changes = self._all_changes(base)
        return base.join(changes.select("id"), "id", "left_anti").unionByName(
            get_latest_revisions(changes, ["id"])
        )

    def _all_changes(self, base: DataFrame) -> DataFrame:
        return self._changes.read() if self._changes.exists() else base.limit(0)

    def _clustered(self, records: DataFrame) -> DataFrame:
        return records.orderBy("id") if self._sorted_by_id else records


def get_latest_revisions(revisions: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the latest revision per key. Each task drops locally superseded rows before the shuffle."""
    latest_first = Window.partitionBy(*keys).orderBy(
        *map(desc, _REVISION_ORDER_COLUMNS)
    )
    return (
        revisions.withColumn("_place", row_number().over(latest_first))
        .filter("_place = 1")
        .drop("_place")
    )


def compute_profile_history(
    records: DataFrame, revisions: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Compute the count, mean and variance of ``columns`` as of each day on which revisions were received.

    Each record version has a validity interval, which is split into a few aligned (dyadic) blocks of 1,
    2, 4, ... days. Values are aggregated once per block, and a day's profile merges the blocks that
    contain it. The table is scanned once for all days, and since nothing is ever subtracted, replaced
    values leave no residual rounding error.
    """
    days = stage(
        revisions.select(to_date("received_at").alias("as_of")).distinct(),
        first=F.min(unix_date("as_of")),
        last=F.max(unix_date("as_of")),
    )
    first_day = days.observed["first"] or 0
    last_day = days.observed["last"] or 0
    depth = (last_day - first_day).bit_length()
    features = Features.wide(
        _build_version_history(records, revisions, columns, first_day, 1 << depth),
        columns,
        by=["since", "until"],
    )
    interval_stats = moment_summaries(features.values(), features.keys)
    block_stats = merge_summaries(
        _split_into_dyadic_blocks(interval_stats, depth), [*_BLOCK_KEYS, "feature_no"]
    )
    day_blocks = _explode_levels(days.frame, depth).selectExpr(
        "*", f"(unix_date(as_of) - ({first_day})) >> level AS block"
    )
    daily_stats = merge_summaries(
        day_blocks.join(block_stats, list(_BLOCK_KEYS)), ["as_of", "feature_no"]
    )
    return features.named(
        with_moment_statistics(daily_stats), "n", "mean", "variance", "as_of"
    ).drop("feature_no")


def refresh_profile_history(
    records: DataFrame,
    revisions: DataFrame,
    columns: Sequence[str],
    folder: str,
    since: date | None = None,
) -> DataFrame:
    """Overwrite the history partitions from ``since`` onward (all by default), and return the full history."""
    spark = records.sparkSession
    path = f"{folder}/profile_history"
    with scratch_scope(spark):
        history = compute_profile_history(records, revisions, columns)
        overwrite_partitions(
            history if since is None else history.filter(col("as_of") >= since),
            path,
            "as_of",
        )
    return spark.read.schema(_HISTORY_SCHEMA).parquet(path)


def _explode_levels(df: DataFrame, depth: int) -> DataFrame:
    return df.selectExpr("*", f"explode(sequence(0, {depth})) AS level")


def _split_into_dyadic_blocks(intervals: DataFrame, depth: int) -> DataFrame:
    """Split each interval into the maximal aligned blocks of 2 ** level days that it fully contains."""
    return (
        _explode_levels(intervals, depth)
        .selectExpr(
            "*", "(since + (1 << level) - 1) >> level AS low", "until >> level AS high"
        )
        .filter("low < high")
        .selectExpr(
            "*",
            "explode(array(if(low & 1 = 1, low, NULL), if(high & 1 = 1, high - 1, NULL))) AS block",
        )
        .filter("block IS NOT NULL")
    )


def _build_version_history(
    records: DataFrame,
    revisions: DataFrame,
    columns: Sequence[str],
    first_day: int,
    horizon: int,
) -> DataFrame:
    """Return every record version with its validity interval ``[since, until)``, in days from ``first_day``.

    An all-null placeholder version spans all days, so days with no remaining records still produce rows.
    """
    dated_revisions = revisions.selectExpr(
        "*", f"unix_date(to_date(received_at)) - ({first_day}) AS since"
    )
    history_window = Window.partitionBy("id").orderBy("since")
    revised = (
        get_latest_revisions(dated_revisions, ["id", "since"])
        .withColumn(
            "is_decisive",
            struct(*_REVISION_ORDER_COLUMNS)
            == F.max(struct(*_REVISION_ORDER_COLUMNS)).over(history_window),
        )
        .filter("is_decisive")
        .withColumn("until", lead("since", 1, horizon).over(history_window))
        .filter(_IS_NOT_WITHDRAWN)
        .select("since", "until", *columns)
    )
    first_revision_days = dated_revisions.groupBy("id").agg(
        F.min("since").alias("until")
    )
    original = records.join(first_revision_days, "id", "left").selectExpr(
        "0 AS since", f"coalesce(until, {horizon}) AS until", *columns
    )
    return append_null_row(original.union(revised), "0 AS since", f"{horizon} AS until")

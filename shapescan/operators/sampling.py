"""Deterministic, exact-size uniform sampling without replacement.

Each candidate gets a priority from a seeded hash and the lowest priorities are selected, so the
sample does not depend on row order or partitioning. Group sizes are known, so the cutoff priority
can be estimated, and only candidates below that threshold are shuffled and sorted. The sample is
validated and, in the rare case that it is incomplete, retried with a higher threshold.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import batched

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, concat_ws, count, count_if, expr, lit, md5

from shapescan.functions.literals import double, quoted
from shapescan.operators.columns import validate_passthrough_columns
from shapescan.operators.features import Features
from shapescan.operators.frequencies import Frequencies
from shapescan.plans.lookup import skew_aware_join
from shapescan.plans.settings import estimate_task_count
from shapescan.plans.staging import StagedTable, stage

SAMPLE_CAP = 5000
SEED = 42
DIGEST_COLUMNS = ("digest", "digest_share")

_MASK_BITS = 62


def capped_sample(
    source: Features | DataFrame,
    id_column: str | None = None,
    cap: int = SAMPLE_CAP,
    seed: int = SEED,
) -> DataFrame:
    """Sample exactly ``cap`` finite values per feature, or all of them if there are fewer.

    With ``id_column``, ids are sampled first and joined back to their values, and the result includes
    the id. Rows that share an id must be exact duplicates; each counts as a separate candidate.
    """
    features = Features.of(source)
    if id_column is None:
        sampled = sample_frequencies(Frequencies.of(features), cap, seed).frame
        return features.named(
            sampled, "explode(array_repeat(value, int(frequency))) AS value"
        )

    join_keys = [*features.keys, id_column]
    candidates = _candidate_ids(features, id_column)
    sampled = _SamplingPlan.plan(
        candidates, features.keys, F.sum("frequency"), cap
    ).among_copies(candidates, [id_column], seed)
    id_counts = sampled.projected(
        sampled.frame.groupBy(*join_keys).agg(expr("int(count(1)) AS _times"))
    )
    values_df = skew_aware_join(
        features.raw_values([id_column]), id_counts, join_keys
    ).dropDuplicates(join_keys)
    return features.named(
        values_df, id_column, "explode(array_repeat(value, _times)) AS value"
    )


def sample_frequencies(
    frequencies: Frequencies, cap: int = SAMPLE_CAP, seed: int = SEED
) -> Frequencies:
    """Return the frequency table of a sample of at most ``cap`` values per group.

    Sampling from the full frequency table avoids rescanning the input.
    """
    df = frequencies.frame
    keys = frequencies.keys
    order_by = frequencies.order
    plan = _SamplingPlan.plan(df, keys, F.sum("frequency"), cap, smallest_group=cap + 1)
    if not plan.n_to_draw:
        return frequencies
    sampled = plan.among_copies(df, order_by, seed, ranked=True)
    small_groups_df = skew_aware_join(df, plan.sizes, keys, "n", "left").filter(
        "n IS NULL"
    )
    small_groups = StagedTable(
        small_groups_df.selectExpr(*keys, *order_by, "0 AS _copy", "frequency"),
        min(frequencies.table.n_rows, plan.n_passed_over),
        frequencies.table.n_bytes,
    )
    combined = sampled.projected(
        sampled.frame.select(*keys, *order_by, "_copy", "frequency")
    ).union(small_groups)
    return _SampledFrequencies(
        combined,
        keys,
        (*order_by, "_copy"),
        drawn=sampled.frame,
        untouched=small_groups,
    )


def with_digest(df: DataFrame, id_column: str, seed: int = SEED) -> DataFrame:
    """Add the ``DIGEST_COLUMNS``: the MD5 of ``<seed>:<id>`` and the fraction of the hash space below it."""
    digest = md5(concat_ws(":", lit(str(seed)), col(quoted(id_column)).cast("string")))
    hash_fraction = expr("bigint(conv(left(digest, 13), 16, 10)) / pow(16, 13)")
    return df.withColumn("digest", digest).withColumn("digest_share", hash_fraction)


def digest_sample(
    values_df: DataFrame, keys: Sequence[str], cap: int = SAMPLE_CAP
) -> StagedTable:
    """Sample up to ``cap`` long-format rows per group: those with a non-null ``value`` and the lowest ``digest``.

    The sample is reproducible from the ids alone. Each row includes its group size ``n``; a group
    with no values yields one row with a null value.
    """
    plan = _SamplingPlan.plan(values_df, keys, count("value"), cap)
    sampled = plan.by_digest(values_df.filter("value IS NOT NULL"))
    return sampled.projected(
        sampled.frame.unionByName(
            plan.sizes.frame.filter("n = 0"), allowMissingColumns=True
        )
    )


@dataclass(frozen=True, kw_only=True)
class _SampledFrequencies(Frequencies):
    """A sample whose ``drawn`` rows are already ranked, so only the ``untouched`` groups need a shuffle."""

    drawn: DataFrame
    untouched: StagedTable

    def ranked(
        self, rank_filter: Callable[[Column, Column], Column] | None = None
    ) -> DataFrame:
        small_groups_df = Frequencies(self.untouched, self.keys, self.order).ranked(
            rank_filter
        )
        return self.drawn.unionByName(small_groups_df, allowMissingColumns=True)


@dataclass(frozen=True)
class _SamplingPlan:
    """The groups to sample, their sizes ``n``, and the expected row count of the complete sample."""

    sizes: StagedTable
    keys: Sequence[str]
    cap: int
    largest_group: int
    n_to_draw: int
    n_passed_over: int

    @classmethod
    def plan(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        size_expr: Column,
        cap: int,
        smallest_group: int = 0,
    ) -> _SamplingPlan:
        if cap < 1:
            raise ValueError(f"A sample needs a cap of at least 1, got {cap}")
        needs_sampling = f"n >= {smallest_group}"
        metrics = {
            "largest_group": expr("max(n)"),
            "n_to_draw": expr(f"sum(if({needs_sampling}, least(n, {cap}), 0))"),
            "n_passed_over": expr(f"sum(if({needs_sampling}, 0, n))"),
        }
        sizes = stage(df.groupBy(*keys).agg(size_expr.alias("n")), **metrics)
        observed = {name: sizes.observed[name] or 0 for name in metrics}
        return cls(
            sizes.projected(sizes.frame.filter(needs_sampling)), keys, cap, **observed
        )

    def by_digest(self, values_df: DataFrame) -> StagedTable:
        sized_df = skew_aware_join(values_df, self.sizes, self.keys, "n")

        def select_candidates(expected_count: float) -> DataFrame:
            below_threshold_df = sized_df.filter(
                col("digest_share") * col("n") <= expected_count
            )
            return self._by_group(below_threshold_df).withColumn("_is_cut", lit(False))

        return self._lowest(select_candidates, ["digest", "value"])

    def among_copies(
        self, df: DataFrame, id_columns: Sequence[str], seed: int, ranked: bool = False
    ) -> StagedTable:
        """Sample rows that each represent ``frequency`` candidates, without fully exploding them.

        The j-th smallest of m exponential priorities is the sum of j independent spacings with rates m,
        m - 1, ... (Renyi, 1953), so a row's copies can be generated in priority order up to the threshold.

        With ``ranked``, the task that samples a group also ranks the sample by ``id_columns``.
        """
        sized_df = skew_aware_join(df, self.sizes, self.keys, "n")

        def build_spacing_sql(copy_index: str) -> str:
            hash_bits = f"shiftrightunsigned(xxhash64({seed}L, {', '.join([*self.keys, *id_columns, copy_index])}), 12)"
            return f"try_divide(-ln(({hash_bits} + 0.5D) / pow(2, 52)), frequency - {copy_index})"

        last_priority = "element_at(sums, -1)"
        priorities = f"""aggregate(sequence(0, _listed - 1), array(_lowest), (sums, copy) ->
            if(copy = 0 OR {last_priority} > _bar, sums, concat(sums, array({last_priority} + {build_spacing_sql("copy")}))))"""

        def select_candidates(expected_count: float) -> DataFrame:
            fraction = f"{double(expected_count)} / greatest(n, 1)"
            threshold = expr(
                f"if({fraction} < 1, -log1p(-{fraction}), double('Infinity'))"
            )
            expected_copies = f"(frequency * {fraction})"
            max_copies = expr(
                f"int(least(frequency, {self.cap}, ceil({expected_copies} + 6 * sqrt({expected_copies}) + 8)))"
            )
            min_priority = expr(build_spacing_sql("0"))
            # These three columns are cheaper to compute after the shuffle than to include in it.
            return (
                self._by_group(
                    sized_df.filter(min_priority <= threshold),
                    n_sorts=2 if ranked else 1,
                )
                .withColumns(
                    {"_bar": threshold, "_listed": max_copies, "_lowest": min_priority}
                )
                .selectExpr("*", f"posexplode({priorities}) AS (_copy, _priority)")
                .filter("_priority <= _bar")
                .withColumn(
                    "_is_cut",
                    expr(
                        f"_copy + 1 = _listed AND _listed < least(frequency, {self.cap})"
                    ),
                )
                .drop("_bar", "_listed", "_lowest")
            )

        order_by = [*id_columns, "_copy"]
        return self._lowest(
            select_candidates,
            ["_priority", *order_by],
            rank_by=order_by if ranked else (),
        )

    def _by_group(self, candidates: DataFrame, n_sorts: int = 1) -> DataFrame:
        """Repartition by group, scaling the partition count by ``n_sorts`` since a task holds all its sorts at once."""
        return candidates.repartition(
            n_sorts * estimate_task_count(candidates.sparkSession, self.n_to_draw),
            *self.keys,
        )

    def _lowest(
        self,
        select_candidates: Callable[[float], DataFrame],
        priority_columns: Sequence[str],
        rank_by: Sequence[str] = (),
    ) -> StagedTable:
        """Select the ``cap`` lowest-priority candidates per group.

        ``select_candidates(expected_count)`` returns about ``expected_count`` rows per group. ``_is_cut``
        marks the last copy of a row whose expansion was truncated. If such a copy is selected or a group has
        too few rows, the result may differ from a full ranking, so sampling is retried with more candidates.
        """
        expected_count = self.cap + 8 * math.sqrt(self.cap) + 16
        row_number = F.row_number().over(
            Window.partitionBy(*self.keys).orderBy(*priority_columns)
        )
        while True:
            top_df = (
                select_candidates(expected_count)
                .withColumn("_place", row_number)
                .filter(f"_place <= {self.cap}")
                .drop("_place")
            )
            sampled = stage(
                self._ranked(top_df, rank_by) if rank_by else top_df,
                n_cut=count_if("_is_cut"),
            )
            if sampled.n_rows == self.n_to_draw and not sampled.observed["n_cut"]:
                return sampled.projected(sampled.frame.drop("_is_cut"))
            if expected_count >= self.largest_group:
                raise RuntimeError(
                    "The input changed while it was sampled, or rows that share an id differ"
                )
            expected_count *= 2

    def _ranked(self, sampled_df: DataFrame, order_by: Sequence[str]) -> DataFrame:
        """Add the ``Frequencies.ranked`` columns to sampled rows, each with a frequency of 1."""
        ordered_window = Window.partitionBy(*self.keys).orderBy(*order_by)
        group_window = ordered_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        one = lit(1).cast("long")
        return sampled_df.select(*self.keys, *order_by, "_is_cut").withColumns(
            {
                "frequency": one,
                "n_before": F.row_number().over(ordered_window) - one,
                "n": count(one).over(group_window),
                "centre": avg("value").over(group_window),
                "mode_count": one,
            }
        )


def _candidate_ids(features: Features, id_column: str) -> DataFrame:
    """Return the ids with a finite value for each feature, with their row counts as ``frequency``.

    Duplicates are counted by id and a bitmask of the finite features, so no values are shuffled.
    """
    validate_passthrough_columns(features.table, [id_column])
    finite_flags = [
        f"if(abs(double({quoted(name)})) < double('Infinity'), 1L, 0L)"
        for name in features.value_columns
    ]
    masks = {
        f"_finite_{i}": expr(
            " + ".join(f"({flag} << {bit})" for bit, flag in enumerate(flag_batch))
        )
        for i, flag_batch in enumerate(batched(finite_flags or ["0L"], _MASK_BITS))
    }
    keys = [*features.record_keys, id_column]
    id_counts = stage(
        features.table.withColumns(masks)
        .groupBy(*keys, *masks)
        .agg(expr("count(1) AS frequency"))
    )
    mask = f"array({', '.join(masks)})[int((feature_no - 1) div {_MASK_BITS})]"
    return (
        id_counts.frame.selectExpr(
            "*", f"explode(sequence(1, {max(1, len(finite_flags))})) AS feature_no"
        )
        .filter(f"bit_get({mask}, (feature_no - 1) % {_MASK_BITS}) = 1")
        .select(*features.keys, id_column, "frequency")
    )

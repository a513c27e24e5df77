"""Mix sources to target weights in fixed-length blocks of words, using only Spark SQL functions.

Each source's documents are concatenated in a seeded order and split into blocks. The number of blocks
each output shard takes from each source is sampled at random. A source's draws follow a pseudorandom
permutation of its blocks, reshuffled every epoch, and are joined to document spans on the block index.
Planning uses only word counts; document text is not shuffled until the mixture is read.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_max,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    flatten,
    get,
    greatest,
    inline_outer,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    regexp_extract_all,
    sequence,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from shapescan.llm.offsets import uniform_hash, with_offsets
from shapescan.llm.texts import (
    WHITESPACE_PATTERN,
    WORD_PATTERN,
    document_id,
    document_text,
    text_key,
    row_struct,
    words,
)
from shapescan.operators.categorical import category_dictionary
from shapescan.plans.lookup import (
    skew_aware_join,
    with_shuffle_join_hint,
    null_safe_join,
)
from shapescan.plans.settings import estimate_task_count
from shapescan.plans.staging import StagedTable, stage

WeightFunction = Callable[[DataFrame], DataFrame]

_ROW_KEY = ("source", "doc_id", "text_key")
_SHUFFLE_ROUNDS = 48


def named_weights(
    weights: Mapping[str | None, float], default: float = 0.0
) -> WeightFunction:
    """Return a function that assigns weights by source name. The key ``None`` matches a null source."""

    def add_weights(sources: DataFrame) -> DataFrame:
        weight_rows = [(source, float(weight)) for source, weight in weights.items()]
        weights_df = sources.sparkSession.createDataFrame(
            weight_rows, "source string, weight double"
        )
        return null_safe_join(sources, weights_df, ["source"], "left").fillna(
            {"weight": float(default)}
        )

    return add_weights


def cycling_weights(cycle: Sequence[float]) -> WeightFunction:
    """Return a function that assigns weights round-robin to sources in code point order, nulls last."""

    def add_weights(sources: DataFrame) -> DataFrame:
        codes = stage(
            category_dictionary(sources.select("source")).selectExpr(
                "category AS source", "code"
            )
        )
        position = (coalesce("code", lit(codes.n_rows)) % len(cycle)).cast("int")
        weight = get(lit([float(weight) for weight in cycle]), position)
        return (
            skew_aware_join(sources, codes, ["source"], how="left")
            .withColumn("weight", weight)
            .drop("code")
        )

    return add_weights


@dataclass(frozen=True)
class MixturePlan:
    """A sampling plan for a mixture of ``docs``.

    ``sources`` holds each source's ``source_size``, ``weight`` and ``target``. ``spans`` has one row per
    contiguous span of a document's words in an output block: the block's ``shard``, ``source``, ``draw`` and
    ``epoch``, the span's ``position`` in the block, and its ``doc_id``, ``first_word`` and ``n_words``.
    """

    docs: DataFrame
    sizes: StagedTable
    sources: StagedTable
    spans: DataFrame

    def usage(self) -> DataFrame:
        """Return the number of words sampled from each input row.

        Columns: ``doc_id``, ``size``, ``source_size``, ``target``, ``taken`` (words sampled) and ``source``.
        """
        sampled = self.spans.groupBy("row_no").agg(F.sum("n_words").alias("taken"))
        rows = skew_aware_join(
            self.sizes.frame.join(sampled, "row_no", "left"),
            self.sources,
            ["source"],
            "n_documents",
        )
        return rows.selectExpr(
            "doc_id",
            "size",
            "source_size",
            "target",
            "coalesce(taken, 0L) AS taken",
            "source",
        )

    def blocks(self) -> DataFrame:
        """Return the output blocks with their ``shard``, ``source``, ``draw``, ``epoch`` and ``tokens``.

        Sorting a shard by ``order_key`` interleaves its sources.
        """
        keys = ["shard", "order_key", "source", "draw", "epoch"]
        span = struct(
            "shard", "order_key", "draw", "epoch", "position", "first_word", "n_words"
        )
        doc_spans = self._with_rows(
            self.spans.select(*_ROW_KEY, "row_no", span.alias("span"))
        )
        sliced = doc_spans.select(
            "source",
            inline_outer(_slice_span_tokens(col("spans"), words(col("row.text")))),
        )
        sorted_tokens = sort_array(collect_list(struct("position", "tokens")))["tokens"]
        return (
            sliced.select("source", "span.*", "tokens")
            .groupBy(*keys)
            .agg(flatten(sorted_tokens).alias("tokens"))
        )

    def documents(self) -> DataFrame:
        """Return the mixture in the input schema, with one row per fully sampled document per epoch.

        If a source's last epoch samples only some blocks of a document, each sampled span becomes its own
        row, with the span as ``text`` and whitespace preserved. Documents without words are never sampled.
        """
        span = struct("first_word", "n_words")
        epoch_usage = self.spans.groupBy(*_ROW_KEY, "row_no", "size", "epoch").agg(
            F.sum("n_words").alias("taken"), collect_list(span).alias("runs")
        )
        partial_spans = when(col("taken") < col("size"), col("runs"))
        spans = epoch_usage.select(*_ROW_KEY, "row_no", inline_outer(partial_spans))
        doc_spans = self._with_rows(
            spans.select(*_ROW_KEY, "row_no", span.alias("span"))
        )
        is_partial = array_max("spans.n_words").isNotNull()
        spaced_words = when(
            is_partial,
            regexp_extract_all(
                "row.text", lit(f"{WORD_PATTERN}{WHITESPACE_PATTERN}*"), 0
            ),
        )
        rows = doc_spans.select(
            "row", inline_outer(_slice_span_tokens(col("spans"), spaced_words))
        )
        text = coalesce(array_join("tokens", ""), "row.text")
        return rows.select(col("row").withField("text", text).alias("row")).select(
            "row.*"
        )

    def _with_rows(self, spans: DataFrame) -> DataFrame:
        """Join input rows to their collected spans, so each text is shuffled once however often it is sampled."""
        grouped_spans = stage(
            spans.groupBy(*_ROW_KEY, "row_no").agg(collect_list("span").alias("spans"))
        )
        rows = self.docs.select(_source(), document_id(), text_key(), row_struct())
        duplicate_keys = stage(
            self.sizes.frame.groupBy(*_ROW_KEY).count().filter("count > 1")
        )
        if duplicate_keys.n_rows:
            unique, duplicates = (
                skew_aware_join(rows, duplicate_keys, _ROW_KEY, how=how)
                for how in ("left_anti", "left_semi")
            )
            rows = unique.union(duplicates.dropDuplicates(list(_ROW_KEY)))
        return null_safe_join(rows, with_shuffle_join_hint(grouped_spans), _ROW_KEY)


def mix_sources(
    docs: DataFrame,
    weight_fn: WeightFunction,
    share: float = 1.0,
    max_epochs: int = 3,
    block_words: int = 1024,
    shard_blocks: int = 256,
    seed: int = 0,
) -> MixturePlan:
    """Plan a mixture with ``share`` times as many words as ``docs``, which must have a ``source`` column.

    ``weight_fn`` adds a ``weight`` column to a DataFrame of sources; null is treated as a regular source.
    Targets are proportional to the weights, capped at ``max_epochs`` times the source size, with the excess
    redistributed by weight. Each source contributes its target, rounded to whole words, and no word is
    sampled more than ``max_epochs`` times. Only the last block of an epoch or of a source's quota can be
    shorter than ``block_words``.

    A shard holds about ``shard_blocks`` blocks. Duplicate rows count as separate documents. The plan is
    deterministic given the rows and ``seed``, regardless of row order or partitioning.
    """
    size = F.size(words(document_text())).cast("long").alias("size")
    row_no = monotonically_increasing_id().alias("row_no")
    sizes = stage(docs.select(_source(), document_id(), text_key(), size, row_no))
    totals = sizes.frame.groupBy("source").agg(
        F.sum("size").alias("source_size"), count("*").alias("n_documents")
    )
    targets = _compute_targets(
        stage(weight_fn(stage(totals).frame)).frame, share, max_epochs
    )
    sources = stage(_compute_quotas(targets, block_words), n_draws=F.sum("n_draws"))
    draw_ranges = _allocate_draws_to_shards(sources, shard_blocks, seed)
    draws = _assign_blocks_to_draws(draw_ranges, sources, block_words, seed)
    joined = null_safe_join(
        draws, _pack_into_blocks(sizes, block_words, seed), ["source", "block"]
    )
    spans = joined.filter("position < room").withColumn(
        "n_words", expr("int(least(n_words, room - position))")
    )
    return MixturePlan(docs, sizes, sources, stage(spans.drop("room")).frame)


def permute_index(index: Column, n: Column, key: Column) -> Column:
    """Map ``index`` through the pseudorandom permutation of 0 .. n - 1 determined by ``key``.

    Uses the swap-or-not shuffle (Hoang, Morris and Rogaway, 2012), which needs no lookup table and works for any n.
    """

    def swap_or_not(current: Column, round_no: Column) -> Column:
        partner = pmod(pmod(xxhash64(key, round_no), n) - current, n)
        return when(
            xxhash64(key, round_no, greatest(current, partner)) < 0, partner
        ).otherwise(current)

    return aggregate(
        sequence(lit(1), lit(_SHUFFLE_ROUNDS)), index.cast("long"), swap_or_not
    )


def _source() -> Column:
    return col("source").cast("string").alias("source")


def _compute_targets(
    weighted_sources: DataFrame, share: float, max_epochs: int
) -> DataFrame:
    """Compute targets by water-filling: raise the words per unit weight until uncapped sources cover the remainder."""
    cap = col("source_size") * float(max_epochs)
    weight = col("weight")
    level = 0.0
    while True:
        is_capped = cap <= weight * level
        total_words, capped_words, uncapped_weight, min_weight = weighted_sources.agg(
            F.sum("source_size"),
            F.sum(when(is_capped, cap)),
            F.sum(when(~is_capped, weight)),
            F.min(weight),
        ).first()
        if min_weight is not None and min_weight < 0:
            raise ValueError(f"A source has the negative weight {min_weight}")
        next_level = (
            (share * total_words - (capped_words or 0.0)) / uncapped_weight
            if uncapped_weight
            else level
        )
        if not next_level > level:
            return weighted_sources.withColumn("target", least(cap, weight * level))
        level = next_level


def _compute_quotas(targets: DataFrame, block_words: int) -> DataFrame:
    """Add each source's quota (its target in whole words), block count and number of draws to meet the quota."""
    quotas = targets.selectExpr(
        "*",
        "bigint(round(target)) AS quota",
        f"(source_size + {block_words - 1}) div {block_words} AS n_blocks",
    )
    n_draws = f"quota div source_size * n_blocks + (quota % source_size + {block_words - 1}) div {block_words}"
    return quotas.selectExpr("*", f"if(quota > 0, {n_draws}, 0L) AS n_draws")


def _allocate_draws_to_shards(
    sources: StagedTable, shard_blocks: int, seed: int
) -> DataFrame:
    """Return the draw range ``[first_draw, end_draw)`` for each source and shard.

    Each slot in a shard samples a source with probability proportional to its number of draws, so per-shard
    counts are multinomial. Sampling noise would make the totals miss their quotas, so each source's
    cumulative count is rescaled linearly to end exactly at its quota.
    """
    n_slots = sources.observed["n_draws"] or 0
    n_shards = max(1, -(-n_slots // shard_blocks))
    active_sources = sources.projected(
        sources.frame.filter("n_draws > 0").select("source", "n_draws")
    )
    source_ranges = with_offsets(
        active_sources, "n_draws", uniform_hash("source"), by=[], ties=["source"]
    )
    bin_width = max(1, n_slots // max(1, sources.n_rows))
    bins_expr = f"explode(sequence(offset div {bin_width}, (offset + n_draws - 1) div {bin_width})) AS cell"
    range_lookup = stage(
        source_ranges.selectExpr("source", "offset", "n_draws", bins_expr)
    )

    samples = sources.frame.sparkSession.range(n_slots).selectExpr(
        f"id div {shard_blocks} AS shard",
        f"pmod(xxhash64({seed}L, id), {max(1, n_slots)}L) AS ticket",
    )
    candidates = skew_aware_join(
        samples.selectExpr("*", f"ticket div {bin_width} AS cell"),
        range_lookup,
        ["cell"],
    )
    raw_counts = (
        candidates.filter("ticket >= offset AND ticket < offset + n_draws")
        .groupBy("source", "shard")
        .count()
    )
    counts = stage(raw_counts)
    unsampled = null_safe_join(
        active_sources.frame,
        counts.frame.select("source").distinct(),
        ["source"],
        "left_anti",
    )
    fallback_counts = unsampled.selectExpr(
        "source", f"pmod(xxhash64({seed}L, source), {n_shards}L)", "1L"
    )
    counts = stage(counts.frame.union(fallback_counts))

    cumulative_counts = with_offsets(
        counts, "count", col("shard") / n_shards, by=["source"], ties=["shard"]
    )
    return skew_aware_join(
        cumulative_counts, active_sources, ["source"], "n_draws"
    ).selectExpr(
        "source",
        "shard",
        "cast(offset AS decimal(18)) * n_draws div total AS first_draw",
        "cast(offset + count AS decimal(18)) * n_draws div total AS end_draw",
    )


def _assign_blocks_to_draws(
    draw_ranges: DataFrame, sources: StagedTable, block_words: int, seed: int
) -> DataFrame:
    """Return one row per draw with its assigned ``block`` and the source's remaining quota (``room``).

    A source's partial last block is not permuted, so a draw's word offset can be computed from its index.
    """
    n_tasks = estimate_task_count(
        draw_ranges.sparkSession, sources.observed["n_draws"] or 0
    )
    ranges = skew_aware_join(
        draw_ranges.filter("end_draw > first_draw"), sources, ["source"], "n_draws"
    ).repartition(n_tasks, "shard")
    draws = ranges.selectExpr(
        "*", "explode(sequence(first_draw, end_draw - 1)) AS draw"
    ).selectExpr(
        "*",
        "draw div n_blocks AS epoch",
        "draw % n_blocks AS turn",
        f"source_size div {block_words} AS n_full",
    )
    index, n_full = col("turn"), col("n_full")
    block = when(
        index < n_full,
        permute_index(index, n_full, xxhash64(lit(seed), "source", "epoch")),
    ).otherwise(index)
    return draws.select(
        "shard",
        xxhash64(lit(seed), "source", "draw", "shard").alias("order_key"),
        "source",
        "draw",
        "epoch",
        block.alias("block"),
        expr(f"quota - epoch * source_size - turn * {block_words} AS room"),
    )


def _pack_into_blocks(sizes: StagedTable, block_words: int, seed: int) -> DataFrame:
    """Pack each source's documents into blocks, returning one row per document span within a ``block``."""
    non_empty = sizes.projected(sizes.frame.filter("size > 0"))
    sort_key = uniform_hash(lit(seed), "doc_id", "text_key")
    doc_offsets = with_offsets(
        non_empty,
        "size",
        sort_key,
        by=["source"],
        ties=["doc_id", "text_key", "row_no"],
    )
    blocks_expr = f"explode(sequence(offset div {block_words}, (offset + size - 1) div {block_words})) AS block"
    spans = doc_offsets.selectExpr("*", blocks_expr).selectExpr(
        "*", f"greatest(offset, block * {block_words}) AS begin"
    )
    return spans.selectExpr(
        *_ROW_KEY,
        "row_no",
        "size",
        "block",
        f"int(begin % {block_words}) AS position",
        "int(begin - offset) AS first_word",
        f"least(offset + size, (block + 1) * {block_words}) - begin AS n_words",
    )


def _slice_span_tokens(spans: Column, tokens: Column) -> Column:
    """Pair each span with its slice of ``tokens``, tokenizing the text only once.

    Explode the result with an outer generator: for a non-outer one, Spark infers a filter that would
    tokenize the text again.
    """

    def slice_spans(token_array: Column) -> Column:
        def with_tokens(span: Column) -> Column:
            return struct(
                span.alias("span"),
                F.slice(token_array, span["first_word"] + 1, span["n_words"]).alias(
                    "tokens"
                ),
            )

        return transform(spans, with_tokens)

    return transform(array(tokens), slice_spans)[0]

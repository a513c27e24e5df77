"""Statistical tests of normality."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    expr,
    lit,
    try_divide,
    when,
)

from shapescan.functions.labels import (
    NORMALITY_CLASSES,
    SIGNIFICANCE_LEVEL,
    classify_normality,
    verdict,
)
from shapescan.functions.literals import polynomial_sql
from shapescan.functions.normal import upper_tail_probability, with_normal_quantile
from shapescan.operators.features import Features
from shapescan.operators.frequencies import Frequencies
from shapescan.operators.moments import (
    power_sums,
    summaries_from_sums,
    with_moment_statistics,
)
from shapescan.operators.ordered import aggregate_in_order
from shapescan.operators.sampling import (
    DIGEST_COLUMNS,
    SAMPLE_CAP,
    SEED,
    sample_frequencies,
    digest_sample,
    with_digest,
)
from shapescan.plans.lookup import skew_aware_join, null_safe_join
from shapescan.plans.projections import with_non_inlined_column
from shapescan.plans.staging import StagedTable, frees_scratch

MAX_CALIBRATED_SAMPLE_SIZE = 5000

# Polynomial coefficients from Royston (1995), algorithm AS R94, constant term first: the corrections
# to the two outermost weights, then the normalising transforms of W for 4 <= n <= 11 and for n > 11.
_LAST_WEIGHT_COEFFS = (0.0, 0.221157, -0.147981, -2.071190, 4.434685, -2.706056)
_NEXT_TO_LAST_WEIGHT_COEFFS = (0.0, 0.042981, -0.293762, -1.752461, 5.682633, -3.582633)
_SMALL_N_GAMMA_COEFFS = (-2.273, 0.459)
_SMALL_N_MEAN_COEFFS = (0.544, -0.39978, 0.025054, -0.0006714)
_SMALL_N_LOG_STD_COEFFS = (1.3822, -0.77857, 0.062767, -0.0020322)
_LARGE_N_MEAN_COEFFS = (-1.5861, -0.31082, -0.083751, 0.0038915)
_LARGE_N_LOG_STD_COEFFS = (-0.4803, -0.082676, 0.0030302)


@frees_scratch
def normality_test(
    source: Features | DataFrame,
    id_column: str | None = None,
    cap: int = SAMPLE_CAP,
    seed: int = SEED,
    significance: float = SIGNIFICANCE_LEVEL,
) -> DataFrame:
    """Run the Shapiro-Wilk test on a reproducible sample of at most ``cap`` values per feature.

    With ``id_column``, the sample is the rows with the smallest MD5 digests of ``<seed>:<id>``,
    so an auditor can reproduce it from the ids alone.
    """
    features = Features.of(source)
    if id_column is None:
        frequencies = Frequencies.of(features)
        group_sizes = frequencies.frame.groupBy(*features.keys).agg(
            expr("sum(frequency) AS n")
        )
        results = null_safe_join(
            group_sizes,
            run_sampled_test(frequencies, cap, seed, significance),
            features.keys,
        )
    else:
        validate_sample_cap(cap)
        hashed_features = replace(
            features, table=with_digest(features.table, id_column, seed)
        )
        sample = digest_sample(
            hashed_features.values(DIGEST_COLUMNS), features.keys, cap
        )
        results = run_digest_sample_test(sample, features.keys, significance)
    results = results.withColumn("verdict", verdict(col("is_normal")))
    return features.named(
        results, "n", "n_tested", "statistic", "p_value", "is_normal", "verdict"
    )


@frees_scratch
def shapiro_wilk(
    features: Features, id_column: str, significance: float = SIGNIFICANCE_LEVEL
) -> DataFrame:
    """Run the Shapiro-Wilk test on all values of every group, regardless of group count or size.

    Rows are deduplicated by ``id_column``. Above 5000 values the statistic is still returned, but
    the test is not calibrated, so ``p_value`` and ``is_normal`` are null.
    """
    results = _run_unsampled_test(features, id_column, significance)
    return features.named(results, "n", "statistic", "p_value", "is_normal")


def label_agreement(
    features: Features, id_column: str, significance: float = SIGNIFICANCE_LEVEL
) -> DataFrame:
    """Count the groups per feature and moment-based label, and how many pass the Shapiro-Wilk test."""
    key = features.feature_key
    results = with_moment_statistics(
        _run_unsampled_test(features, id_column, significance)
    )
    label = classify_normality(col("skewness"), col("kurtosis"))
    outcomes = results.filter("is_normal IS NOT NULL").select(
        key, label.alias("normality_description"), "is_normal"
    )
    all_labels = features.listing().select(
        key, explode(lit(list(NORMALITY_CLASSES))).alias("normality_description")
    )
    counts = (
        outcomes.unionByName(all_labels, allowMissingColumns=True)
        .groupBy(key, "normality_description")
        .agg(
            count("is_normal").alias("n_groups"),
            count_if("is_normal").alias("n_passed"),
        )
    )
    return features.named(
        counts.withColumn("pass_rate", try_divide("n_passed", "n_groups"))
    )


@frees_scratch
def full_data_normality(
    source: Features | DataFrame, significance: float = SIGNIFICANCE_LEVEL
) -> DataFrame:
    """Compute the Jarque-Bera test and the Kolmogorov-Smirnov distance to the fitted normal, without sampling."""
    features = Features.of(source)
    frequencies = Frequencies.of(features)
    normal_fit = frequencies.moments().selectExpr(
        *features.keys,
        "n_distinct",
        "mean",
        "std",
        "n / 6 * (skewness * skewness + kurtosis * kurtosis / 4) AS jarque_bera",
    )
    cumulative_counts = (
        skew_aware_join(
            frequencies.ranked(),
            frequencies.table.reworked(normal_fit),
            features.keys,
            "n_distinct",
        )
        .withColumn("z", expr("try_divide(mean - value, std)"))
        .withColumn("expected", upper_tail_probability("z") * col("n"))
    )
    deviation_sql = (
        "greatest(abs(expected - n_before), abs(expected - n_before - frequency))"
    )
    results = (
        cumulative_counts.groupBy(*features.keys)
        .agg(
            expr("max(n) AS n"),
            expr("max(jarque_bera) AS jarque_bera"),
            expr(f"try_divide(max({deviation_sql}), max(n)) AS ks_distance"),
        )
        .withColumn("p_value", expr("exp(-jarque_bera / 2)"))
        .withColumn("is_normal", col("p_value") > significance)
    )
    return features.named(
        results, "n", "jarque_bera", "p_value", "is_normal", "ks_distance"
    )


def run_sampled_test(
    frequencies: Frequencies, cap: int, seed: int, significance: float
) -> DataFrame:
    """Run Shapiro-Wilk on a sample of a frequency table, returning n_tested, statistic, p_value and is_normal."""
    validate_sample_cap(cap)
    results = _evaluate_normality(
        _sums(sample_frequencies(frequencies, cap, seed).ranked(), frequencies.keys),
        significance,
    )
    return results.selectExpr(
        *frequencies.keys, "n AS n_tested", "statistic", "p_value", "is_normal"
    )


def run_digest_sample_test(
    sample: StagedTable, keys: Sequence[str], significance: float
) -> DataFrame:
    """Run Shapiro-Wilk on a ``digest_sample``, returning n, n_tested, statistic, p_value and is_normal."""
    sample_df = sample.frame.selectExpr(
        *keys, "value", "digest", "bigint(value IS NOT NULL) AS frequency", "n AS n_all"
    )
    frequencies = Frequencies(
        sample.projected(sample_df), tuple(keys), ("value", "digest")
    )
    results = _evaluate_normality(
        _sums(frequencies.ranked(), keys, expr("max(n_all) AS n_all")), significance
    )
    return results.selectExpr(
        *keys, "n_all AS n", "n AS n_tested", "statistic", "p_value", "is_normal"
    )


def validate_sample_cap(cap: int) -> None:
    if cap > MAX_CALIBRATED_SAMPLE_SIZE:
        raise ValueError(
            f"The test is calibrated for at most {MAX_CALIBRATED_SAMPLE_SIZE} values"
        )


def _run_unsampled_test(
    features: Features, id_column: str, significance: float
) -> DataFrame:
    return _evaluate_normality(
        aggregate_in_order(
            features, id_column, lambda ranked: _sums(ranked, features.keys)
        ),
        significance,
    )


def _sums(ranked: DataFrame, keys: Sequence[str], *extra_aggs: Column) -> DataFrame:
    """Aggregate the ranked values into the inputs of the Shapiro-Wilk W statistic.

    One aggregation suffices because all weights except the outer two pairs are normal scores
    scaled by a common factor.
    """
    rank_sql = "explode_outer(if(frequency > 0, sequence(n_before + 1, n_before + frequency), NULL))"
    exploded = ranked.selectExpr("*", f"{rank_sql} AS rank").withColumn(
        "frequency", expr("least(frequency, 1)")
    )
    scored = with_normal_quantile(
        exploded, "score", expr("(rank - 0.375D) / (n + 0.25D)")
    )
    return scored.groupBy(*keys).agg(
        *power_sums(),
        expr("sum(score * score) AS score_squares"),
        expr("sum(score * (value - centre)) AS score_products"),
        expr("max(score) AS last_score"),
        expr("max(if(rank = n - 1, score, NULL)) AS next_score"),
        expr("max(if(rank = 2, value, NULL)) AS second_lowest"),
        expr("max(if(rank = n - 1, value, NULL)) AS second_highest"),
        *extra_aggs,
    )


def _evaluate_normality(sums: DataFrame, significance: float) -> DataFrame:
    """Compute the moment summary, ``statistic``, ``p_value`` and ``is_normal`` per group."""
    results = _with_p_value(_with_statistic(summaries_from_sums(sums)))
    return results.withColumn("is_normal", col("p_value") > significance)


def _with_statistic(summaries: DataFrame) -> DataFrame:
    """Add the Shapiro-Wilk W statistic, using a separate formula for n = 3 that stays exact as W approaches 1."""
    last_weight_sql = f"try_divide(last_score, sqrt(score_squares)) + {polynomial_sql('u', _LAST_WEIGHT_COEFFS)}"
    next_weight_sql = f"try_divide(next_score, sqrt(score_squares)) + {polynomial_sql('u', _NEXT_TO_LAST_WEIGHT_COEFFS)}"
    inner_factor_sql = """sqrt(try_divide(
        1 - 2 * last_weight * last_weight - 2 * next_weight * next_weight,
        score_squares - 2 * last_score * last_score - 2 * next_score * next_score))"""
    weighted_sum_sql = """inner_factor * score_products
        + (last_weight - inner_factor * last_score) * (maximum - minimum)
        + (next_weight - inner_factor * next_score) * (second_highest - second_lowest)"""
    second_difference_sql = "(maximum - second_lowest) - (second_lowest - minimum)"
    statistic_sql = f"""CASE
        WHEN n < 3 OR m2 = 0 THEN NULL
        WHEN n = 3 THEN 1 - pow({second_difference_sql}, 2) / (18 * m2)
        ELSE least(1, pow({weighted_sum_sql}, 2) / (n * m2))
    END"""
    weighted = (
        summaries.withColumns(
            {"u": expr("pow(n, -0.5D)"), "next_score": expr("if(n > 5, next_score, 0)")}
        )
        .selectExpr(
            "*",
            f"{last_weight_sql} AS last_weight",
            f"if(n > 5, {next_weight_sql}, 0) AS next_weight",
        )
        .selectExpr("*", f"{inner_factor_sql} AS inner_factor")
    )
    return with_non_inlined_column(weighted, "statistic", expr(statistic_sql))


def _with_p_value(results: DataFrame) -> DataFrame:
    small_n_z_sql = f"""(-ln({polynomial_sql("n", _SMALL_N_GAMMA_COEFFS)} - shortfall) - {polynomial_sql("n", _SMALL_N_MEAN_COEFFS)})
        * exp(-{polynomial_sql("n", _SMALL_N_LOG_STD_COEFFS)})"""
    large_n_z_sql = f"""(shortfall - {polynomial_sql("log_n", _LARGE_N_MEAN_COEFFS)})
        * exp(-{polynomial_sql("log_n", _LARGE_N_LOG_STD_COEFFS)})"""
    p_value = (
        when(expr(f"statistic IS NULL OR n > {MAX_CALIBRATED_SAMPLE_SIZE}"), None)
        .when(expr("statistic = 1"), 1.0)
        .when(
            expr("n = 3"),
            expr("greatest(0, 6 / pi() * (asin(sqrt(statistic)) - pi() / 3))"),
        )
        .otherwise(upper_tail_probability("z"))
    )
    log_transformed = results.selectExpr(
        "*", "ln(1 - statistic) AS shortfall", "ln(n) AS log_n"
    )
    return with_non_inlined_column(
        log_transformed, "z", expr(f"if(n <= 11, {small_n_z_sql}, {large_n_z_sql})")
    ).withColumn("p_value", p_value)

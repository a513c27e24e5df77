"""The standard normal distribution as SQL expressions, since Spark has no error function."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from shapescan.functions.literals import polynomial_sql

_RationalCoefficients = tuple[tuple[float, ...], tuple[float, ...]]

# Numerator and denominator coefficients, constant term first, of the three rational approximations
# to the normal quantile in Wichura (1988), algorithm AS 241: central region, tails and far tails.
_CENTRAL_COEFFICIENTS: _RationalCoefficients = (
    (
        3.3871328727963666080e0,
        1.3314166789178437745e2,
        1.9715909503065514427e3,
        1.3731693765509461125e4,
        4.5921953931549871457e4,
        6.7265770927008700853e4,
        3.3430575583588128105e4,
        2.5090809287301226727e3,
    ),
    (
        1.0,
        4.2313330701600911252e1,
        6.8718700749205790830e2,
        5.3941960214247511077e3,
        2.1213794301586595867e4,
        3.9307895800092710610e4,
        2.8729085735721942674e4,
        5.2264952788528545610e3,
    ),
)
_TAIL_COEFFICIENTS: _RationalCoefficients = (
    (
        1.42343711074968357734e0,
        4.63033784615654529590e0,
        5.76949722146069140550e0,
        3.64784832476320460504e0,
        1.27045825245236838258e0,
        2.41780725177450611770e-1,
        2.27238449892691845833e-2,
        7.74545014278341407640e-4,
    ),
    (
        1.0,
        2.05319162663775882187e0,
        1.67638483018380384940e0,
        6.89767334985100004550e-1,
        1.48103976427480074590e-1,
        1.51986665636164571966e-2,
        5.47593808499534494600e-4,
        1.05075007164441684324e-9,
    ),
)
_FAR_TAIL_COEFFICIENTS: _RationalCoefficients = (
    (
        6.65790464350110377720e0,
        5.46378491116411436990e0,
        1.78482653991729133580e0,
        2.96560571828504891230e-1,
        2.65321895265761230930e-2,
        1.24266094738807843860e-3,
        2.71155556874348757815e-5,
        2.01033439929228813265e-7,
    ),
    (
        1.0,
        5.99832206555887937690e-1,
        1.36929880922735805310e-1,
        1.48753612908506148525e-2,
        7.86869131145613259100e-4,
        1.84631831751005468180e-5,
        1.42151175831644588870e-7,
        2.04426310338993978564e-15,
    ),
)

# Coefficients for the upper-tail probability divided by exp(-z^2 / 2), from Hart (1968) as given by West (2005).
_UPPER_TAIL_COEFFICIENTS: _RationalCoefficients = (
    (
        220.206867912376,
        221.213596169931,
        112.079291497871,
        33.912866078383,
        6.37396220353165,
        0.700383064443688,
        3.52624965998911e-2,
    ),
    (
        440.413735824752,
        793.826512519948,
        637.333633378831,
        296.564248779674,
        86.7807322029461,
        16.064177579207,
        1.75566716318264,
        8.83883476483184e-2,
    ),
)


def with_normal_quantile(
    df: DataFrame, output_col: str, probability: Column
) -> DataFrame:
    """Add ``output_col`` with the normal quantile (inverse CDF) of ``probability``, which must be in (0, 1)."""
    tail_depth = "if(abs(_p - 0.5D) > 0.425D, sqrt(-ln(least(_p, 1 - _p))), NULL)"
    quantile = f"""CASE
        WHEN _depth IS NULL THEN _offset * {_rational_function_sql("(0.180625D - _offset * _offset)", _CENTRAL_COEFFICIENTS)}
        WHEN _depth <= 5 THEN sign(_offset) * {_rational_function_sql("(_depth - 1.6D)", _TAIL_COEFFICIENTS)}
        ELSE sign(_offset) * {_rational_function_sql("(_depth - 5)", _FAR_TAIL_COEFFICIENTS)}
    END"""
    return (
        df.withColumn("_p", probability)
        .selectExpr("*", "_p - 0.5D AS _offset", f"{tail_depth} AS _depth")
        .withColumn(output_col, expr(quantile))
        .drop("_p", "_offset", "_depth")
    )


def upper_tail_probability(z: str) -> Column:
    """Return the survival function P(Z > z) for column ``z``, with an absolute error below 1e-15."""
    tail_probability = f"exp(-{z} * {z} / 2) * {_rational_function_sql(f'least(abs({z}), 40)', _UPPER_TAIL_COEFFICIENTS)}"
    return expr(f"abs(if({z} < 0, 1, 0) - {tail_probability})")


def _rational_function_sql(variable: str, coefficients: _RationalCoefficients) -> str:
    numerator, denominator = coefficients
    return f"{polynomial_sql(variable, numerator)} / {polynomial_sql(variable, denominator)}"

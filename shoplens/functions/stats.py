"""Correlation tests, least-squares lines and error metrics as Spark aggregates.

All statistics are built from algebraic aggregates (``regr_*``, ``sum``,
``count``), so they run as partial aggregates before any shuffle and scale to
any number of rows or groups. The two-sided p-value of Pearson's r comes from
the incomplete beta function, a continued fraction with a fixed number of terms
that ``aggregate`` evaluates over a ``sequence``.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Terms of the continued fraction; the p-value is settled to ten digits by then, whatever the degrees of freedom.
FRACTION_STEPS = 100


def _beta_fraction(a: Column, b: Column, x: Column) -> Column:
    """The continued fraction of the incomplete beta function (Abramowitz and Stegun 26.5.8), from its last term up."""
    def term(rest: Column, k: Column) -> Column:
        m = F.floor(k / 2)
        odd = -(a + m) * (a + b + m) * x / ((a + 2 * m) * (a + 2 * m + 1))
        even = m * (b - m) * x / ((a + 2 * m - 1) * (a + 2 * m))
        return 1.0 + F.try_divide(F.when(k % 2 == 1, odd).otherwise(even), rest)
    steps = F.sequence(F.lit(FRACTION_STEPS), F.lit(1), F.lit(-1))
    return F.try_divide(F.lit(1.0), F.aggregate(steps, F.lit(1.0), term))


def _gamma_ratio(a: Column) -> Column:
    """Gamma(a + 1/2) / Gamma(a): an asymptotic series at a + 20, brought down by the recurrence."""
    z = a + 20
    series = 1 - 1 / (8 * z) + 1 / (128 * z * z) + 5 / (1024 * z * z * z)
    return F.aggregate(F.sequence(F.lit(0), F.lit(19)), F.sqrt(z) * series, lambda ratio, k: ratio * (a + k) / (a + k + 0.5))


def t_test_p_from_r(r: Column, n: Column) -> Column:
    """Two-sided p of t = r * sqrt((n - 2) / (1 - r^2)) with n - 2 degrees of freedom.

    One method for every n: p is the incomplete beta function of 1 - r^2, or 1
    less that of r^2 where this fraction settles faster. p is 0 when |r| = 1
    and null when r is null or n < 3.
    """
    half = F.lit(0.5)
    a = (n - 2) / 2.0
    explained = F.least(r * r, F.lit(1.0))
    front = F.exp(a * F.log1p(-explained)) * F.abs(r) * _gamma_ratio(a) / math.sqrt(math.pi)
    p = (F.when(explained >= 1.0, F.lit(0.0))
         .when(explained * (a + 2.5) < 1.5, 1.0 - 2.0 * front * _beta_fraction(half, a, explained))
         .otherwise(front / a * _beta_fraction(a, half, 1.0 - explained)))
    return F.when(r.isNotNull() & (n >= 3), F.least(F.greatest(p, F.lit(0.0)), F.lit(1.0)))


def pair_fit_aggs(x: str, y: str) -> list[Column]:
    """Aggregates of the complete (x, y) pairs, to be finished by :func:`pair_fit_columns`."""
    return [
        F.regr_count(F.col(y), F.col(x)).alias("_n"),
        F.regr_sxx(F.col(y), F.col(x)).alias("_sxx"),
        F.regr_syy(F.col(y), F.col(x)).alias("_syy"),
        F.regr_sxy(F.col(y), F.col(x)).alias("_sxy"),
        F.regr_avgx(F.col(y), F.col(x)).alias("_ax"),
        F.regr_avgy(F.col(y), F.col(x)).alias("_ay"),
    ]


def pair_fit_columns(df: DataFrame, min_n: int = 3) -> DataFrame:
    """Turn pair aggregates into n, r, p, slope, intercept and r2.

    All but n are null when n < min_n or either side is constant.
    """
    n, sxx, syy, sxy = F.col("_n"), F.col("_sxx"), F.col("_syy"), F.col("_sxy")
    ok = (n >= min_n) & (sxx > 0) & (syy > 0)
    r = F.when(ok, F.least(F.greatest(sxy / F.sqrt(sxx * syy), F.lit(-1.0)), F.lit(1.0)))
    slope = F.when(ok, sxy / sxx)
    out = df.withColumns({
        "n": n.cast("bigint"),
        "r": r,
        "slope": slope,
        "intercept": F.when(ok, F.col("_ay") - sxy / sxx * F.col("_ax")),
        "r2": F.when(ok, sxy * sxy / (sxx * syy)),
    })
    out = out.withColumn("p", t_test_p_from_r(F.col("r"), F.col("n")))
    return out.drop("_n", "_sxx", "_syy", "_sxy", "_ax", "_ay")


def pearson_test(df: DataFrame, x: str, y: str, by: list[str] | tuple = ()) -> DataFrame:
    """n, r, two-sided p, slope and intercept of y on x per ``by`` group."""
    grouped = df.groupBy(*by) if by else df.groupBy()
    return pair_fit_columns(grouped.agg(*pair_fit_aggs(x, y))).select(
        *by, "n", "r", "p", "slope", "intercept")


def linear_fit(df: DataFrame, x: str, y: str, by: list[str] | tuple = (), min_n: int = 2) -> DataFrame:
    """Least-squares slope and intercept of y on x, with r2 = 1 - SSE / SST.

    Slope and intercept need two distinct x values; r2 is null when SST is 0.
    Also returns the population standard deviation of the residuals.
    """
    grouped = df.groupBy(*by) if by else df.groupBy()
    agg = grouped.agg(*pair_fit_aggs(x, y))
    n, sxx, syy, sxy = F.col("_n"), F.col("_sxx"), F.col("_syy"), F.col("_sxy")
    fit_ok = (n >= min_n) & (sxx > 0)
    sse = F.greatest(syy - sxy * sxy / sxx, F.lit(0.0))
    return agg.select(
        *by,
        n.cast("bigint").alias("n"),
        F.when(fit_ok, sxy / sxx).alias("slope"),
        F.when(fit_ok, F.col("_ay") - sxy / sxx * F.col("_ax")).alias("intercept"),
        F.when(fit_ok & (syy > 0), 1.0 - sse / syy).alias("r2"),
        F.when(fit_ok, F.sqrt(sse / n)).alias("resid_sd"),
    )


def regression_metrics(df: DataFrame, actual: str, predicted: str, by: list[str] | tuple = ()) -> DataFrame:
    """n, RMSE, MAE and R-squared = 1 - SSE / SST over complete pairs.

    SST is taken around the mean actual value; R-squared is null when SST is 0.
    This is not the squared correlation.
    """
    pair = F.col(actual).isNotNull() & F.col(predicted).isNotNull()
    a = F.when(pair, F.col(actual))
    err = F.when(pair, F.col(actual) - F.col(predicted))
    grouped = df.groupBy(*by) if by else df.groupBy()
    agg = grouped.agg(
        F.count(err).alias("n"),
        F.sum(err * err).alias("_sse"),
        F.sum(F.abs(err)).alias("_sae"),
        F.var_pop(a).alias("_var"),
    )
    n = F.col("n")
    sst = F.col("_var") * n
    return agg.select(
        *by, n.cast("bigint").alias("n"),
        F.sqrt(F.try_divide(F.col("_sse"), n)).alias("rmse"),
        F.try_divide(F.col("_sae"), n).alias("mae"),
        F.when(sst > 0, 1.0 - F.try_divide(F.col("_sse"), sst)).alias("r2"),
    )


def linear_fit_over(df: DataFrame, x: str, y: Column, by: list[str] | tuple = ()) -> DataFrame:
    """Add the least-squares line of ``y`` on ``x`` within each ``by`` group to every row.

    Computed with window aggregates, so the fit lands on each row without a
    join; rows where ``y`` is null take no part in the fit but still get the
    line. Meant for small per-group tables (one row per year, month, ...).
    Adds slope, intercept, r2 (1 - SSE / SST) and resid_sd (population
    deviation of the residuals); null without two distinct x values.
    """
    w = Window.partitionBy(*by) if by else Window.partitionBy()
    xc = F.col(x).cast("double")
    n, sxx = F.regr_count(y, xc).over(w), F.regr_sxx(y, xc).over(w)
    syy, sxy = F.regr_syy(y, xc).over(w), F.regr_sxy(y, xc).over(w)
    ax, ay = F.regr_avgx(y, xc).over(w), F.regr_avgy(y, xc).over(w)
    out = df.withColumns({"_n": n, "_sxx": sxx, "_syy": syy, "_sxy": sxy, "_ax": ax, "_ay": ay})
    n, sxx, syy, sxy = F.col("_n"), F.col("_sxx"), F.col("_syy"), F.col("_sxy")
    ok = (n >= 2) & (sxx > 0)
    sse = F.greatest(syy - sxy * sxy / sxx, F.lit(0.0))
    out = out.withColumns({
        "slope": F.when(ok, sxy / sxx),
        "intercept": F.when(ok, F.col("_ay") - sxy / sxx * F.col("_ax")),
        "r2": F.when(ok & (syy > 0), 1.0 - sse / syy),
        "resid_sd": F.when(ok, F.sqrt(sse / n)),
    })
    return out.drop("_n", "_sxx", "_syy", "_sxy", "_ax", "_ay")

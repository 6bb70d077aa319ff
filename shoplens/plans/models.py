"""The seven-member forecast ensemble, trained over all series at once.

Each target measure (revenue, cogs) gets one model per member, fitted on the
year-normalised label of every series key pooled together; the normalised
target makes series of different size comparable. Members:

* ``boosted``: gradient-boosted trees, squared loss, early stopping on the
  holdout year after ``patience`` rounds without improvement.
* ``tweedie``: a generalised linear model minimising Tweedie deviance
  (variance power 1.5, log link) on the standardised dense features. Negative
  labels have no such deviance; they are left out with a warning that counts them.
* ``huber``: a linear model minimising Huber loss with a fixed threshold,
  fitted by iteratively reweighted least squares.
* ``log_boosted`` / ``sqrt_boosted``: boosted trees on log(1 + y) and sqrt(y),
  mapped back with exp(x) - 1 and x^2.
* ``dense_small`` / ``dense_large``: factorisation machines, which learn
  pairwise feature interactions, on the standardised dense features.

Predictions are on the normalised scale; ``ensemble_forecast`` turns their
mean into money with the base-year level and the yearly uplift.
"""

from __future__ import annotations

import math
import threading
import time
import warnings
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression, LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.stats import regression_metrics
from ..operators import boosting, factorization
from .features import YEAR_ORIGIN, dense_features, tree_features

MEASURES = ["revenue", "cogs"]
TREE_MEMBERS = ["boosted", "log_boosted", "sqrt_boosted"]
MEMBERS = ["boosted", "tweedie", "huber", "log_boosted", "sqrt_boosted", "dense_small", "dense_large"]


@dataclass(frozen=True)
class EnsembleSpec:
    """Training settings of the ensemble."""

    n_trees: int = 1000
    learning_rate: float = 0.03
    patience: int = 50
    max_depth: int = 5
    min_instances_per_node: int = 20
    huber_delta: float = 0.9
    huber_iterations: int = 15
    glm_reg: float = 1e-4
    fm_sizes: tuple = (("dense_small", 8), ("dense_large", 16))
    fm_iterations: int = 200
    fm_step: float = 0.01
    holdout_year: int = 2022
    seed: int = 42
    # Fits submitted side by side; None submits all of them at once. Each fit
    # is a chain of small jobs bound by job latency, not by cores, so running
    # every fit together keeps the executors busiest.
    parallelism: int | None = None


@dataclass
class Ensemble:
    """The members fitted so far per measure, the feature scaling and the data they learn from."""

    key: str
    spec: EnsembleSpec
    features: DataFrame
    train: DataFrame
    scaling: dict
    models: dict = field(default_factory=dict)
    fit_seconds: dict = field(default_factory=dict)
    _lock: threading.Lock = field(default_factory=threading.Lock, repr=False)

    def fit(self, members: list[str]) -> None:
        """Fit those of ``members`` that have no model yet, for both measures."""
        with self._lock:
            missing = [(m, member) for m in MEASURES for member in members if (m, member) not in self.models]
            if missing:
                _fit_members(self, missing)

    def model(self, measure: str, member: str):
        self.fit([member])
        return self.models[(measure, member)]


def _label(measure: str) -> str:
    return f"{measure}_label"


def tree_values(df: DataFrame, measure: str, out: str = "tree_x") -> DataFrame:
    """The 12 tree features as an array (a missing Tet offset becomes NaN)."""
    return df.withColumn(out, F.array(*[F.coalesce(F.col(c).cast("double"), F.lit(math.nan))
                                        for c in tree_features(measure)]))


def dense_vector(df: DataFrame, measure: str, scaling: dict, out: str = "dense_x") -> DataFrame:
    """Standardise the 18 dense features with training means and scales and assemble them."""
    cols = dense_features(measure)
    std = {f"_z_{c}": F.coalesce((F.col(c).cast("double") - scaling[(measure, c)][0])
                                 / scaling[(measure, c)][1], F.lit(0.0)) for c in cols}
    prepared = df.withColumns(std)
    return VectorAssembler(inputCols=list(std), outputCol=out).transform(prepared).drop(*std)


def scaling_table(standardized: DataFrame) -> dict:
    """(measure, feature) -> (mean, scale), 36 numbers collected to the driver."""
    out = {}
    for r in standardized.collect():
        out[(r["measure"], r["feature"])] = (r["mean"] if r["mean"] is not None else 0.0, r["scale"])
    return out


def _boosting(spec: EnsembleSpec, patience: int | None = None) -> boosting.Settings:
    return boosting.Settings(spec.n_trees, spec.learning_rate, spec.max_depth, spec.min_instances_per_node, patience)


def _fit_huber(df: DataFrame, label: str, spec: EnsembleSpec):
    """Huber regression (squared within ``huber_delta``, linear beyond) by reweighted least squares."""
    data = df.select("dense_x", label).cache()
    weighted = data.withColumn("w", F.lit(1.0))
    model = None
    for _ in range(spec.huber_iterations):
        model = LinearRegression(featuresCol="dense_x", labelCol=label, weightCol="w", solver="normal",
                                 regParam=0.0, standardization=False).fit(weighted)
        resid = F.abs(F.col(label) - F.col("prediction"))
        weighted = (model.transform(data)
                    .withColumn("w", F.when(resid <= spec.huber_delta, F.lit(1.0))
                                .otherwise(spec.huber_delta / resid))
                    .drop("prediction"))
    data.unpersist()
    return model


def prepare_ensemble(features: DataFrame, training_frame: DataFrame, standardized: DataFrame, key: str,
                     spec: EnsembleSpec = EnsembleSpec()) -> Ensemble:
    """An ensemble over the training rows of all series, its members fitted when first asked for.

    ``features`` should already be materialised (checkpointed) by the caller.
    """
    rows = features.where(F.col("is_history")).join(
        training_frame.select(key, "date", "revenue_label", "cogs_label", "is_validation"), [key, "date"])
    return Ensemble(key=key, spec=spec, features=features, train=rows, scaling=scaling_table(standardized))


def _fit_members(ens: Ensemble, tasks: list[tuple[str, str]]) -> None:
    """Fit the given (measure, member) pairs side by side.

    Each fit is a chain of small Spark jobs, so a thread pool that submits them
    together keeps the cluster busy.
    """
    key, spec = ens.key, ens.spec
    prepared = {}
    for m in dict.fromkeys(measure for measure, _ in tasks):
        d = dense_vector(tree_values(ens.train, m), m, ens.scaling).where(F.col(_label(m)).isNotNull())
        d = d.select(key, "date", "is_validation", _label(m), "tree_x", "dense_x",
                     F.log1p(F.col(_label(m))).alias("log_label"),
                     F.sqrt(F.greatest(F.col(_label(m)), F.lit(0.0))).alias("sqrt_label")).cache()
        prepared[m] = d

    # These fits hold their tasks until they end; the others are chains of small jobs.
    long_fits = sum(member not in ("tweedie", "huber") for _, member in tasks)

    def run(task):
        m, member = task
        started = time.perf_counter()
        d = prepared[m]
        train = d.where(~F.col("is_validation"))
        label = _label(m)
        if member == "boosted":
            model = boosting.fit(d, label, "is_validation", [key, "date"], _boosting(spec, spec.patience),
                                 side_by_side=long_fits)
        elif member == "log_boosted":
            model = boosting.fit(train, "log_label", "is_validation", [key, "date"], _boosting(spec), side_by_side=long_fits)
        elif member == "sqrt_boosted":
            model = boosting.fit(train, "sqrt_label", "is_validation", [key, "date"], _boosting(spec), side_by_side=long_fits)
        elif member == "tweedie":
            negative = train.where(F.col(label) < 0).count()
            if negative:
                warnings.warn(f"{negative} days with negative {m} are left out of the Tweedie member", stacklevel=2)
            model = GeneralizedLinearRegression(
                featuresCol="dense_x", labelCol=label, family="tweedie", variancePower=1.5, linkPower=0.0,
                regParam=spec.glm_reg, maxIter=50).fit(train.where(F.col(label) >= 0))
        elif member == "huber":
            model = _fit_huber(train, label, spec)
        else:
            size = dict(spec.fm_sizes)[member]
            model = factorization.fit(train, label, [key, "date"], factorization.Settings(
                size, spec.fm_iterations, spec.fm_step, seed=spec.seed), side_by_side=long_fits)
        ens.models[(m, member)] = model
        ens.fit_seconds[(m, member)] = round(time.perf_counter() - started, 2)

    with ThreadPoolExecutor(max_workers=spec.parallelism or len(tasks)) as pool:
        list(pool.map(run, tasks))
    for d in prepared.values():
        d.unpersist()


def scoring_rows(ens: Ensemble) -> DataFrame:
    """Holdout-year history rows and horizon rows, the dates the ensemble predicts."""
    f = ens.features
    holdout = F.col("is_history") & ((F.col("yr") + YEAR_ORIGIN) == ens.spec.holdout_year)
    return f.where(holdout | ~F.col("is_history"))


def raw_output(ens: Ensemble, df: DataFrame, measure: str, member: str) -> DataFrame:
    """The member's own model output (before mapping back) as column ``raw``."""
    model = ens.model(measure, member)
    if member in TREE_MEMBERS:
        scored = model.transform(tree_values(df, measure))
    else:
        scored = model.transform(dense_vector(df, measure, ens.scaling))
    return scored.withColumnRenamed("prediction", "raw")


def map_back(member: str, raw: F.Column) -> F.Column:
    """A member's output on the normalised scale. Members without a lower bound of their own end at 0: no day sells less than nothing."""
    if member == "log_boosted":
        return F.expm1(raw)
    if member == "sqrt_boosted":
        return raw * raw
    return F.greatest(raw, F.lit(0.0))


def member_predictions(ens: Ensemble, rows: DataFrame | None = None,
                       members: list[str] = MEMBERS) -> DataFrame:
    """(key, date, measure, member, prediction) on the normalised scale."""
    rows = scoring_rows(ens) if rows is None else rows
    ens.fit(members)
    key = ens.key
    parts = []
    for m in MEASURES:
        for member in members:
            out = raw_output(ens, rows, m, member)
            parts.append(out.select(key, "date", F.lit(m).alias("measure"), F.lit(member).alias("member"),
                                    map_back(member, F.col("raw")).alias("prediction")))
    result = parts[0]
    for p in parts[1:]:
        result = result.unionByName(p)
    return result


def base_levels(series: DataFrame, key: str, base_year: int = 2022) -> DataFrame:
    """Mean daily value of each measure per key in the base year."""
    base = series.where(F.year("date") == base_year)
    return base.groupBy(key).agg(F.avg("revenue").alias("rev_level"), F.avg("cogs").alias("cogs_level"))


def ensemble_forecast(predictions: DataFrame, series: DataFrame, key: str, uplift: float = 1.12,
                      base_year: int = 2022) -> DataFrame:
    """Mean of the members, times the base-year daily level, times uplift ^ (year - base year)."""
    mean = predictions.groupBy(key, "date").agg(
        F.avg(F.when(F.col("measure") == "revenue", F.col("prediction"))).alias("rev_norm"),
        F.avg(F.when(F.col("measure") == "cogs", F.col("prediction"))).alias("cogs_norm"))
    out = mean.join(base_levels(series, key, base_year), key, "left")
    growth = F.pow(F.lit(uplift), F.year("date") - base_year)
    return out.select(key, "date", (F.col("rev_norm") * F.col("rev_level") * growth).alias("revenue"),
                      (F.col("cogs_norm") * F.col("cogs_level") * growth).alias("cogs"))


def calibrate(forecast: DataFrame, anchor: DataFrame, horizon: DataFrame, key: str) -> DataFrame:
    """Rescale each key's horizon forecast so its mean equals the anchor mean, per measure."""
    f = forecast.join(horizon.select(key, "date"), [key, "date"], "left_semi")
    means = f.groupBy(key).agg(F.avg("revenue").alias("_fr"), F.avg("cogs").alias("_fc"))
    anchors = anchor.groupBy(key).agg(F.avg("revenue_anchor").alias("_ar"), F.avg("cogs_anchor").alias("_ac"))
    out = f.join(means, key, "left").join(anchors, key, "left")
    return out.select(key, "date",
                      (F.col("revenue") * F.try_divide(F.col("_ar"), F.col("_fr"))).alias("revenue"),
                      (F.col("cogs") * F.try_divide(F.col("_ac"), F.col("_fc"))).alias("cogs"))


def holdout_metrics(forecast: DataFrame, series: DataFrame, key: str, holdout_year: int = 2022) -> DataFrame:
    """RMSE, MAE and R-squared of the uncalibrated forecast on the holdout year, per measure.

    The forecast covers holdout and horizon days only, and actual values exist
    only for history days, so the join on (key, date) keeps the holdout year.
    """
    f = forecast
    pairs = f.join(series.select(key, "date", F.col("revenue").alias("a_rev"), F.col("cogs").alias("a_cogs")),
                   [key, "date"], "inner")
    long = pairs.select(F.inline(F.array(
        F.struct(F.lit("revenue").alias("measure"), F.col("a_rev").alias("actual"),
                 F.col("revenue").alias("predicted")),
        F.struct(F.lit("cogs").alias("measure"), F.col("a_cogs").alias("actual"),
                 F.col("cogs").alias("predicted")))))
    return regression_metrics(long, "actual", "predicted", ["measure"])

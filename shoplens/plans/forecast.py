"""The whole daily forecast job for a set of series, and its reusable parts.

``prepare_forecast`` builds everything the members need once: the horizon,
the feature table (materialised with ``checkpoint`` into the session's shared
checkpoint folder, which cuts the long lineage of the seasonal factors before
the fits), the training frame, the standardisation and the ensemble, whose
members are fitted when first asked for. The anchor forecast and calibration
follow the ensemble. Ensembles are kept per Spark application and cache token,
so queries that explain or score the same members do not retrain them.
"""

from __future__ import annotations

import threading
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import checkpoint_root
from ..sources.tables import write_forecast_csv, write_table
from . import features as feat
from . import models
from . import seasonality as seas


@dataclass
class ForecastContext:
    key: str
    series: DataFrame
    horizon: DataFrame
    features: DataFrame
    training_frame: DataFrame
    standardized: DataFrame
    ensemble: models.Ensemble
    _predictions: DataFrame | None = None

    def predictions(self) -> DataFrame:
        """Every member's predictions on holdout and horizon days, checkpointed once."""
        if self._predictions is None:
            self._predictions = models.member_predictions(self.ensemble).checkpoint()
        return self._predictions


#: First and last day that the forecast job predicts.
HORIZON = ("2023-01-01", "2024-07-01")
#: Growth is a yearly mean over the years since this one.
GROWTH_SINCE = 2012

_CACHE: dict = {}
_LOCK = threading.Lock()


def prepare_forecast(spark: SparkSession, series: DataFrame, holidays: DataFrame, promotions: DataFrame,
                     key: str, spec: models.EnsembleSpec = models.EnsembleSpec(),
                     cache_token: str | None = None, days: tuple[str, str] = HORIZON) -> ForecastContext:
    """Features, standardisation and the ensemble for every series key; ``days`` are the first and last to predict.

    With a ``cache_token`` that names the state of the inputs (see
    ``sources.tables.files_state``), a context built earlier in the same
    application for the same token, key and settings is reused. Only the newest
    context of each key is kept.
    """
    cache_key = None
    if cache_token is not None:
        cache_key = (spark.sparkContext.applicationId, cache_token, key, spec, days)
        with _LOCK:
            if cache_key in _CACHE:
                return _CACHE[cache_key]
    checkpoint_root(spark)
    series = series.select(key, "date", "revenue", "cogs").checkpoint()
    horizon = seas.forecast_horizon(series, key, *days)
    factors = seas.feature_seasonal_factors(series, holidays, key)
    features = feat.forecast_features(spark, series, horizon, holidays, promotions, factors, key).checkpoint()
    training = feat.forecast_training_frame(series, key, spec.holdout_year)
    standardized = feat.standardized_features(features, spec.holdout_year)
    ens = models.prepare_ensemble(features, training, standardized, key, spec)
    ctx = ForecastContext(key, series, horizon, features, training, standardized, ens)
    if cache_key is not None:
        with _LOCK:
            for old in [k for k in _CACHE if k[2] == key]:
                del _CACHE[old]
            _CACHE[cache_key] = ctx
    return ctx


def member_forecasts(ctx: ForecastContext, members: list[str]) -> DataFrame:
    """The named members' predictions; only these members are fitted."""
    return models.member_predictions(ctx.ensemble, members=members)


def ensemble(ctx: ForecastContext, uplift: float = 1.12) -> DataFrame:
    preds = ctx.predictions()
    return models.ensemble_forecast(preds, ctx.series, ctx.key, uplift, ctx.ensemble.spec.holdout_year)


def anchor(ctx: ForecastContext, holidays: DataFrame, uplift: float = 1.12) -> DataFrame:
    """The model-free forecast from the level of the ensemble's holdout year."""
    base_year = ctx.ensemble.spec.holdout_year
    growth = seas.annual_growth(ctx.series, ctx.key, base_year, base_year - GROWTH_SINCE)
    factors = seas.anchor_seasonal_factors(ctx.series, holidays, ctx.key)
    return seas.anchor_forecast(ctx.horizon, growth, factors, holidays, ctx.key, uplift, base_year)


def calibrated(ctx: ForecastContext, holidays: DataFrame, uplift: float = 1.12) -> DataFrame:
    return models.calibrate(ensemble(ctx, uplift), anchor(ctx, holidays, uplift), ctx.horizon, ctx.key)


def holdout(ctx: ForecastContext, uplift: float = 1.12) -> DataFrame:
    return models.holdout_metrics(ensemble(ctx, uplift), ctx.series, ctx.key, ctx.ensemble.spec.holdout_year)


def run_daily_forecast(spark: SparkSession, series: DataFrame, holidays: DataFrame, promotions: DataFrame,
                       key: str, out: str, spec: models.EnsembleSpec = models.EnsembleSpec(),
                       cache_token: str | None = None) -> DataFrame:
    """The whole job: fit, forecast, calibrate, report holdout metrics and write CSV.

    Writes ``<out>/forecast`` (CSV with header ``<key>,Date,Revenue,COGS``,
    ISO dates, sorted by key and date) and ``<out>/holdout_metrics``
    (Parquet). The holdout metrics are reported only; they do not change
    the forecast. Returns the calibrated forecast read back from the CSV.
    """
    ctx = prepare_forecast(spark, series, holidays, promotions, key, spec, cache_token)
    result = calibrated(ctx, holidays)
    write_table(holdout(ctx), f"{out}/holdout_metrics")
    write_forecast_csv(result, f"{out}/forecast", key)
    key_type = series.schema[key].dataType.simpleString()
    schema = f"{key} {key_type}, Date date, Revenue double, COGS double"
    back = spark.read.schema(schema).option("header", True).csv(f"{out}/forecast")
    return back.select(key, F.col("Date").alias("date"), F.col("Revenue").alias("revenue"),
                       F.col("COGS").alias("cogs"))

"""The analyses bound to a folder of raw tables.

Every function here takes ``(spark, root)``, where ``root`` holds one Parquet
file or folder per raw table (``<root>/shop_orders.parquet`` and so on), reads
the tables with their fixed schemas, runs one analysis over the whole tables
and returns the result as a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .plans import (audit, campaigns, customers, explain, features, forecast, inventory, models, orders, pricing,
                    profit, questions, reports, seasonality, stores, traffic, tuning)
from .session import work_path
from .sources import cleaning, ingest
from .sources.tables import Tables, files_state, write_table
from .streaming import upsert


def _t(spark: SparkSession, root: str) -> Tables:
    return Tables(spark, root)


def _current_orders(t: Tables, *columns: str) -> DataFrame:
    return cleaning.current_orders(t.shop_orders, list(columns) if columns else None)


def _typed_lines(t: Tables) -> DataFrame:
    return cleaning.typed_order_lines(t.order_lines)


def _delivered_lines(t: Tables) -> DataFrame:
    return profit.delivered_lines(_typed_lines(t), _current_orders(t, "order_date", "order_status"), t.products)


def _delivered_order_values(t: Tables) -> DataFrame:
    return customers.delivered_order_values(_current_orders(t, "customer_id", "order_date", "order_status"), _typed_lines(t))


def _traffic(t: Tables) -> DataFrame:
    return cleaning.distinct_traffic(t.web_traffic)


def _snapshots(t: Tables, where: Column | None = None) -> DataFrame:
    return cleaning.distinct_snapshots(t.inventory, where)


def _store_series(t: Tables) -> DataFrame:
    return cleaning.store_daily_current(t.store_daily)


# --- clean inputs and ingestion --------------------------------------------

def current_orders(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    """Merge the order feed into the current-orders table (an upsert by order id)."""
    t = _t(spark, root)
    return ingest.merge_current_orders(spark, t.shop_orders, table or work_path(spark, "current_orders"))


def typed_order_lines(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write typed order lines and the quarantine of bad rows; return the typed lines."""
    return ingest.type_order_lines(_t(spark, root).order_lines, out or work_path(spark, "typed_order_lines"))


def quarantined_order_lines(spark: SparkSession, root: str) -> DataFrame:
    """Raw order lines with at least one unparseable number, kept with their raw text."""
    return cleaning.quarantined_order_lines(_t(spark, root).order_lines)


def store_daily_current(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    """Merge store reports into the valid ledger (an upsert by store and day)."""
    t = _t(spark, root)
    return ingest.merge_store_ledger(spark, t.store_daily, table or work_path(spark, "store_daily_current"))


def orders_feed_stream(spark: SparkSession, root: str, table: str | None = None,
                       checkpoint: str | None = None) -> DataFrame:
    """Consume the order feed as a stream into the current-orders table."""
    base = work_path(spark, "orders_feed_stream")
    source, folder = upsert.table_source(root, "shop_orders")
    return upsert.orders_feed_stream(spark, source, table or f"{base}/table", checkpoint or f"{base}/checkpoint",
                                     base_path=folder)


def store_daily_stream(spark: SparkSession, root: str, table: str | None = None,
                       checkpoint: str | None = None) -> DataFrame:
    """Consume store reports as a stream into the valid ledger."""
    base = work_path(spark, "store_daily_stream")
    source, folder = upsert.table_source(root, "store_daily")
    return upsert.store_daily_stream(spark, source, table or f"{base}/table", checkpoint or f"{base}/checkpoint",
                                     base_path=folder)


def table_profile(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return ingest.table_profile(spark, {name: getattr(t, name) for name, _ in ingest.PROFILE_TABLES})


def data_quality_audit(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Count broken links and impossible values in the raw tables; writes the rows concerned to ``out``."""
    t = _t(spark, root)
    current = _current_orders(t, "customer_id", "order_date", "zip").checkpoint()
    return audit.data_quality_audit(
        audit.RawTables(current, t.order_lines, t.order_returns, t.order_payments, t.customers, t.products, t.zip_regions,
                        _snapshots(t)), out or work_path(spark, "data_quality_audit"))


# --- profit and pricing -----------------------------------------------------

def delivered_lines(spark: SparkSession, root: str) -> DataFrame:
    return _delivered_lines(_t(spark, root))


def pnl_waterfall(spark: SparkSession, root: str) -> DataFrame:
    return profit.pnl_waterfall(_delivered_lines(_t(spark, root)))


def below_cost_share(spark: SparkSession, root: str) -> DataFrame:
    return profit.below_cost_share(_delivered_lines(_t(spark, root)))


def below_cost_by_category(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return profit.below_cost_by_category(_delivered_lines(t), t.products)


def category_pnl(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return profit.category_pnl(_delivered_lines(t), t.products)


def discount_on_below_cost_lines(spark: SparkSession, root: str) -> DataFrame:
    return profit.discount_on_below_cost_lines(_delivered_lines(_t(spark, root)))


def promo_block_candidates(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return profit.promo_block_candidates(_delivered_lines(t), t.promotions)


def campaign_payback(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return campaigns.campaign_payback(t.promotions, _delivered_lines(t), _delivered_order_values(t))


def promo_rule_audit(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Count discounts given against a campaign's own terms; writes the lines concerned to ``out``."""
    t = _t(spark, root)
    broken = campaigns.broken_promo_rules(_typed_lines(t), _current_orders(t, "order_date", "order_status"), t.products, t.promotions)
    return campaigns.promo_rule_audit(broken, out or work_path(spark, "promo_rule_audit"))


def price_response(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return pricing.price_response(_delivered_lines(t), t.products)


# --- whole orders -----------------------------------------------------------

def payment_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return orders.payment_reconciliation(_current_orders(t, "order_status"), _typed_lines(t), t.order_payments, t.order_returns)


def revenue_completeness(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return orders.revenue_completeness(t.shop_orders, _typed_lines(t))


def products_bought_together(spark: SparkSession, root: str) -> DataFrame:
    return orders.products_bought_together(_delivered_lines(_t(spark, root)))


# --- business questions -----------------------------------------------------

def median_order_gap(spark: SparkSession, root: str) -> DataFrame:
    return questions.median_order_gap(_current_orders(_t(spark, root), "customer_id", "order_date"))


def median_order_gap_approx(spark: SparkSession, root: str) -> DataFrame:
    return questions.median_order_gap_approx(_current_orders(_t(spark, root), "customer_id", "order_date"))


def margin_by_segment(spark: SparkSession, root: str) -> DataFrame:
    return questions.margin_by_segment(_t(spark, root).products)


def return_reasons_by_category(spark: SparkSession, root: str, category: str = "Streetwear") -> DataFrame:
    t = _t(spark, root)
    return questions.return_reasons_by_category(t.order_returns, t.products, category)


def bounce_by_source(spark: SparkSession, root: str) -> DataFrame:
    return questions.bounce_by_source(_traffic(_t(spark, root)))


def promo_line_share(spark: SparkSession, root: str) -> DataFrame:
    return questions.promo_line_share(_t(spark, root).order_lines)


def orders_per_customer_by_age(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return questions.orders_per_customer(t.customers, _current_orders(t, "customer_id"), "age_group")


def revenue_by_region(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return questions.revenue_by_region(_typed_lines(t), _current_orders(t, "zip"), t.zip_regions)


def payment_methods_cancelled(spark: SparkSession, root: str, status: str = "cancelled") -> DataFrame:
    return questions.payment_methods(_current_orders(_t(spark, root), "order_status", "payment_method"), status)


def return_rate_by_size(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return questions.return_rate_by_size(spark, t.order_lines, t.order_returns, t.products)


def payment_by_installments(spark: SparkSession, root: str) -> DataFrame:
    return questions.payment_by_installments(_t(spark, root).order_payments)


def business_questions(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Answer all ten questions and write the answers table to ``out``.

    Current orders are computed once and reused by the questions that need
    them. Without ``out`` the table goes to a new folder under the session's
    checkpoint root. Returns the written table.
    """
    t = _t(spark, root)
    orders = _current_orders(t).persist()
    results = {
        "median_order_gap": questions.median_order_gap(orders),
        "margin_by_segment": questions.margin_by_segment(t.products),
        "return_reasons_by_category": questions.return_reasons_by_category(t.order_returns, t.products),
        "bounce_by_source": questions.bounce_by_source(_traffic(t)),
        "promo_line_share": questions.promo_line_share(t.order_lines),
        "orders_per_customer_by_age": questions.orders_per_customer(t.customers, orders),
        "revenue_by_region": questions.revenue_by_region(_typed_lines(t), orders, t.zip_regions),
        "payment_methods_cancelled": questions.payment_methods(orders),
        "return_rate_by_size": questions.return_rate_by_size(spark, t.order_lines, t.order_returns, t.products),
        "payment_by_installments": questions.payment_by_installments(t.order_payments),
    }
    answers = questions.business_answers(spark, results)
    path = out or work_path(spark, "business_questions")
    write_table(answers.coalesce(1), path)
    orders.unpersist()
    return spark.read.parquet(path).orderBy("question_no")


# --- stock diagnostics ------------------------------------------------------

def phantom_inventory_rate(spark: SparkSession, root: str) -> DataFrame:
    return inventory.phantom_inventory_rate(_snapshots(_t(spark, root)))


def phantom_inventory_profile(spark: SparkSession, root: str) -> DataFrame:
    return inventory.phantom_inventory_profile(_snapshots(_t(spark, root), inventory.is_phantom()))


def promo_usage_by_stock_state(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return inventory.promo_usage_by_stock_state(spark, _delivered_lines(t), _snapshots(t))


def segment_risk_matrix(spark: SparkSession, root: str, since: int = 2019) -> DataFrame:
    t = _t(spark, root)
    return inventory.segment_risk_matrix(_snapshots(t), t.products, since)


def supply_trend(spark: SparkSession, root: str) -> DataFrame:
    return inventory.supply_trend(_snapshots(_t(spark, root)))


def seasonal_stockout_map(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return inventory.seasonal_stockout_map(_snapshots(t), _store_series(t))


def liquidation_base(spark: SparkSession, root: str, year: int = 2022) -> DataFrame:
    t = _t(spark, root)
    return inventory.liquidation_base(_snapshots(t, F.col("year") == year), t.products, year)


def markdown_scenarios(spark: SparkSession, root: str) -> DataFrame:
    return inventory.markdown_scenarios(liquidation_base(spark, root))


def depletion_curve(spark: SparkSession, root: str) -> DataFrame:
    return inventory.depletion_curve(liquidation_base(spark, root))


def overstock_capital_share(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return inventory.overstock_capital_share(_snapshots(t), t.products)


def stock_audit_flags(spark: SparkSession, root: str) -> DataFrame:
    return inventory.stock_audit_flags(_snapshots(_t(spark, root), inventory.needs_audit()))


def stockout_lost_sales(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return inventory.stockout_lost_sales(_snapshots(t), t.products)


def replenishment_plan(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return inventory.replenishment_plan(_snapshots(t), t.products)


# --- customer value ---------------------------------------------------------

def customer_lifetime(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return customers.customer_lifetime(_current_orders(t, "customer_id", "order_date", "order_status"), _typed_lines(t))


def customer_cohorts(spark: SparkSession, root: str) -> DataFrame:
    return customers.customer_cohorts(_delivered_order_values(_t(spark, root)))


def ltv_by_acquisition(spark: SparkSession, root: str) -> DataFrame:
    return customers.ltv_by_acquisition(spark, customer_lifetime(spark, root))


# --- traffic and conversion -------------------------------------------------

def monthly_conversion(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return traffic.monthly_conversion(_traffic(t), _current_orders(t, "order_date", "order_status"), _store_series(t))


def traffic_extremes(spark: SparkSession, root: str) -> DataFrame:
    return traffic.traffic_extremes(monthly_conversion(spark, root))


def intent_mix(spark: SparkSession, root: str) -> DataFrame:
    return traffic.intent_mix(_traffic(_t(spark, root)))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    return traffic.source_mix(_traffic(_t(spark, root)))


def share_conversion_fit(spark: SparkSession, root: str, source: str = "organic_search") -> DataFrame:
    return traffic.share_conversion_fit(source_mix(spark, root), monthly_conversion(spark, root), source)


def channel_screen(spark: SparkSession, root: str) -> DataFrame:
    return traffic.channel_screen(source_mix(spark, root), monthly_conversion(spark, root))


def intent_conversion_fit(spark: SparkSession, root: str) -> DataFrame:
    return traffic.intent_conversion_fit(intent_mix(spark, root), monthly_conversion(spark, root))


def return_rate_by_purchase_month(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return traffic.return_rate_by_purchase_month(t.order_returns, _current_orders(t, "order_date", "order_status"))


def traffic_return_fit(spark: SparkSession, root: str) -> DataFrame:
    return traffic.traffic_return_fit(monthly_conversion(spark, root),
                                      return_rate_by_purchase_month(spark, root))


def share_year_over_year(spark: SparkSession, root: str) -> DataFrame:
    return traffic.share_year_over_year(_traffic(_t(spark, root)))


def peak_share_gap(spark: SparkSession, root: str) -> DataFrame:
    return traffic.peak_share_gap(share_year_over_year(spark, root))


def annual_share_trend(spark: SparkSession, root: str) -> DataFrame:
    return traffic.annual_share_trend(spark, _traffic(_t(spark, root)))


def share_uplift_scenarios(spark: SparkSession, root: str) -> DataFrame:
    return traffic.share_uplift_scenarios(spark, source_mix(spark, root), monthly_conversion(spark, root))


def conversion_by_year_month(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return traffic.conversion_by_year_month(_traffic(t), _current_orders(t, "order_date", "order_status"))


# --- daily series, seasonality and features ----------------------------------

STORE = "store_id"


def daily_sales_series(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return profit.daily_sales_series(_delivered_lines(t), t.products)


def forecast_horizon(spark: SparkSession, root: str) -> DataFrame:
    return seasonality.forecast_horizon(_store_series(_t(spark, root)), STORE)


def tet_offset_days(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return seasonality.tet_offset_days(spark, t.store_daily, t.holiday_calendar)


def annual_growth(spark: SparkSession, root: str) -> DataFrame:
    return seasonality.annual_growth(_store_series(_t(spark, root)), STORE)


def anchor_seasonal_factors(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return seasonality.anchor_seasonal_factors(_store_series(t), t.holiday_calendar, STORE)


def anchor_forecast(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    series = _store_series(t)
    return seasonality.anchor_forecast(
        seasonality.forecast_horizon(series, STORE), seasonality.annual_growth(series, STORE),
        seasonality.anchor_seasonal_factors(series, t.holiday_calendar, STORE), t.holiday_calendar, STORE)


def anchor_tuning(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return tuning.anchor_tuning(_store_series(t), t.holiday_calendar, STORE)


def feature_seasonal_factors(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return seasonality.feature_seasonal_factors(_store_series(t), t.holiday_calendar, STORE)


def _days_to_horizon_end(spark: SparkSession, t: Tables) -> DataFrame:
    return seasonality.calendar_days(spark, t.store_daily, "2024-07-01")


def calendar_features(spark: SparkSession, root: str) -> DataFrame:
    return features.calendar_features(_days_to_horizon_end(spark, _t(spark, root)))


def promo_day_flags(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return features.promo_day_flags(_days_to_horizon_end(spark, t), t.promotions)


def promo_active_days(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return features.promo_active_days(_days_to_horizon_end(spark, t), t.promotions)


def normalized_lags(spark: SparkSession, root: str) -> DataFrame:
    series = _store_series(_t(spark, root))
    return features.normalized_lags(series, seasonality.forecast_horizon(series, STORE), STORE)


def _forecast_features(spark: SparkSession, t: Tables, series: DataFrame, key: str) -> DataFrame:
    factors = seasonality.feature_seasonal_factors(series, t.holiday_calendar, key)
    return features.forecast_features(spark, series, seasonality.forecast_horizon(series, key),
                                      t.holiday_calendar, t.promotions, factors, key)


def forecast_features(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return _forecast_features(spark, t, _store_series(t), STORE)


def forecast_training_frame(spark: SparkSession, root: str) -> DataFrame:
    return features.forecast_training_frame(_store_series(_t(spark, root)), STORE)


def standardized_features(spark: SparkSession, root: str) -> DataFrame:
    return features.standardized_features(forecast_features(spark, root))


# --- forecast models and explanations -----------------------------------------

# The tables a forecast is made from; a fitted ensemble is reused while their files stay the same.
STORE_INPUTS = ("store_daily", "holiday_calendar", "promotions")
CATEGORY_INPUTS = ("order_lines", "shop_orders", "products", "holiday_calendar", "promotions")


def _store_context(spark: SparkSession, root: str, spec: models.EnsembleSpec = models.EnsembleSpec()):
    t = _t(spark, root)
    return t, forecast.prepare_forecast(spark, _store_series(t), t.holiday_calendar, t.promotions, STORE,
                                        spec, cache_token=files_state(spark, root, *STORE_INPUTS))


def _single_member(spark: SparkSession, root: str, member: str) -> DataFrame:
    _, ctx = _store_context(spark, root)
    return forecast.member_forecasts(ctx, [member]).select(STORE, "date", "measure", "prediction")


def boosted_tree_forecaster(spark: SparkSession, root: str) -> DataFrame:
    return _single_member(spark, root, "boosted")


def tweedie_forecaster(spark: SparkSession, root: str) -> DataFrame:
    return _single_member(spark, root, "tweedie")


def huber_forecaster(spark: SparkSession, root: str) -> DataFrame:
    return _single_member(spark, root, "huber")


def log_boosted_forecaster(spark: SparkSession, root: str) -> DataFrame:
    return _single_member(spark, root, "log_boosted")


def sqrt_boosted_forecaster(spark: SparkSession, root: str) -> DataFrame:
    return _single_member(spark, root, "sqrt_boosted")


def interaction_forecasters(spark: SparkSession, root: str) -> DataFrame:
    _, ctx = _store_context(spark, root)
    return forecast.member_forecasts(ctx, ["dense_small", "dense_large"]).select(
        STORE, "date", "measure", "member", "prediction")


def ensemble_forecast(spark: SparkSession, root: str) -> DataFrame:
    _, ctx = _store_context(spark, root)
    return forecast.ensemble(ctx)


def calibrated_forecast(spark: SparkSession, root: str) -> DataFrame:
    t, ctx = _store_context(spark, root)
    return forecast.calibrated(ctx, t.holiday_calendar)


def holdout_metrics(spark: SparkSession, root: str) -> DataFrame:
    _, ctx = _store_context(spark, root)
    return forecast.holdout(ctx)


def tree_feature_importance(spark: SparkSession, root: str) -> DataFrame:
    _, ctx = _store_context(spark, root)
    return explain.tree_importance(spark, ctx.ensemble)


def shapley_attributions(spark: SparkSession, root: str) -> DataFrame:
    _, ctx = _store_context(spark, root)
    return explain.shapley_attributions(ctx.ensemble)


def attribution_summary(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Summary of the attributions; writes each top feature's dependence table to ``out``."""
    _, ctx = _store_context(spark, root)
    atts = explain.shapley_attributions(ctx.ensemble).checkpoint()
    summary = explain.attribution_summary(atts)
    path = out or work_path(spark, "attribution_dependence")
    write_table(explain.top_feature_dependence(atts, summary, STORE), path)
    return summary


def permutation_importance(spark: SparkSession, root: str) -> DataFrame:
    _, ctx = _store_context(spark, root)
    return explain.permutation_importance(ctx.ensemble)


def daily_forecast(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    t = _t(spark, root)
    return forecast.run_daily_forecast(spark, _store_series(t), t.holiday_calendar, t.promotions, STORE,
                                       out or work_path(spark, "daily_forecast"),
                                       cache_token=files_state(spark, root, *STORE_INPUTS))


def daily_forecast_by_category(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    t = _t(spark, root)
    series = profit.daily_sales_series(_delivered_lines(t), t.products)
    return forecast.run_daily_forecast(spark, series, t.holiday_calendar, t.promotions, "category",
                                       out or work_path(spark, "daily_forecast_by_category"),
                                       cache_token=files_state(spark, root, *CATEGORY_INPUTS))


def store_type_outlook(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return stores.store_type_outlook(_store_series(t), daily_forecast(spark, root), t.stores)


# --- whole diagnostic jobs ----------------------------------------------------

def revenue_trend(spark: SparkSession, root: str) -> DataFrame:
    return seasonality.revenue_trend(_store_series(_t(spark, root)), STORE)


def profit_chain_report(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Run every profit, pricing, stock and customer-value analysis and write each as a table.

    Current orders and typed lines are built once, checkpointed and shared.
    """
    t = _t(spark, root)
    orders = _current_orders(t).checkpoint()
    lines = _typed_lines(t).checkpoint()
    analyses = reports.profit_chain_analyses(spark, t, orders, lines, _snapshots(t).checkpoint(),
                                             _store_series(t).checkpoint())
    return reports.write_all(spark, out or work_path(spark, "profit_chain_report"), analyses)


def traffic_conversion_report(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Run every traffic, conversion and channel analysis and write each as a table."""
    t = _t(spark, root)
    analyses = reports.traffic_conversion_analyses(spark, t, _traffic(t).checkpoint(),
                                                   _current_orders(t).checkpoint(),
                                                   _store_series(t).checkpoint())
    return reports.write_all(spark, out or work_path(spark, "traffic_conversion_report"), analyses)

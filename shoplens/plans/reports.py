"""Whole diagnostic jobs that run a family of analyses and write each result as a table."""

from __future__ import annotations

import os
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from ..sources.tables import write_table
from . import customers, inventory, profit, seasonality
from . import traffic as tr


def write_all(spark: SparkSession, out: str, analyses: list[tuple[str, Callable[[], DataFrame]]],
              parallelism: int | None = None) -> DataFrame:
    """Write each analysis to ``<out>/<name>`` (replacing earlier runs) and report row counts.

    The analyses are independent once their shared inputs are materialised,
    so they are written side by side from a thread pool (``parallelism``
    writers; None writes all at once): most are small aggregates whose jobs
    are bound by scheduling latency, and concurrent jobs share the executors.
    The counts are read back from the written tables, so they are the rows
    actually stored.
    """
    def run(item):
        name, build = item
        path = os.path.join(out, name)
        write_table(build(), path)
        return name, spark.read.parquet(path).count()

    with ThreadPoolExecutor(max_workers=parallelism or max(1, len(analyses))) as pool:
        counts = list(pool.map(run, analyses))
    return spark.createDataFrame(counts, "output_name string, row_count bigint").orderBy("output_name")


def profit_chain_analyses(spark: SparkSession, t, orders: DataFrame, lines: DataFrame, snapshots: DataFrame,
                          store_series: DataFrame) -> list[tuple[str, Callable[[], DataFrame]]]:
    """The profit, pricing, stock and customer-value analyses over shared clean inputs."""
    delivered = profit.delivered_lines(lines, orders, t.products).checkpoint()
    lifetime = customers.customer_lifetime(orders, lines)
    base = inventory.liquidation_base(snapshots, t.products)
    return [
        ("delivered_lines", lambda: delivered),
        ("pnl_waterfall", lambda: profit.pnl_waterfall(delivered)),
        ("below_cost_share", lambda: profit.below_cost_share(delivered)),
        ("phantom_inventory_rate", lambda: inventory.phantom_inventory_rate(snapshots)),
        ("phantom_inventory_profile", lambda: inventory.phantom_inventory_profile(snapshots)),
        ("promo_usage_by_stock_state", lambda: inventory.promo_usage_by_stock_state(spark, delivered, snapshots)),
        ("segment_risk_matrix", lambda: inventory.segment_risk_matrix(snapshots, t.products)),
        ("supply_trend", lambda: inventory.supply_trend(snapshots)),
        ("revenue_trend", lambda: seasonality.revenue_trend(store_series, "store_id")),
        ("seasonal_stockout_map", lambda: inventory.seasonal_stockout_map(snapshots, store_series)),
        ("customer_lifetime", lambda: lifetime),
        ("ltv_by_acquisition", lambda: customers.ltv_by_acquisition(spark, lifetime)),
        ("liquidation_base", lambda: base),
        ("markdown_scenarios", lambda: inventory.markdown_scenarios(base)),
        ("depletion_curve", lambda: inventory.depletion_curve(base)),
    ]


def traffic_conversion_analyses(spark: SparkSession, t, traffic: DataFrame, orders: DataFrame,
                                store_series: DataFrame) -> list[tuple[str, Callable[[], DataFrame]]]:
    """The traffic-mix, conversion and channel what-if analyses over shared clean inputs."""
    conversion = tr.monthly_conversion(traffic, orders, store_series).checkpoint()
    mix = tr.source_mix(traffic).checkpoint()
    intent = tr.intent_mix(traffic)
    returns = tr.return_rate_by_purchase_month(t.order_returns, orders)
    yoy = tr.share_year_over_year(traffic)
    return [
        ("monthly_conversion", lambda: conversion),
        ("traffic_extremes", lambda: tr.traffic_extremes(conversion)),
        ("intent_mix", lambda: intent),
        ("source_mix", lambda: mix),
        ("share_conversion_fit", lambda: tr.share_conversion_fit(mix, conversion)),
        ("channel_screen", lambda: tr.channel_screen(mix, conversion)),
        ("intent_conversion_fit", lambda: tr.intent_conversion_fit(intent, conversion)),
        ("return_rate_by_purchase_month", lambda: returns),
        ("traffic_return_fit", lambda: tr.traffic_return_fit(conversion, returns)),
        ("share_year_over_year", lambda: yoy),
        ("peak_share_gap", lambda: tr.peak_share_gap(yoy)),
        ("annual_share_trend", lambda: tr.annual_share_trend(spark, traffic)),
        ("share_uplift_scenarios", lambda: tr.share_uplift_scenarios(spark, mix, conversion)),
    ]

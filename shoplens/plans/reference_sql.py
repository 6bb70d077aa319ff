"""Reference SQL of the analyses, for checking them against a second engine.

Each ``<name>.sql`` file beside the analyses states in DuckDB SQL what the
analysis of that name returns, over the raw tables registered as views under
their own names. ``shared_views.sql`` defines the clean inputs (current
orders, typed lines, delivered lines, store series, de-duplicated traffic and
inventory) that the files build on.
"""

from __future__ import annotations

import os

_HERE = os.path.dirname(__file__)


# Jobs whose result follows from other analyses: the answer of each business
# question (number, analysis, key column, value column; no key for the two
# single-row questions), and the analyses each report job writes.
BUSINESS_QUESTIONS = [
    (1, "median_order_gap", None, "median_gap_days"),
    (2, "margin_by_segment", "segment", "avg_margin"),
    (3, "return_reasons_by_category", "return_reason", "return_count"),
    (4, "bounce_by_source", "traffic_source", "avg_bounce_rate"),
    (5, "promo_line_share", None, "promo_line_pct"),
    (6, "orders_per_customer_by_age", "age_group", "orders_per_customer"),
    (7, "revenue_by_region", "region", "revenue"),
    (8, "payment_methods_cancelled", "payment_method", "order_count"),
    (9, "return_rate_by_size", "size", "return_rate"),
    (10, "payment_by_installments", "installments", "avg_payment_value"),
]
REPORTS = {
    "profit_chain_report": [
        "delivered_lines", "pnl_waterfall", "below_cost_share", "phantom_inventory_rate",
        "phantom_inventory_profile", "promo_usage_by_stock_state", "segment_risk_matrix", "supply_trend",
        "revenue_trend", "seasonal_stockout_map", "customer_lifetime", "ltv_by_acquisition",
        "liquidation_base", "markdown_scenarios", "depletion_curve"],
    "traffic_conversion_report": [
        "monthly_conversion", "traffic_extremes", "intent_mix", "source_mix", "share_conversion_fit",
        "channel_screen", "intent_conversion_fit", "return_rate_by_purchase_month", "traffic_return_fit",
        "share_year_over_year", "peak_share_gap", "annual_share_trend", "share_uplift_scenarios"],
}


def _body(name: str) -> str:
    with open(os.path.join(_HERE, f"{name}.sql")) as fh:
        return fh.read().strip()


def _subquery(name: str) -> str:
    """One analysis as a self-contained subquery over the shared views."""
    body = _body(name)
    if body.startswith(","):
        body = "WITH " + body[1:].lstrip()
    return f"({body})"


def _composite(name: str) -> str | None:
    if name == "business_questions":
        parts = []
        for no, q, key, value in BUSINESS_QUESTIONS:
            key_sql = f"CAST({key} AS VARCHAR)" if key else "CAST(NULL AS VARCHAR)"
            where = " WHERE rank = 1" if key else ""
            parts.append(f"SELECT {no} AS question_no, {key_sql} AS answer_key, "
                         f"CAST({value} AS DOUBLE) AS answer_value FROM {_subquery(q)} AS q{no}{where}")
        names = ", ".join(f"({no}, '{q}')" for no, q, _, _ in BUSINESS_QUESTIONS)
        return (", answers AS (" + " UNION ALL ".join(parts) + ")\n"
                f"SELECT CAST(v.question_no AS INTEGER) AS question_no, v.question, a.answer_key, a.answer_value "
                f"FROM (VALUES {names}) v(question_no, question) "
                f"LEFT JOIN answers a ON a.question_no = v.question_no ORDER BY 1")
    if name in REPORTS:
        parts = [f"SELECT '{q}' AS output_name, CAST((SELECT count(*) FROM {_subquery(q)} AS x) AS BIGINT) "
                 f"AS row_count" for q in REPORTS[name]]
        return "SELECT * FROM (" + " UNION ALL ".join(parts) + ")"
    return None


def available() -> list[str]:
    """Names of the analyses that have reference SQL."""
    files = [f[:-4] for f in os.listdir(_HERE) if f.endswith(".sql") and f != "shared_views.sql"]
    return sorted(files + ["business_questions", *REPORTS])


def reference_sql(name: str) -> str:
    """The full DuckDB statement for one analysis."""
    with open(os.path.join(_HERE, "shared_views.sql")) as fh:
        shared = fh.read()
    body = _composite(name) or _body(name)
    return shared.rstrip() + "\n" + body

"""Fixed schemas of the raw shop tables.

Every job reads with these schemas instead of inferring them, so a file with a
drifted column type fails at the scan rather than deep inside an analysis.
Numbers in ``order_lines`` arrive as text and are typed by
:func:`shoplens.sources.cleaning.typed_order_lines`.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


S, L, I, D, DT, TS = StringType(), LongType(), IntegerType(), DoubleType(), DateType(), TimestampType()

SCHEMAS: dict[str, StructType] = {
    "products": _schema(
        ("product_id", L), ("product_name", S), ("category", S), ("segment", S),
        ("size", S), ("color", S), ("price", D), ("cogs", D)),
    "customers": _schema(
        ("customer_id", L), ("signup_date", DT), ("age_group", S), ("gender", S),
        ("zip", S), ("acquisition_channel", S)),
    "shop_orders": _schema(
        ("order_id", L), ("customer_id", L), ("order_date", DT), ("order_status", S),
        ("payment_method", S), ("device_type", S), ("order_source", S), ("zip", S),
        ("loaded_at", TS)),
    "order_lines": _schema(
        ("order_id", L), ("product_id", L), ("quantity", S), ("unit_price", S),
        ("discount_amount", S), ("promo_id", S), ("promo_id_2", S)),
    "order_returns": _schema(
        ("return_id", S), ("order_id", L), ("product_id", L), ("return_date", DT),
        ("return_reason", S), ("return_quantity", I), ("refund_amount", D)),
    "order_payments": _schema(
        ("order_id", L), ("payment_method", S), ("payment_value", D), ("installments", I)),
    "inventory": _schema(
        ("product_id", L), ("snapshot_date", DT), ("year", I), ("month", I),
        ("category", S), ("segment", S), ("stock_on_hand", L), ("units_received", L),
        ("units_sold", L), ("stockout_days", I), ("days_of_supply", D), ("fill_rate", D),
        ("stockout_flag", I), ("overstock_flag", I), ("reorder_flag", I),
        ("sell_through_rate", D)),
    "promotions": _schema(
        ("promo_id", S), ("promo_name", S), ("promo_type", S), ("discount_value", D),
        ("start_date", DT), ("end_date", DT), ("applicable_category", S),
        ("promo_channel", S), ("stackable_flag", I), ("min_order_value", D)),
    "web_traffic": _schema(
        ("date", DT), ("traffic_source", S), ("sessions", L), ("unique_visitors", L),
        ("page_views", L), ("bounce_rate", D), ("avg_session_duration_sec", D)),
    "zip_regions": _schema(("zip", S), ("city", S), ("region", S), ("district", S)),
    "store_daily": _schema(
        ("store_id", L), ("date", DT), ("revenue", D), ("cogs", D), ("reported_at", TS)),
    "stores": _schema(("store_id", L), ("region", S), ("store_format", S), ("opened_on", DT)),
    "holiday_calendar": _schema(("year", I), ("holiday_date", DT), ("holiday_name", S)),
}

TABLE_NAMES = tuple(SCHEMAS)

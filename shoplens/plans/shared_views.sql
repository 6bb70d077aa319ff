-- Clean inputs shared by the reference SQL of the analyses (DuckDB dialect).
-- cur_orders: latest version of each order; typed_lines: numbers parsed from text;
-- dlines: delivered lines with unit cost; store_series: latest report per store and day;
-- traffic and inv: exact repeated rows once.
WITH
cur_orders AS (
    SELECT * EXCLUDE (rn) REPLACE (CAST(loaded_at AS TIMESTAMP) AS loaded_at) FROM (
        SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY loaded_at DESC) AS rn
        FROM shop_orders) WHERE rn = 1
),
typed_lines AS (
    SELECT order_id, product_id,
        CASE WHEN regexp_matches(quantity, '^\s*[0-9]+(\.[0-9]*)?\s*$')
             THEN CAST(regexp_replace(quantity, '\s', '', 'g') AS DOUBLE) END AS quantity,
        CASE WHEN regexp_matches(unit_price, '^\s*[0-9]+(\.[0-9]*)?\s*$')
             THEN CAST(regexp_replace(unit_price, '\s', '', 'g') AS DOUBLE) END AS unit_price,
        CASE WHEN regexp_matches(discount_amount, '^\s*[0-9]+(\.[0-9]*)?\s*$')
             THEN CAST(regexp_replace(discount_amount, '\s', '', 'g') AS DOUBLE) END AS discount_amount,
        promo_id, promo_id_2
    FROM order_lines
),
dlines AS (
    SELECT l.order_id, l.product_id, o.order_date,
        CAST(year(o.order_date) AS INTEGER) AS order_year,
        CAST(month(o.order_date) AS INTEGER) AS order_month,
        l.quantity, l.unit_price, l.discount_amount, l.promo_id, p.cogs
    FROM typed_lines l
    JOIN cur_orders o ON o.order_id = l.order_id AND o.order_status = 'delivered'
    LEFT JOIN products p ON p.product_id = l.product_id
),
store_series AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT store_id, date, revenue, cogs, CAST(reported_at AS TIMESTAMP) AS reported_at,
            row_number() OVER (PARTITION BY store_id, date ORDER BY reported_at DESC) AS rn
        FROM store_daily) WHERE rn = 1
),
traffic AS (SELECT DISTINCT * FROM web_traffic),
inv AS (SELECT DISTINCT * FROM inventory)

, versions AS (
    SELECT DISTINCT order_id, CAST(loaded_at AS TIMESTAMP) AS loaded_at, order_status,
           CAST(date_trunc('month', order_date) AS DATE) AS order_month FROM shop_orders
),
val AS (SELECT order_id, sum(unit_price * quantity - discount_amount) AS value FROM typed_lines GROUP BY order_id),
moments AS (
    SELECT order_month, days_after, CAST(order_month + INTERVAL 1 MONTH + days_after * INTERVAL 1 DAY AS TIMESTAMP) AS moment
    FROM (SELECT DISTINCT order_month FROM versions), (VALUES (0), (7), (30), (90)) d(days_after)
),
known AS (
    SELECT m.order_month, m.days_after, count(*) AS known_orders, sum(value) FILTER (order_status = 'delivered') AS known_revenue
    FROM moments m JOIN versions v ON v.order_month = m.order_month AND v.loaded_at < m.moment LEFT JOIN val USING (order_id)
    WHERE NOT EXISTS (SELECT 1 FROM versions w WHERE w.order_id = v.order_id AND w.loaded_at > v.loaded_at AND w.loaded_at < m.moment)
    GROUP BY ALL
),
final AS (
    SELECT CAST(date_trunc('month', order_date) AS DATE) AS order_month, sum(value) AS final_revenue
    FROM cur_orders JOIN val USING (order_id) WHERE order_status = 'delivered' GROUP BY ALL
)
SELECT order_month, CAST(days_after AS INTEGER) AS days_after, coalesce(known_orders, 0) AS known_orders,
       coalesce(known_revenue, 0.0) AS known_revenue, coalesce(final_revenue, 0.0) AS final_revenue,
       100.0 * coalesce(known_revenue, 0.0) / nullif(final_revenue, 0) AS completeness_pct
FROM moments LEFT JOIN known USING (order_month, days_after) LEFT JOIN final USING (order_month)
WHERE moment <= (SELECT max(loaded_at) FROM versions)

, conv AS (
    SELECT CAST(coalesce(s.month, o.month) AS INTEGER) AS month, CAST(s.sessions AS BIGINT) AS sessions,
           o.orders, r.revenue, CASE WHEN s.sessions <> 0 THEN 100.0 * o.orders / s.sessions END AS cvr
    FROM (SELECT month(date) AS month, sum(sessions) AS sessions FROM traffic GROUP BY 1) s
    FULL JOIN (SELECT month(order_date) AS month, count(DISTINCT order_id) AS orders FROM cur_orders
               WHERE order_status = 'delivered' GROUP BY 1) o ON o.month = s.month
    LEFT JOIN (SELECT month(date) AS month, sum(revenue) AS revenue FROM store_series GROUP BY 1) r
        ON r.month = coalesce(s.month, o.month)
),
c AS (SELECT * FROM conv WHERE sessions IS NOT NULL),
m AS (SELECT 1 AS pos, 'most' AS extreme, * FROM (SELECT * FROM c ORDER BY sessions DESC, month LIMIT 1)),
f AS (SELECT 2 AS pos, 'fewest' AS extreme, * FROM (SELECT * FROM c ORDER BY sessions ASC, month LIMIT 1))
SELECT extreme, month, sessions, cvr, revenue FROM (SELECT * FROM m UNION ALL SELECT * FROM f) ORDER BY pos

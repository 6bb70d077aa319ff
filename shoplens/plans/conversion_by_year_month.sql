, s AS (
    SELECT year(date) AS year, month(date) AS month, sum(sessions) AS sessions,
           sum(sessions) FILTER (WHERE traffic_source = 'organic_search') AS src
    FROM traffic GROUP BY 1, 2
), o AS (
    SELECT year(order_date) AS year, month(order_date) AS month, count(DISTINCT order_id) AS orders
    FROM cur_orders WHERE order_status = 'delivered' GROUP BY 1, 2
)
SELECT CAST(coalesce(s.year, o.year) AS INTEGER) AS year, CAST(coalesce(s.month, o.month) AS INTEGER) AS month,
       CAST(s.sessions AS BIGINT) AS sessions, o.orders,
       CASE WHEN s.sessions <> 0 THEN 100.0 * o.orders / s.sessions END AS cvr,
       CASE WHEN s.sessions <> 0 THEN 100.0 * s.src / s.sessions END AS organic_share_pct
FROM s FULL JOIN o ON o.year = s.year AND o.month = s.month

, s AS (SELECT month(date) AS month, sum(sessions) AS sessions FROM traffic GROUP BY 1),
o AS (SELECT month(order_date) AS month, count(DISTINCT order_id) AS orders FROM cur_orders
      WHERE order_status = 'delivered' GROUP BY 1),
r AS (SELECT month(date) AS month, sum(revenue) AS revenue FROM store_series GROUP BY 1)
SELECT CAST(coalesce(s.month, o.month) AS INTEGER) AS month, CAST(s.sessions AS BIGINT) AS sessions,
       o.orders, r.revenue,
       CASE WHEN s.sessions <> 0 THEN 100.0 * o.orders / s.sessions END AS cvr
FROM s FULL JOIN o ON o.month = s.month LEFT JOIN r ON r.month = coalesce(s.month, o.month)

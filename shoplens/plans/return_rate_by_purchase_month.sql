, rrm AS (
    SELECT CAST(coalesce(r.month, d.month) AS INTEGER) AS month, r.returns, d.delivered_orders,
           CASE WHEN d.delivered_orders <> 0 THEN 100.0 * r.returns / d.delivered_orders END AS return_rate
    FROM (SELECT month(o.order_date) AS month, count(DISTINCT x.return_id) AS returns
          FROM order_returns x JOIN cur_orders o ON o.order_id = x.order_id GROUP BY 1) r
    FULL JOIN (SELECT month(order_date) AS month, count(DISTINCT order_id) AS delivered_orders FROM cur_orders
               WHERE order_status = 'delivered' GROUP BY 1) d ON d.month = r.month
)
SELECT * FROM rrm

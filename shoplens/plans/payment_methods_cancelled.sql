, t AS (
    SELECT payment_method, count(*) AS order_count FROM cur_orders
    WHERE order_status = 'cancelled' AND payment_method IS NOT NULL GROUP BY payment_method
)
SELECT *, CAST(row_number() OVER (ORDER BY order_count DESC, payment_method) AS INTEGER) AS rank FROM t

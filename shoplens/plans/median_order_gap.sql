, gaps AS (
    SELECT date_diff('day', lag(order_date) OVER (PARTITION BY customer_id ORDER BY order_date), order_date) AS gap
    FROM cur_orders
)
SELECT count(gap) AS gap_count, CAST(median(gap) AS DOUBLE) AS median_gap_days FROM gaps

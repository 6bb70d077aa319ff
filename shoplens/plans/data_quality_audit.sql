, stock AS (
    SELECT s.*, b.stock_on_hand AS stock_before
    FROM inv s LEFT JOIN inv b ON b.product_id = s.product_id
        AND date_trunc('month', b.snapshot_date) + INTERVAL 1 MONTH = date_trunc('month', s.snapshot_date)
),
checks AS (
    SELECT 'line_order' AS check_name, count(*) AS n, count(*) FILTER (order_id NOT IN (SELECT order_id FROM cur_orders)) AS k FROM order_lines
    UNION ALL SELECT 'line_product', count(*), count(*) FILTER (product_id NOT IN (SELECT product_id FROM products)) FROM order_lines
    UNION ALL SELECT 'payment_order', count(*), count(*) FILTER (order_id NOT IN (SELECT order_id FROM cur_orders)) FROM order_payments
    UNION ALL SELECT 'return_line', count(*), count(*) FILTER (NOT EXISTS (
        SELECT 1 FROM order_lines l WHERE l.order_id = r.order_id AND l.product_id = r.product_id)) FROM order_returns r
    UNION ALL SELECT 'return_date', count(*), count(*) FILTER (return_date < order_date)
        FROM order_returns LEFT JOIN cur_orders USING (order_id)
    UNION ALL SELECT 'order_without_line', count(*), count(*) FILTER (order_id NOT IN (SELECT order_id FROM order_lines)) FROM cur_orders
    UNION ALL SELECT 'order_without_payment', count(*), count(*) FILTER (order_id NOT IN (SELECT order_id FROM order_payments)) FROM cur_orders
    UNION ALL SELECT 'order_customer', count(*), count(*) FILTER (customer_id NOT IN (SELECT customer_id FROM customers)) FROM cur_orders
    UNION ALL SELECT 'order_signup', count(*), count(*) FILTER (order_date < signup_date) FROM cur_orders LEFT JOIN customers USING (customer_id)
    UNION ALL SELECT 'order_zip', count(*), count(*) FILTER (regexp_replace(zip, '^\s+|\s+$', '', 'g') NOT IN (SELECT zip FROM zip_regions)) FROM cur_orders
    UNION ALL SELECT 'product_cost', count(*), count(*) FILTER (cogs > price) FROM products
    UNION ALL SELECT 'snapshot_balance', count(*), count(*) FILTER (stock_on_hand - units_received + units_sold <> stock_before) FROM stock
)
SELECT check_name, n AS rows_checked, k AS rows_failed, CASE WHEN n > 0 THEN 100.0 * k / n END AS failed_pct FROM checks

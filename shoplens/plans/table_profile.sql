SELECT * FROM (
    SELECT 'shop_orders' AS table_name, count(*) AS row_count, CAST(min(year(order_date)) AS INTEGER) AS first_year,
           CAST(max(year(order_date)) AS INTEGER) AS last_year FROM shop_orders
    UNION ALL SELECT 'order_lines', count(*), CAST(NULL AS INTEGER), CAST(NULL AS INTEGER) FROM order_lines
    UNION ALL SELECT 'order_returns', count(*), CAST(min(year(return_date)) AS INTEGER), CAST(max(year(return_date)) AS INTEGER) FROM order_returns
    UNION ALL SELECT 'order_payments', count(*), CAST(NULL AS INTEGER), CAST(NULL AS INTEGER) FROM order_payments
    UNION ALL SELECT 'customers', count(*), CAST(min(year(signup_date)) AS INTEGER), CAST(max(year(signup_date)) AS INTEGER) FROM customers
    UNION ALL SELECT 'products', count(*), CAST(NULL AS INTEGER), CAST(NULL AS INTEGER) FROM products
    UNION ALL SELECT 'inventory', count(*), CAST(min(year(snapshot_date)) AS INTEGER), CAST(max(year(snapshot_date)) AS INTEGER) FROM inventory
    UNION ALL SELECT 'promotions', count(*), CAST(min(year(start_date)) AS INTEGER), CAST(max(year(start_date)) AS INTEGER) FROM promotions
    UNION ALL SELECT 'web_traffic', count(*), CAST(min(year(date)) AS INTEGER), CAST(max(year(date)) AS INTEGER) FROM web_traffic
    UNION ALL SELECT 'store_daily', count(*), CAST(min(year(date)) AS INTEGER), CAST(max(year(date)) AS INTEGER) FROM store_daily
)

SELECT p.category, l.order_date AS date, coalesce(sum(l.unit_price * l.quantity), 0) AS revenue,
       coalesce(sum(p.cogs * l.quantity), 0) AS cogs, count(*) AS line_count
FROM dlines l JOIN products p ON p.product_id = l.product_id
GROUP BY p.category, l.order_date

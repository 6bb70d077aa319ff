, t AS (
    SELECT p.category, l.order_year,
           coalesce(sum(l.unit_price * l.quantity), 0) AS gross_revenue,
           coalesce(sum(l.discount_amount), 0) AS discount,
           coalesce(sum(l.cogs * l.quantity), 0) AS cogs
    FROM dlines l JOIN products p ON p.product_id = l.product_id
    GROUP BY p.category, l.order_year
)
SELECT category, order_year, gross_revenue, discount, gross_revenue - discount AS net_revenue,
       cogs, gross_revenue - discount - cogs AS profit,
       CASE WHEN gross_revenue - discount <> 0
            THEN 100 * (gross_revenue - discount - cogs) / (gross_revenue - discount) END AS margin_pct
FROM t

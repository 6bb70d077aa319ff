, t AS (
    SELECT CAST(s.year AS INTEGER) AS year, CAST(s.month AS INTEGER) AS month,
           sum(s.stock_on_hand * p.cogs) AS stock_value,
           coalesce(sum(s.stock_on_hand * p.cogs) FILTER (WHERE s.overstock_flag = 1), 0) AS overstock_value
    FROM inv s JOIN products p ON p.product_id = s.product_id AND p.cogs IS NOT NULL
    GROUP BY s.year, s.month
)
SELECT *, CASE WHEN stock_value <> 0 THEN overstock_value / stock_value END AS overstock_share FROM t

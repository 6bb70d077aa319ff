, m AS (
    SELECT segment, CASE WHEN price <> 0 THEN (price - cogs) / price END AS m FROM products
    WHERE segment IS NOT NULL
), t AS (
    SELECT segment, avg(m) AS avg_margin, count(m) AS product_count FROM m GROUP BY segment
    HAVING count(m) > 0
)
SELECT *, CAST(row_number() OVER (ORDER BY avg_margin DESC, segment) AS INTEGER) AS rank FROM t

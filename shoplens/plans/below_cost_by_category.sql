, t AS (
    SELECT p.category, count(*) AS total_lines,
           count(*) FILTER (WHERE l.unit_price < l.cogs) AS below_cost,
           count(*) FILTER (WHERE l.unit_price >= l.cogs) AS at_or_above_cost
    FROM dlines l JOIN products p ON p.product_id = l.product_id
    GROUP BY p.category
), s AS (
    SELECT *, CASE WHEN below_cost + at_or_above_cost > 0
                   THEN below_cost / (below_cost + at_or_above_cost) END AS below_share
    FROM t
)
SELECT category, total_lines, below_cost, at_or_above_cost, below_share,
       CAST(row_number() OVER (ORDER BY below_share DESC NULLS LAST, category) AS INTEGER) AS rank
FROM s

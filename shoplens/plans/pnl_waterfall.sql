, t AS (
    SELECT coalesce(sum(unit_price * quantity), 0) AS g,
           coalesce(sum(discount_amount), 0) AS d,
           coalesce(sum(cogs * quantity), 0) AS c
    FROM dlines
)
SELECT * FROM (
    SELECT 1 AS step_no, 'gross_revenue' AS step, g AS amount, 0.0 AS base, g AS height FROM t
    UNION ALL SELECT 2, 'discount', d, g - d, d FROM t
    UNION ALL SELECT 3, 'net_revenue', g - d, 0.0, g - d FROM t
    UNION ALL SELECT 4, 'cogs', c, g - d - c, c FROM t
    UNION ALL SELECT 5, 'profit', g - d - c, 0.0, g - d - c FROM t
) ORDER BY step_no

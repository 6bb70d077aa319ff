, t AS (
    SELECT promo_id, count(*) AS promo_lines,
           count(*) FILTER (WHERE coalesce(unit_price <= cogs, false)) AS at_or_below_cost_lines,
           coalesce(sum(discount_amount) FILTER (WHERE coalesce(unit_price <= cogs, false)), 0) AS discount_on_those_lines
    FROM dlines WHERE promo_id IS NOT NULL GROUP BY promo_id
)
SELECT t.promo_id, p.promo_name, t.promo_lines, t.at_or_below_cost_lines, t.discount_on_those_lines,
       t.at_or_below_cost_lines / t.promo_lines AS at_or_below_share,
       CAST(row_number() OVER (ORDER BY t.at_or_below_cost_lines DESC, t.promo_id) AS INTEGER) AS rank
FROM t LEFT JOIN promotions p ON p.promo_id = t.promo_id

, t AS (
    SELECT count(*) FILTER (WHERE unit_price < cogs) AS below_cost_lines,
           count(*) FILTER (WHERE unit_price < cogs AND discount_amount > 0) AS discounted_below_cost_lines,
           coalesce(sum(discount_amount) FILTER (WHERE unit_price < cogs), 0) AS below_cost_discount,
           coalesce(sum(discount_amount), 0) AS total_discount
    FROM dlines
)
SELECT *, CASE WHEN total_discount <> 0 THEN below_cost_discount / total_discount END AS share FROM t

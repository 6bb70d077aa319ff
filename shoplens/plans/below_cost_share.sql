, t AS (
    SELECT count(*) AS total_lines,
           count(*) FILTER (WHERE unit_price < cogs) AS below_cost,
           count(*) FILTER (WHERE unit_price >= cogs) AS at_or_above_cost
    FROM dlines
)
SELECT total_lines, below_cost, at_or_above_cost,
       CASE WHEN below_cost + at_or_above_cost > 0
            THEN below_cost / (below_cost + at_or_above_cost) END AS below_share
FROM t

, s AS (SELECT * FROM inv WHERE year = 2022 AND category IS NOT NULL),
t AS (
    SELECT s.category, CAST(sum(s.stock_on_hand) AS BIGINT) AS units,
           sum(s.stock_on_hand * p.cogs) AS stock_cost
    FROM s LEFT JOIN products p ON p.product_id = s.product_id GROUP BY s.category
),
v AS (
    SELECT category, avg(sold) AS monthly_units_sold FROM (
        SELECT category, month, sum(units_sold) AS sold FROM s GROUP BY category, month) GROUP BY category
)
SELECT t.category, units, stock_cost, CASE WHEN units <> 0 THEN stock_cost / units END AS unit_cost,
       monthly_units_sold
FROM t JOIN v USING (category)

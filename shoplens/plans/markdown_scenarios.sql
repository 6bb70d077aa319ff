, s AS (SELECT * FROM inv WHERE year = 2022 AND category IS NOT NULL),
t AS (
    SELECT s.category, CAST(sum(s.stock_on_hand) AS BIGINT) AS units,
           sum(s.stock_on_hand * p.cogs) AS stock_cost
    FROM s LEFT JOIN products p ON p.product_id = s.product_id GROUP BY s.category
),
v AS (
    SELECT category, avg(sold) AS monthly_units_sold FROM (
        SELECT category, month, sum(units_sold) AS sold FROM s GROUP BY category, month) GROUP BY category
),
b AS (
    SELECT t.category, units AS u, stock_cost AS k, CASE WHEN units <> 0 THEN stock_cost / units END AS c,
           monthly_units_sold AS v
    FROM t JOIN v USING (category)
),
sc AS (SELECT * FROM (VALUES (1, 0.0, 1.0), (2, 0.4, 3.0), (3, 0.5, 4.0), (4, 0.6, 5.0)) x(scenario_no, markdown, speed)),
x AS (SELECT b.*, CAST(sc.scenario_no AS INTEGER) AS scenario_no, CAST(sc.markdown AS DOUBLE) AS markdown,
             CAST(sc.speed AS DOUBLE) AS speed, least(36.0 * v * sc.speed, u) AS units_sold FROM b, sc)
SELECT category, scenario_no, markdown, speed, units_sold,
       units_sold * c * (1 - markdown) AS recovered, units_sold * c * markdown AS markdown_loss,
       (k + (u - units_sold) * c) / 2 * 0.18 * 3 AS holding_cost,
       units_sold * c * (1 - markdown) - (k + (u - units_sold) * c) / 2 * 0.18 * 3 AS net_cash
FROM x

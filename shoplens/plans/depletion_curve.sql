, s AS (SELECT * FROM inv WHERE year = 2022 AND category IS NOT NULL),
t AS (SELECT category, CAST(sum(stock_on_hand) AS BIGINT) AS u FROM s GROUP BY category),
v AS (
    SELECT category, avg(sold) AS v FROM (
        SELECT category, month, sum(units_sold) AS sold FROM s GROUP BY category, month) GROUP BY category
),
sc AS (SELECT * FROM (VALUES (1, 1.0), (2, 3.0), (3, 4.0), (4, 5.0)) x(scenario_no, speed))
SELECT t.category, CAST(sc.scenario_no AS INTEGER) AS scenario_no, CAST(m.month AS INTEGER) AS month,
       greatest(u - v * sc.speed * m.month, 0.0) AS remaining
FROM t JOIN v USING (category), sc, range(0, 37) m(month)

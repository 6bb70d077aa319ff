, s AS (SELECT * FROM inv WHERE segment IS NOT NULL),
rev AS (
    SELECT s.segment, coalesce(sum(s.units_sold * p.price), 0) AS revenue
    FROM s LEFT JOIN products p ON p.product_id = s.product_id GROUP BY s.segment
),
rec AS (
    SELECT segment, avg(sell_through_rate) AS avg_sell_through, avg(days_of_supply) AS avg_days_of_supply
    FROM s WHERE year >= 2019 GROUP BY segment
),
t AS (SELECT rec.segment, avg_sell_through, avg_days_of_supply, revenue FROM rec JOIN rev USING (segment)),
m AS (SELECT *, avg(avg_sell_through) OVER () AS x, avg(avg_days_of_supply) OVER () AS y FROM t)
SELECT segment, avg_sell_through, avg_days_of_supply, revenue,
    CASE WHEN coalesce(avg_sell_through >= x, false) AND coalesce(avg_days_of_supply < y, false) THEN 'fast_lean'
         WHEN coalesce(avg_sell_through >= x, false) AND coalesce(avg_days_of_supply >= y, false) THEN 'fast_heavy'
         WHEN coalesce(avg_sell_through < x, false) AND coalesce(avg_days_of_supply < y, false) THEN 'slow_lean'
         ELSE 'slow_heavy' END AS quadrant
FROM m

, l AS (
    SELECT store_id, 'revenue' AS measure, date, revenue AS value FROM store_series WHERE revenue IS NOT NULL
    UNION ALL SELECT store_id, 'cogs', date, cogs FROM store_series WHERE cogs IS NOT NULL
), y AS (
    SELECT store_id, measure, year(date) AS year, sum(value) AS total FROM l GROUP BY 1, 2, 3
), r AS (
    SELECT *, total / lag(total) OVER (PARTITION BY store_id, measure ORDER BY year) AS ratio FROM y
)
SELECT store_id, measure,
       CASE WHEN count(ratio) >= 1 THEN pow(product(ratio), 1.0 / 10) END AS growth,
       sum(total) FILTER (WHERE year = 2022) / 365.0 AS base_daily
FROM r GROUP BY store_id, measure

, yoy AS (
    SELECT CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month,
           CASE WHEN sum(sessions) <> 0
                THEN 100.0 * sum(sessions) FILTER (WHERE traffic_source = 'organic_search') / sum(sessions) END AS share_pct
    FROM traffic WHERE year(date) IN (2019, 2020, 2021, 2022) GROUP BY 1, 2
)
SELECT * FROM yoy

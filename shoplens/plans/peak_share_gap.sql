, yoy AS (
    SELECT CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month,
           CASE WHEN sum(sessions) <> 0
                THEN 100.0 * sum(sessions) FILTER (WHERE traffic_source = 'organic_search') / sum(sessions) END AS share_pct
    FROM traffic WHERE year(date) IN (2019, 2020, 2021, 2022) GROUP BY 1, 2
),
py AS (
    SELECT year, avg(share_pct) FILTER (WHERE month IN (4, 5, 6)) AS pk,
           avg(share_pct) FILTER (WHERE month NOT IN (4, 5, 6)) AS off
    FROM yoy GROUP BY year
)
SELECT avg(pk) AS peak_share, avg(off) AS offpeak_share, avg(pk) - avg(off) AS gap FROM py

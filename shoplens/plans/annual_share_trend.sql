, y AS (
    SELECT CAST(year(date) AS INTEGER) AS year,
           CASE WHEN sum(sessions) <> 0
                THEN 100.0 * sum(sessions) FILTER (WHERE traffic_source = 'organic_search') / sum(sessions) END AS share_pct
    FROM traffic WHERE year(date) >= 2013 GROUP BY 1
), f AS (
    SELECT CASE WHEN regr_count(share_pct, year) >= 2 AND regr_sxx(share_pct, year) > 0 THEN regr_slope(share_pct, year) END AS slope,
           CASE WHEN regr_count(share_pct, year) >= 2 AND regr_sxx(share_pct, year) > 0 THEN regr_intercept(share_pct, year) END AS intercept
    FROM y
)
SELECT CAST(g.year AS INTEGER) AS year, y.share_pct, f.intercept + f.slope * g.year AS fitted, f.slope
FROM range(2013, 2025) g(year) LEFT JOIN y ON y.year = g.year, f ORDER BY 1

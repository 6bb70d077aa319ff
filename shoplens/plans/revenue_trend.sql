, y AS (SELECT store_id, CAST(year(date) AS INTEGER) AS year, sum(revenue) AS revenue FROM store_series GROUP BY 1, 2),
f AS (
    SELECT store_id, regr_count(revenue, year) AS n, regr_sxx(revenue, year) AS sxx, regr_syy(revenue, year) AS syy,
           regr_sxy(revenue, year) AS sxy, regr_slope(revenue, year) AS sl, regr_intercept(revenue, year) AS ic
    FROM y WHERE year >= 2016 AND revenue IS NOT NULL GROUP BY store_id
),
fit AS (
    SELECT store_id, CASE WHEN n >= 2 AND sxx > 0 THEN sl END AS slope, CASE WHEN n >= 2 AND sxx > 0 THEN ic END AS intercept,
           CASE WHEN n >= 2 AND sxx > 0 AND syy > 0 THEN 1 - greatest(syy - sxy * sxy / sxx, 0) / syy END AS r2
    FROM f
),
last AS (SELECT store_id, max(year) AS last FROM y GROUP BY store_id),
rows AS (
    SELECT store_id, year, 'actual' AS kind, revenue FROM y
    UNION ALL SELECT store_id, CAST(last + h AS INTEGER), 'projected', NULL FROM last, range(1, 4) r(h)
)
SELECT r.store_id, r.year, r.kind, r.revenue, fit.intercept + fit.slope * r.year AS fitted, fit.slope, fit.intercept, fit.r2
FROM rows r LEFT JOIN fit USING (store_id)

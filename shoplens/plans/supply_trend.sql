, y AS (
    SELECT CAST(year AS INTEGER) AS year, avg(days_of_supply) AS actual FROM inv
    GROUP BY year HAVING avg(days_of_supply) IS NOT NULL
), f AS (
    SELECT regr_slope(actual, year) AS slope, regr_intercept(actual, year) AS intercept,
           regr_count(actual, year) AS n, regr_sxx(actual, year) AS sxx,
           regr_syy(actual, year) AS syy, regr_sxy(actual, year) AS sxy, max(year) AS last
    FROM y
), fit AS (
    SELECT CASE WHEN n >= 2 AND sxx > 0 THEN slope END AS slope,
           CASE WHEN n >= 2 AND sxx > 0 THEN intercept END AS intercept,
           CASE WHEN n >= 2 AND sxx > 0 AND syy > 0 THEN 1 - greatest(syy - sxy * sxy / sxx, 0) / syy END AS r2,
           CASE WHEN n >= 2 AND sxx > 0 THEN sqrt(greatest(syy - sxy * sxy / sxx, 0) / n) END AS sd,
           last
    FROM f
), rows AS (
    SELECT year, 'actual' AS kind, actual FROM y
    UNION ALL SELECT CAST(last + h AS INTEGER), 'projected', NULL FROM fit, range(1, 4) r(h)
)
SELECT r.year, r.kind, r.actual, intercept + slope * r.year AS fitted,
       CASE WHEN kind = 'projected' THEN intercept + slope * r.year - 1.96 * sd END AS lower,
       CASE WHEN kind = 'projected' THEN intercept + slope * r.year + 1.96 * sd END AS upper,
       slope, intercept, r2
FROM rows r, fit ORDER BY r.year

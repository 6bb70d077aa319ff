, conv AS (
    SELECT CAST(coalesce(s.month, o.month) AS INTEGER) AS month, CAST(s.sessions AS BIGINT) AS sessions,
           o.orders, r.revenue, CASE WHEN s.sessions <> 0 THEN 100.0 * o.orders / s.sessions END AS cvr
    FROM (SELECT month(date) AS month, sum(sessions) AS sessions FROM traffic GROUP BY 1) s
    FULL JOIN (SELECT month(order_date) AS month, count(DISTINCT order_id) AS orders FROM cur_orders
               WHERE order_status = 'delivered' GROUP BY 1) o ON o.month = s.month
    LEFT JOIN (SELECT month(date) AS month, sum(revenue) AS revenue FROM store_series GROUP BY 1) r
        ON r.month = coalesce(s.month, o.month)
), mix AS (
    SELECT CAST(month AS INTEGER) AS month, traffic_source, CAST(sessions AS BIGINT) AS sessions,
           CASE WHEN sum(sessions) OVER (PARTITION BY month) <> 0
                THEN 100.0 * sessions / sum(sessions) OVER (PARTITION BY month) END AS share_pct
    FROM (SELECT month(date) AS month, traffic_source, sum(sessions) AS sessions FROM traffic GROUP BY 1, 2)
),
pairs AS (
    SELECT m.share_pct AS x, c.cvr AS y FROM mix m JOIN conv c ON c.month = m.month
    WHERE m.traffic_source = 'organic_search'
), agg AS (
    SELECT regr_count(y, x) AS n, regr_sxx(y, x) AS sxx, regr_syy(y, x) AS syy, regr_sxy(y, x) AS sxy,
           regr_avgx(y, x) AS ax, regr_avgy(y, x) AS ay FROM pairs
), rr AS (
    SELECT n, CASE WHEN n >= 3 AND sxx > 0 AND syy > 0 THEN greatest(least(sxy / sqrt(sxx * syy), 1.0), -1.0) END AS r,
           CASE WHEN n >= 3 AND sxx > 0 AND syy > 0 THEN sxy / sxx END AS slope,
           CASE WHEN n >= 3 AND sxx > 0 AND syy > 0 THEN ay - sxy / sxx * ax END AS intercept
    FROM agg
), fit AS (
    SELECT CAST(n AS BIGINT) AS n, r, slope, intercept,
        CASE WHEN r IS NULL THEN NULL WHEN abs(r) >= 1 THEN 0.0
             WHEN (n - 2) % 2 = 0 THEN 1 - abs(r) * coalesce(list_sum(list_transform(range(CAST((n - 2) // 2 AS BIGINT)),
                  lambda k: exp(k * ln(1 - r * r) + lgamma(2 * k + 1) - 2 * lgamma(k + 1) - k * ln(4)))), 0)
             ELSE 1 - 2 / pi() * (asin(abs(r)) + abs(r) * sqrt(1 - r * r) * coalesce(list_sum(list_transform(
                  range(CAST((n - 2) // 2 AS BIGINT)),
                  lambda k: exp(k * ln(1 - r * r) + k * ln(4) + 2 * lgamma(k + 1) - lgamma(2 * k + 2)))), 0)) END AS p
    FROM rr
),
s0 AS (SELECT avg(share_pct) AS s0 FROM mix WHERE traffic_source = 'organic_search' AND month IN (4, 5, 6)),
pk AS (SELECT sum(sessions) AS ps, sum(orders) AS po FROM conv WHERE month IN (4, 5, 6)),
sc AS (
    SELECT 1 AS scenario_no, s0 AS target_share FROM s0
    UNION ALL SELECT 2, 30.0 UNION ALL SELECT 3, 32.0 UNION ALL SELECT 4, 34.0
)
SELECT CAST(sc.scenario_no AS INTEGER) AS scenario_no, CAST(sc.target_share AS DOUBLE) AS target_share,
       slope * sc.target_share + intercept AS est_cvr,
       (slope * sc.target_share + intercept) / 100.0 * ps AS est_orders,
       (slope * sc.target_share + intercept) / 100.0 * ps - (slope * s0 + intercept) / 100.0 * ps AS extra_orders,
       CASE WHEN ps <> 0 THEN 100.0 * po / ps END AS actual_peak_cvr
FROM sc, fit, s0, pk ORDER BY 1

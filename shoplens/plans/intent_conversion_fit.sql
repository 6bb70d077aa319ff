, conv AS (
    SELECT CAST(coalesce(s.month, o.month) AS INTEGER) AS month, CAST(s.sessions AS BIGINT) AS sessions,
           o.orders, r.revenue, CASE WHEN s.sessions <> 0 THEN 100.0 * o.orders / s.sessions END AS cvr
    FROM (SELECT month(date) AS month, sum(sessions) AS sessions FROM traffic GROUP BY 1) s
    FULL JOIN (SELECT month(order_date) AS month, count(DISTINCT order_id) AS orders FROM cur_orders
               WHERE order_status = 'delivered' GROUP BY 1) o ON o.month = s.month
    LEFT JOIN (SELECT month(date) AS month, sum(revenue) AS revenue FROM store_series GROUP BY 1) r
        ON r.month = coalesce(s.month, o.month)
),
g AS (
    SELECT month(date) AS month,
           CASE WHEN traffic_source IN ('organic_search', 'direct', 'email_campaign') THEN 'high'
                WHEN traffic_source IN ('paid_search', 'social_media', 'referral') THEN 'low' END AS grp,
           sessions
    FROM traffic
), im AS (
    SELECT month, coalesce(sum(sessions) FILTER (WHERE grp = 'high'), 0) AS hs,
           coalesce(sum(sessions) FILTER (WHERE grp = 'low'), 0) AS ls
    FROM g WHERE grp IS NOT NULL GROUP BY month
),
pairs AS (
    SELECT CASE WHEN hs + ls <> 0 THEN 100.0 * hs / (hs + ls) END AS x, c.cvr AS y
    FROM im JOIN conv c ON c.month = im.month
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
)
SELECT n, r, p, slope, intercept FROM fit

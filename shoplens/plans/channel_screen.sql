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
agg AS (
    SELECT m.traffic_source, regr_count(c.cvr, m.share_pct) AS n, regr_sxx(c.cvr, m.share_pct) AS sxx,
           regr_syy(c.cvr, m.share_pct) AS syy, regr_sxy(c.cvr, m.share_pct) AS sxy
    FROM mix m JOIN conv c ON c.month = m.month GROUP BY m.traffic_source
), rr AS (
    SELECT traffic_source, n,
           CASE WHEN n >= 3 AND sxx > 0 AND syy > 0 THEN greatest(least(sxy / sqrt(sxx * syy), 1.0), -1.0) END AS r
    FROM agg
), fit AS (
    SELECT traffic_source, CAST(n AS BIGINT) AS n, r,
        CASE WHEN r IS NULL THEN NULL WHEN abs(r) >= 1 THEN 0.0
             WHEN (n - 2) % 2 = 0 THEN 1 - abs(r) * coalesce(list_sum(list_transform(range(CAST((n - 2) // 2 AS BIGINT)),
                  lambda k: exp(k * ln(1 - r * r) + lgamma(2 * k + 1) - 2 * lgamma(k + 1) - k * ln(4)))), 0)
             ELSE 1 - 2 / pi() * (asin(abs(r)) + abs(r) * sqrt(1 - r * r) * coalesce(list_sum(list_transform(
                  range(CAST((n - 2) // 2 AS BIGINT)),
                  lambda k: exp(k * ln(1 - r * r) + k * ln(4) + 2 * lgamma(k + 1) - lgamma(2 * k + 2)))), 0)) END AS p
    FROM rr
)
SELECT traffic_source, n, CAST(round(r, 4) AS DOUBLE) AS r_rounded, CAST(round(p, 4) AS DOUBLE) AS p_rounded,
       coalesce(p < 0.05, false) AS significant,
       CAST(row_number() OVER (ORDER BY p ASC NULLS LAST, traffic_source) AS INTEGER) AS rank
FROM fit

, n AS (
    SELECT store_id, date,
           revenue / avg(revenue) OVER (PARTITION BY store_id, year(date)) AS rn,
           cogs / avg(cogs) OVER (PARTITION BY store_id, year(date)) AS cn
    FROM store_series
), days AS (
    SELECT store_id, date FROM store_series
    UNION
    SELECT s.store_id, CAST(d.date AS DATE) FROM (SELECT DISTINCT store_id FROM store_daily) s,
        range(DATE '2023-01-01', DATE '2024-07-02', INTERVAL 1 DAY) d(date)
)
SELECT d.store_id, d.date,
       coalesce(a.rn, 1.0) AS revenue_lag_364, coalesce(b.rn, 1.0) AS revenue_lag_371, coalesce(c.rn, 1.0) AS revenue_lag_728,
       coalesce(a.cn, 1.0) AS cogs_lag_364, coalesce(b.cn, 1.0) AS cogs_lag_371, coalesce(c.cn, 1.0) AS cogs_lag_728
FROM days d
LEFT JOIN n a ON a.store_id = d.store_id AND a.date = d.date - INTERVAL 364 DAY
LEFT JOIN n b ON b.store_id = d.store_id AND b.date = d.date - INTERVAL 371 DAY
LEFT JOIN n c ON c.store_id = d.store_id AND c.date = d.date - INTERVAL 728 DAY

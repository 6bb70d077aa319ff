, n AS (
    SELECT s.store_id, s.date, CAST(isodow(s.date) - 1 AS INTEGER) AS wd,
           s.revenue / avg(s.revenue) OVER (PARTITION BY s.store_id, year(s.date)) AS norm,
           CAST(date_diff('day', h.holiday_date, s.date) AS INTEGER) AS tet
    FROM store_series s LEFT JOIN holiday_calendar h ON h.year = year(s.date)
    WHERE s.revenue IS NOT NULL
), tf AS (
    SELECT store_id, tet, avg(norm) AS f FROM n WHERE tet BETWEEN -25 AND 20 GROUP BY 1, 2
), n2 AS (SELECT n.*, coalesce(tf.f, 1.0) AS tf1 FROM n LEFT JOIN tf USING (store_id, tet)),
df AS (SELECT store_id, wd, avg(norm / tf1) AS f FROM n2 GROUP BY 1, 2),
n3 AS (SELECT n2.*, df.f AS df1 FROM n2 LEFT JOIN df USING (store_id, wd)),
md AS (
    SELECT store_id, CAST(month(date) AS INTEGER) AS m, CAST(day(date) AS INTEGER) AS d,
           avg(norm / (tf1 * df1)) AS f
    FROM n3 GROUP BY 1, 2, 3
),
ln AS (
    SELECT store_id, date,
           revenue / avg(revenue) OVER (PARTITION BY store_id, year(date)) AS rn,
           cogs / avg(cogs) OVER (PARTITION BY store_id, year(date)) AS cn
    FROM store_series
), days AS (
    SELECT store_id, date FROM store_series
    UNION
    SELECT s.store_id, CAST(d.date AS DATE) FROM (SELECT DISTINCT store_id FROM store_daily) s,
        range(DATE '2023-01-01', DATE '2024-07-02', INTERVAL 1 DAY) d(date)
),
lagv AS (
SELECT d.store_id, d.date,
       coalesce(a.rn, 1.0) AS revenue_lag_364, coalesce(b.rn, 1.0) AS revenue_lag_371, coalesce(c.rn, 1.0) AS revenue_lag_728,
       coalesce(a.cn, 1.0) AS cogs_lag_364, coalesce(b.cn, 1.0) AS cogs_lag_371, coalesce(c.cn, 1.0) AS cogs_lag_728
FROM days d
LEFT JOIN ln a ON a.store_id = d.store_id AND a.date = d.date - INTERVAL 364 DAY
LEFT JOIN ln b ON b.store_id = d.store_id AND b.date = d.date - INTERVAL 371 DAY
LEFT JOIN ln c ON c.store_id = d.store_id AND c.date = d.date - INTERVAL 728 DAY
), last AS (SELECT store_id, max(date) AS last FROM store_series GROUP BY store_id),
promo AS (
    SELECT DISTINCT month(start_date) AS m, d.day
    FROM promotions, range(1, 32) d(day)
    WHERE day(start_date) <= d.day AND d.day <= day(end_date)
), base AS (
    SELECT d.store_id, d.date, s.revenue, s.cogs, d.date <= last.last AS is_history
    FROM days d LEFT JOIN store_series s ON s.store_id = d.store_id AND s.date = d.date
    JOIN last ON last.store_id = d.store_id
), cal AS (
    SELECT b.*, CAST(year(b.date) AS INTEGER) AS year, CAST(month(b.date) AS INTEGER) AS month,
           CAST(day(b.date) AS INTEGER) AS day, CAST(isodow(b.date) - 1 AS INTEGER) AS weekday,
           CAST(date_diff('day', h.holiday_date, b.date) AS INTEGER) AS tet
    FROM base b LEFT JOIN holiday_calendar h ON h.year = year(b.date)
)
SELECT c.store_id, c.date, c.is_history, c.revenue, c.cogs, c.tet, CAST(c.year - 2012 AS INTEGER) AS yr,
       CAST(CASE WHEN p.m IS NOT NULL THEN 1 ELSE 0 END AS INTEGER) AS is_promo,
       coalesce(tf.f, 1.0) AS tf, coalesce(df.f, 1.0) AS df, coalesce(md.f, 1.0) AS mf,
       CAST(least(c.day - 1, 32 - c.day) AS INTEGER) AS d1, CAST(abs(c.day - 15) AS INTEGER) AS d15,
       least(c.day - 1, 32 - c.day) * (c.weekday + 1) / 7.0 AS payday_dow,
       sin(2 * pi() * c.month / 12) AS m_s, cos(2 * pi() * c.month / 12) AS m_c,
       sin(2 * pi() * c.weekday / 7) AS dw_s, cos(2 * pi() * c.weekday / 7) AS dw_c,
       sin(2 * pi() * c.day / 31) AS dm_s, cos(2 * pi() * c.day / 31) AS dm_c,
       g.revenue_lag_364, g.revenue_lag_371, g.revenue_lag_728, g.cogs_lag_364, g.cogs_lag_371, g.cogs_lag_728
FROM cal c
LEFT JOIN promo p ON p.m = c.month AND p.day = c.day
LEFT JOIN tf ON tf.store_id = c.store_id AND tf.tet = c.tet
LEFT JOIN df ON df.store_id = c.store_id AND df.wd = c.weekday
LEFT JOIN md ON md.store_id = c.store_id AND md.m = c.month AND md.d = c.day
LEFT JOIN lagv g ON g.store_id = c.store_id AND g.date = c.date

, l AS (
    SELECT store_id, 'revenue' AS measure, date, revenue AS value FROM store_series WHERE revenue IS NOT NULL
    UNION ALL SELECT store_id, 'cogs', date, cogs FROM store_series WHERE cogs IS NOT NULL
), lastyear AS (SELECT store_id, max(year(date)) AS last FROM store_series GROUP BY store_id),
n AS (
    SELECT l.store_id, l.measure, l.date, CAST(isodow(l.date) - 1 AS INTEGER) AS wd,
           l.value / avg(l.value) OVER (PARTITION BY l.store_id, l.measure, year(l.date)) AS norm,
           pow(0.9, ly.last - year(l.date)) AS w,
           CAST(date_diff('day', h.holiday_date, l.date) AS INTEGER) AS tet
    FROM l JOIN lastyear ly USING (store_id) LEFT JOIN holiday_calendar h ON h.year = year(l.date)
), wraw AS (
    SELECT store_id, measure, wd, sum(norm * w) / sum(w) AS raw FROM n GROUP BY 1, 2, 3
), wdf AS (
    SELECT store_id, measure, wd, raw / avg(raw) OVER (PARTITION BY store_id, measure) AS f FROM wraw
), n2 AS (SELECT n.*, wdf.f AS wdf FROM n LEFT JOIN wdf USING (store_id, measure, wd)),
tf AS (
    SELECT store_id, measure, tet, sum(norm / wdf * w) / sum(w) AS f FROM n2
    WHERE tet BETWEEN -20 AND 20 GROUP BY 1, 2, 3
), n3 AS (SELECT n2.*, coalesce(tf.f, 1.0) AS tf1 FROM n2 LEFT JOIN tf USING (store_id, measure, tet)),
md AS (
    SELECT store_id, measure, CAST(month(date) AS INTEGER) AS m, CAST(day(date) AS INTEGER) AS d,
           sum(norm / (wdf * tf1) * w) / sum(w) AS f
    FROM n3 GROUP BY 1, 2, 3, 4
),
fac AS (
    SELECT store_id, measure, 'weekday' AS kind, wd AS k1, CAST(NULL AS INTEGER) AS k2, f AS factor FROM wdf
    UNION ALL SELECT store_id, measure, 'tet', tet, NULL, f FROM tf
    UNION ALL SELECT store_id, measure, 'month_day', m, d, f FROM md
), yt AS (SELECT store_id, measure, year(date) AS year, sum(value) AS total FROM l GROUP BY 1, 2, 3),
yr AS (SELECT *, total / lag(total) OVER (PARTITION BY store_id, measure ORDER BY year) AS ratio FROM yt),
g AS (
    SELECT store_id, measure, CASE WHEN count(ratio) >= 1 THEN pow(product(ratio), 1.0 / 10) END AS growth,
           sum(total) FILTER (WHERE year = 2022) / 365.0 AS base_daily
    FROM yr GROUP BY 1, 2
), hz AS (
    SELECT s.store_id, CAST(d.date AS DATE) AS date FROM (SELECT DISTINCT store_id FROM store_daily) s,
        range(DATE '2023-01-01', DATE '2024-07-02', INTERVAL 1 DAY) d(date)
), hm AS (
    SELECT hz.store_id, hz.date, ms.measure, CAST(isodow(hz.date) - 1 AS INTEGER) AS wd,
           CAST(date_diff('day', h.holiday_date, hz.date) AS INTEGER) AS tet
    FROM hz CROSS JOIN (VALUES ('revenue'), ('cogs')) ms(measure)
    LEFT JOIN holiday_calendar h ON h.year = year(hz.date)
), v AS (
    SELECT hm.store_id, hm.date, hm.measure,
           g.base_daily * pow(g.growth * 1.12, year(hm.date) - 2022) * fw.factor
               * coalesce(ft.factor, 1.0) * coalesce(fm.factor, 1.0) AS anchor
    FROM hm LEFT JOIN g USING (store_id, measure)
    LEFT JOIN fac fw ON fw.store_id = hm.store_id AND fw.measure = hm.measure AND fw.kind = 'weekday' AND fw.k1 = hm.wd
    LEFT JOIN fac ft ON ft.store_id = hm.store_id AND ft.measure = hm.measure AND ft.kind = 'tet' AND ft.k1 = hm.tet
    LEFT JOIN fac fm ON fm.store_id = hm.store_id AND fm.measure = hm.measure AND fm.kind = 'month_day'
        AND fm.k1 = month(hm.date) AND fm.k2 = day(hm.date)
)
SELECT store_id, date, max(anchor) FILTER (WHERE measure = 'revenue') AS revenue_anchor,
       max(anchor) FILTER (WHERE measure = 'cogs') AS cogs_anchor
FROM v GROUP BY store_id, date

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
)
SELECT store_id, measure, 'weekday' AS kind, wd AS k1, CAST(NULL AS INTEGER) AS k2, f AS factor FROM wdf
UNION ALL SELECT store_id, measure, 'tet', tet, NULL, f FROM tf
UNION ALL SELECT store_id, measure, 'month_day', m, d, f FROM md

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
)
SELECT store_id, 'tet' AS kind, tet AS k1, CAST(NULL AS INTEGER) AS k2, f AS factor FROM tf
UNION ALL SELECT store_id, 'weekday', wd, NULL, f FROM df
UNION ALL SELECT store_id, 'month_day', m, d, f FROM md

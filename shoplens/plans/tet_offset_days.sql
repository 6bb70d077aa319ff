, days AS (
    SELECT CAST(d.date AS DATE) AS date
    FROM range((SELECT min(date) FROM store_daily), DATE '2024-07-02', INTERVAL 1 DAY) d(date)
)
SELECT days.date, CAST(date_diff('day', h.holiday_date, days.date) AS INTEGER) AS tet_offset
FROM days LEFT JOIN holiday_calendar h ON h.year = year(days.date)

, days AS (
    SELECT CAST(d.date AS DATE) AS date
    FROM range((SELECT min(date) FROM store_daily), DATE '2024-07-02', INTERVAL 1 DAY) d(date)
)
SELECT days.date, CAST(EXISTS (
    SELECT 1 FROM promotions p
    WHERE month(p.start_date) = month(days.date)
      AND day(p.start_date) <= day(days.date) AND day(days.date) <= day(p.end_date)) AS INTEGER) AS is_promo
FROM days

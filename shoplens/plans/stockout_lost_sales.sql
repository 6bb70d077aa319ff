, months AS (
    SELECT i.*, price, day(last_day(make_date(i.year, i.month, 1))) AS days
    FROM inv i JOIN products USING (product_id)
),
rated AS (
    SELECT *, CASE WHEN stockout_days BETWEEN 1 AND days - 1
                   THEN CAST(units_sold AS DOUBLE) * stockout_days / (days - stockout_days) ELSE 0 END AS lost FROM months
)
SELECT category, year, month, coalesce(sum(units_sold * price), 0.0) AS sold_revenue, sum(lost) AS lost_units,
       sum(lost * price) AS lost_revenue, sum(CASE WHEN overstock_flag = 1 THEN lost * price ELSE 0 END) AS phantom_revenue,
       count(*) FILTER (stockout_days >= days) AS unmeasured,
       100.0 * sum(lost * price) / nullif(sum(units_sold * price) + sum(lost * price), 0) AS lost_pct
FROM rated GROUP BY category, year, month

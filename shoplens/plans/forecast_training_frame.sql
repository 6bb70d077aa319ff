SELECT store_id, date, CAST(year(date) AS INTEGER) AS year,
       revenue / avg(revenue) OVER (PARTITION BY store_id, year(date)) AS revenue_label,
       cogs / avg(cogs) OVER (PARTITION BY store_id, year(date)) AS cogs_label,
       year(date) = 2022 AS is_validation
FROM store_series

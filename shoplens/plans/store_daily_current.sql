SELECT store_id, date, revenue, cogs, reported_at FROM store_series

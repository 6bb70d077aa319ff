SELECT product_id, snapshot_date, category, stock_on_hand, stockout_days, overstock_flag
FROM inv WHERE stock_on_hand > 0 AND stockout_days > 15

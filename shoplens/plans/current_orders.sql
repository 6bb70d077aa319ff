SELECT * FROM cur_orders

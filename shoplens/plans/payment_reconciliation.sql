, goods AS (
    SELECT order_id, coalesce(sum(unit_price * quantity - discount_amount), 0) AS goods_value,
           bool_or(unit_price IS NULL OR quantity IS NULL OR discount_amount IS NULL) AS bad
    FROM typed_lines GROUP BY order_id
),
pay AS (SELECT order_id, coalesce(sum(payment_value), 0) AS paid, bool_or(payment_value IS NULL) AS bad FROM order_payments GROUP BY order_id),
back AS (SELECT order_id, coalesce(sum(refund_amount), 0) AS refunded, bool_or(refund_amount IS NULL) AS bad FROM order_returns GROUP BY order_id),
ids AS (
    SELECT order_id FROM shop_orders UNION SELECT order_id FROM order_lines
    UNION SELECT order_id FROM order_payments UNION SELECT order_id FROM order_returns
),
totals AS (
    SELECT i.order_id, o.order_status, coalesce(goods_value, 0.0) AS goods_value, coalesce(paid, 0.0) AS paid,
           coalesce(refunded, 0.0) AS refunded,
           coalesce(goods.bad, false) OR coalesce(pay.bad, false) OR coalesce(back.bad, false) AS bad
    FROM ids i LEFT JOIN cur_orders o USING (order_id) LEFT JOIN goods USING (order_id)
    LEFT JOIN pay USING (order_id) LEFT JOIN back USING (order_id)
)
SELECT order_id, order_status, goods_value, paid, refunded,
       CASE WHEN order_status IS NULL THEN 'unknown_order' WHEN bad THEN 'unreadable'
            WHEN refunded > paid + 1 THEN 'over_refunded'
            WHEN order_status = 'cancelled' THEN CASE WHEN paid > refunded + 1 THEN 'refund_due' ELSE 'settled' END
            WHEN paid > goods_value + 1 THEN 'overpaid' WHEN goods_value > paid + 1 THEN 'underpaid' ELSE 'settled' END AS state
FROM totals

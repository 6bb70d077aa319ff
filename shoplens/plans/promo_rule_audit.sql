, lines AS (
    SELECT row_number() OVER () AS line, l.*, unit_price * quantity AS amount, o.order_date, p.category
    FROM typed_lines l JOIN cur_orders o ON o.order_id = l.order_id AND o.order_status = 'delivered'
    LEFT JOIN products p ON p.product_id = l.product_id
),
uses AS (
    SELECT line, promo_id AS used FROM lines WHERE promo_id IS NOT NULL
    UNION SELECT line, promo_id_2 FROM lines WHERE promo_id_2 IS NOT NULL
),
together AS (
    SELECT line, count(*) AS n, bool_or(p.promo_id IS NULL) AS has_unknown, bool_or(coalesce(stackable_flag = 0, false)) AS alone,
           CASE WHEN bool_and(CASE WHEN promo_type = 'fixed' THEN true ELSE amount IS NOT NULL END)
                THEN sum(CASE WHEN promo_type = 'fixed' THEN discount_value ELSE discount_value / 100 * amount END) END AS allowed
    FROM uses JOIN lines USING (line) LEFT JOIN promotions p ON p.promo_id = used GROUP BY line
),
totals AS (SELECT order_id, CASE WHEN count(amount) = count(*) THEN sum(amount) END AS order_amount FROM lines GROUP BY order_id),
judged AS (
    SELECT used, order_id, discount_amount, unnest(list_value(
        CASE WHEN p.promo_id IS NULL THEN 'unknown' END,
        CASE WHEN order_date NOT BETWEEN start_date AND end_date THEN 'dates' END,
        CASE WHEN applicable_category <> category THEN 'category' END,
        CASE WHEN order_amount < min_order_value THEN 'min_order' END,
        CASE WHEN p.promo_id IS NOT NULL AND n = 2 AND alone THEN 'stacking' END,
        CASE WHEN NOT has_unknown AND discount_amount > allowed + 1 THEN 'amount' END)) AS rule
    FROM uses JOIN lines USING (line) JOIN together USING (line) JOIN totals USING (order_id) LEFT JOIN promotions p ON p.promo_id = used
)
SELECT used AS promo_id, rule, count(*) AS uses, count(DISTINCT order_id) AS order_count, coalesce(sum(discount_amount), 0.0) AS discount
FROM judged WHERE rule IS NOT NULL GROUP BY ALL

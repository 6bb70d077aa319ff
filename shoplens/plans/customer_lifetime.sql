, o AS (SELECT order_id, customer_id, order_date FROM cur_orders WHERE order_status = 'delivered'),
po AS (
    SELECT order_id, bool_or(promo_id IS NOT NULL) AS has_promo,
           sum(unit_price * quantity - discount_amount) AS spend
    FROM typed_lines GROUP BY order_id
),
j AS (SELECT o.*, po.has_promo, po.spend FROM o LEFT JOIN po USING (order_id)),
f AS (
    SELECT * FROM (
        SELECT customer_id, order_id AS first_order_id, order_date AS first_order_date,
               has_promo AS first_has_promo,
               row_number() OVER (PARTITION BY customer_id ORDER BY order_date, order_id) AS rn
        FROM j) WHERE rn = 1
),
a AS (SELECT customer_id, count(*) AS order_count, coalesce(sum(spend), 0) AS spend FROM j GROUP BY customer_id)
SELECT f.customer_id, first_order_id, first_order_date, first_has_promo, order_count, spend
FROM f JOIN a USING (customer_id)

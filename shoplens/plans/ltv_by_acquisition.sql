, o AS (SELECT order_id, customer_id, order_date FROM cur_orders WHERE order_status = 'delivered'),
po AS (
    SELECT order_id, bool_or(promo_id IS NOT NULL) AS has_promo,
           sum(unit_price * quantity - discount_amount) AS spend
    FROM typed_lines GROUP BY order_id
),
j AS (SELECT o.*, po.has_promo, po.spend FROM o LEFT JOIN po USING (order_id)),
f AS (
    SELECT * FROM (
        SELECT customer_id, has_promo AS first_has_promo,
               row_number() OVER (PARTITION BY customer_id ORDER BY order_date, order_id) AS rn
        FROM j) WHERE rn = 1
),
a AS (SELECT customer_id, count(*) AS order_count, coalesce(sum(spend), 0) AS spend FROM j GROUP BY customer_id),
life AS (SELECT f.first_has_promo, a.order_count, a.spend FROM f JOIN a USING (customer_id)),
g AS (SELECT * FROM (VALUES (1, 'organic', false), (2, 'promo_acquired', true)) v(group_no, acquisition, promo))
SELECT CAST(g.group_no AS INTEGER) AS group_no, g.acquisition, count(life.first_has_promo) AS customer_count,
       avg(life.order_count) AS avg_orders, avg(life.spend) AS avg_spend
FROM g LEFT JOIN life ON life.first_has_promo = g.promo
GROUP BY g.group_no, g.acquisition ORDER BY g.group_no

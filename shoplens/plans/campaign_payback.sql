, l AS (SELECT * FROM dlines WHERE promo_id IS NOT NULL),
sums AS (
    SELECT promo_id, count(DISTINCT order_id) AS order_count, coalesce(sum(discount_amount), 0) AS discount,
           coalesce(sum(unit_price * quantity), 0) - coalesce(sum(discount_amount), 0) - coalesce(sum(cogs * quantity), 0) AS profit
    FROM l GROUP BY promo_id
),
po AS (SELECT order_id, sum(unit_price * quantity - discount_amount) AS spend FROM typed_lines GROUP BY order_id),
o AS (
    SELECT o.order_id, o.customer_id, coalesce(spend, 0) AS spend,
           row_number() OVER (PARTITION BY customer_id ORDER BY order_date, o.order_id) AS nth
    FROM cur_orders o LEFT JOIN po USING (order_id) WHERE order_status = 'delivered'
),
won AS (SELECT DISTINCT promo_id, customer_id FROM l JOIN o USING (order_id) WHERE nth = 1),
later AS (
    SELECT promo_id, customer_id, count(o.order_id) AS further_orders, coalesce(sum(spend), 0) AS later_spend
    FROM won LEFT JOIN (SELECT * FROM o WHERE nth > 1) o USING (customer_id) GROUP BY promo_id, customer_id
),
customers_won AS (
    SELECT promo_id, count(*) AS new_customers, count(*) FILTER (further_orders > 0) AS repeat_customers,
           sum(later_spend) AS later_spend
    FROM later GROUP BY promo_id
)
SELECT p.promo_id, coalesce(order_count, 0) AS order_count, CAST(coalesce(discount, 0) AS DOUBLE) AS discount,
       CAST(coalesce(profit, 0) AS DOUBLE) AS profit, coalesce(new_customers, 0) AS new_customers,
       coalesce(repeat_customers, 0) AS repeat_customers, CAST(coalesce(later_spend, 0) AS DOUBLE) AS later_spend,
       CASE WHEN new_customers > 0 THEN discount / new_customers END AS discount_per_new_customer
FROM promotions p LEFT JOIN sums USING (promo_id) LEFT JOIN customers_won USING (promo_id)

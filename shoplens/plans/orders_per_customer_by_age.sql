, n AS (SELECT customer_id, count(*) AS n FROM cur_orders GROUP BY customer_id),
t AS (
    SELECT c.age_group, count(*) AS customer_count, CAST(coalesce(sum(n.n), 0) AS BIGINT) AS order_count
    FROM customers c LEFT JOIN n ON n.customer_id = c.customer_id
    WHERE c.age_group IS NOT NULL GROUP BY c.age_group
)
SELECT *, order_count / customer_count AS orders_per_customer,
       CAST(row_number() OVER (ORDER BY order_count / customer_count DESC, age_group) AS INTEGER) AS rank
FROM t

-- Completed orders, buyers and order value per category text.
WITH latest AS (
    SELECT * FROM order_log
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY ingest_ts DESC) = 1
), completed AS (
    SELECT order_id, master_id, CAST(amount AS DECIMAL(18, 2)) AS amount, categories
    FROM latest
    WHERE status = 'completed' AND lower(trim(order_channel)) IN ('android', 'ios', 'desktop', 'mobile', 'offline')
), items AS (
    SELECT DISTINCT order_id, master_id, amount, unnest(categories) AS category_code FROM completed
)
SELECT i.category_code, c.description, c.parent_code, c.is_promo,
       count(*) AS n_orders, count(DISTINCT i.master_id) AS n_customers,
       CAST(coalesce(sum(i.amount), 0) AS DECIMAL(28, 2)) AS order_value
FROM items i LEFT JOIN category_codes c USING (category_code)
WHERE i.category_code IS NOT NULL
GROUP BY ALL

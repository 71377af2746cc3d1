-- Completed offline orders, buyers and revenue per store, listed or not.
WITH latest AS (
    SELECT * FROM order_log
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY ingest_ts DESC) = 1
), sales AS (
    SELECT store_id, count(*) AS n_orders, count(DISTINCT master_id) AS n_customers,
           sum(CAST(amount AS DECIMAL(18, 2))) AS revenue
    FROM latest
    WHERE status = 'completed' AND lower(trim(order_channel)) = 'offline' AND store_id IS NOT NULL
    GROUP BY store_id
)
SELECT coalesce(d.store_id, s.store_id) AS store_id, d.store_code, d.city, d.sales_region, d.store_format,
       d.store_id IS NOT NULL AS in_store_dim,
       coalesce(s.n_orders, 0) AS n_orders, coalesce(s.n_customers, 0) AS n_customers,
       CAST(coalesce(s.revenue, 0) AS DECIMAL(28, 2)) AS revenue,
       CAST(coalesce(s.revenue, 0) AS DOUBLE) / d.floor_area_m2 AS revenue_per_m2
FROM store_dim d FULL OUTER JOIN sales s ON d.store_id = s.store_id

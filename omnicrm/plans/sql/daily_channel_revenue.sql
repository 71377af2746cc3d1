-- Completed orders, distinct buyers, items and revenue per order day and channel,
-- from each order's latest event.
WITH latest AS (
    SELECT * FROM order_log
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY ingest_ts DESC) = 1
), orders AS (
    SELECT master_id, CAST(order_ts AS DATE) AS order_date, item_count,
           CAST(amount AS DECIMAL(18, 2)) AS amount,
           CASE lower(trim(order_channel))
               WHEN 'android' THEN 'Android' WHEN 'ios' THEN 'iOS' WHEN 'desktop' THEN 'Desktop'
               WHEN 'mobile' THEN 'Mobile' WHEN 'offline' THEN 'Offline' END AS order_channel
    FROM latest
    WHERE status = 'completed'
)
SELECT order_date, order_channel, count(*) AS n_orders, count(DISTINCT master_id) AS n_customers,
       CAST(coalesce(sum(item_count), 0) AS BIGINT) AS n_items,
       CAST(coalesce(sum(amount), 0) AS DECIMAL(28, 2)) AS revenue
FROM orders
WHERE order_channel IS NOT NULL
GROUP BY order_date, order_channel

-- Orders by current status per order month and channel.
WITH latest AS (
    SELECT * FROM order_log
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY ingest_ts DESC) = 1
), orders AS (
    SELECT date_trunc('month', CAST(order_ts AS DATE)) AS order_month, status,
           CAST(amount AS DECIMAL(18, 2)) AS amount,
           CASE lower(trim(order_channel))
               WHEN 'android' THEN 'Android' WHEN 'ios' THEN 'iOS' WHEN 'desktop' THEN 'Desktop'
               WHEN 'mobile' THEN 'Mobile' WHEN 'offline' THEN 'Offline' END AS order_channel
    FROM latest
)
SELECT CAST(order_month AS DATE) AS order_month, order_channel, count(*) AS n_orders,
       count(*) FILTER (WHERE status = 'completed') AS n_completed,
       count(*) FILTER (WHERE status = 'returned') AS n_returned,
       count(*) FILTER (WHERE status = 'cancelled') AS n_cancelled,
       (count(*) FILTER (WHERE status = 'returned')) / count(*) AS return_rate,
       CAST(coalesce(sum(amount) FILTER (WHERE status = 'returned'), 0) AS DECIMAL(28, 2)) AS returned_value
FROM orders
WHERE order_channel IS NOT NULL
GROUP BY ALL

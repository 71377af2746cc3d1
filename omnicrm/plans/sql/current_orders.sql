-- The latest event of every order, with its first and last arrival and its
-- number of distinct events.
WITH stats AS (
    SELECT order_id, min(ingest_ts) AS first_ingest_ts, max(ingest_ts) AS last_ingest_ts,
           count(DISTINCT ingest_ts) AS n_events
    FROM order_log GROUP BY order_id
), latest AS (
    SELECT * FROM order_log
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY ingest_ts DESC) = 1
)
SELECT l.order_id, l.master_id,
       CASE lower(trim(l.order_channel))
           WHEN 'android' THEN 'Android' WHEN 'ios' THEN 'iOS' WHEN 'desktop' THEN 'Desktop'
           WHEN 'mobile' THEN 'Mobile' WHEN 'offline' THEN 'Offline' END AS order_channel,
       l.store_id, l.order_ts, CAST(l.order_ts AS DATE) AS order_date, CAST(l.amount AS DECIMAL(18, 2)) AS amount,
       l.item_count, l.categories, l.status, s.first_ingest_ts, s.last_ingest_ts, s.n_events
FROM latest l JOIN stats s USING (order_id)

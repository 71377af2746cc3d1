-- Distinct valid events, normalised, with whether their store is listed.
WITH events AS (
    SELECT DISTINCT ON (order_id, ingest_ts) * EXCLUDE (device_info) FROM order_log
), norm AS (
    SELECT *, CASE lower(trim(order_channel))
                  WHEN 'android' THEN 'Android' WHEN 'ios' THEN 'iOS' WHEN 'desktop' THEN 'Desktop'
                  WHEN 'mobile' THEN 'Mobile' WHEN 'offline' THEN 'Offline' END AS ch
    FROM events
)
SELECT order_id, master_id, ch AS order_channel, ch <> 'Offline' AS is_online, n.store_id,
       CASE WHEN n.store_id IS NULL THEN NULL ELSE n.store_id IN (SELECT store_id FROM store_dim) END AS store_known,
       order_ts, ingest_ts, CAST(amount AS DECIMAL(18, 2)) AS amount, item_count, categories, status
FROM norm n
WHERE ch IS NOT NULL AND amount IS NOT NULL AND amount >= 0 AND item_count >= 1 AND ingest_ts >= order_ts
  AND NOT (ch = 'Offline' AND n.store_id IS NULL)

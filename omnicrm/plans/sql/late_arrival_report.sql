-- Distinct events by kind (an order's first arrival or a later update) and lag bucket.
WITH events AS (
    SELECT DISTINCT order_id, order_ts, ingest_ts FROM order_log
), tagged AS (
    SELECT CASE WHEN ingest_ts = min(ingest_ts) OVER (PARTITION BY order_id) THEN 'first' ELSE 'update' END AS event_kind,
           epoch_us(ingest_ts) - epoch_us(order_ts) AS lag_us
    FROM events
)
SELECT event_kind,
       CASE WHEN lag_us < 0 THEN 'negative'
            WHEN lag_us < 3600000000 THEN 'under_1h'
            WHEN lag_us < 86400000000 THEN '1h_to_1d'
            WHEN lag_us < 604800000000 THEN '1d_to_7d'
            WHEN lag_us < 2592000000000 THEN '7d_to_30d'
            ELSE '30d_plus' END AS lag_bucket,
       count(*) AS n_events, max(lag_us) / 3600000000.0 AS max_lag_hours
FROM tagged
GROUP BY ALL

-- Order counts and spend per customer: the snapshot export against the order log.
WITH snap AS (
    SELECT master_id,
           CAST(sum(CAST(order_num_total_ever_online AS BIGINT) + CAST(order_num_total_ever_offline AS BIGINT)) AS BIGINT) AS o,
           CAST(sum(CAST(customer_value_total_ever_online AS DECIMAL(18, 2))
                    + CAST(customer_value_total_ever_offline AS DECIMAL(18, 2))) AS DECIMAL(18, 2)) AS s
    FROM shopper_snapshot GROUP BY master_id
), latest AS (
    SELECT * FROM order_log
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY ingest_ts DESC) = 1
), log AS (
    SELECT master_id, count(*) AS o, CAST(coalesce(sum(CAST(amount AS DECIMAL(18, 2))), 0) AS DECIMAL(18, 2)) AS s
    FROM latest
    WHERE status = 'completed' AND lower(trim(order_channel)) IN ('android', 'ios', 'desktop', 'mobile', 'offline')
    GROUP BY master_id
)
SELECT coalesce(snap.master_id, log.master_id) AS master_id, snap.master_id IS NOT NULL AS in_snapshot,
       log.master_id IS NOT NULL AS in_orders, snap.o AS snapshot_orders, CAST(log.o AS BIGINT) AS log_orders,
       snap.s AS snapshot_spend, log.s AS log_spend, snap.o - log.o AS order_diff,
       CAST(snap.s - log.s AS DECIMAL(18, 2)) AS spend_diff
FROM snap FULL OUTER JOIN log ON snap.master_id = log.master_id

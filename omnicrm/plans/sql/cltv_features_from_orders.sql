-- Repeat purchase days, weekly recency and age, and the mean value of the
-- purchase days after the first, per customer of the order log.
WITH latest AS (
    SELECT * FROM order_log
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY ingest_ts DESC) = 1
), kept AS (
    SELECT master_id, CAST(order_ts AS DATE) AS d, CAST(amount AS DECIMAL(18, 2)) AS amount
    FROM latest
    WHERE status = 'completed' AND lower(trim(order_channel)) IN ('android', 'ios', 'desktop', 'mobile', 'offline')
), days AS (
    SELECT master_id, d, coalesce(sum(amount), 0) AS v FROM kept GROUP BY master_id, d
), as_of AS (SELECT max(d) + 2 AS a FROM days),
per AS (
    SELECT master_id, count(*) - 1 AS frequency, min(d) AS first_d, max(d) AS last_d,
           sum(v) - arg_min(v, d) AS repeat_value
    FROM days GROUP BY master_id
)
SELECT master_id AS customer_id, CAST(frequency AS BIGINT) AS frequency,
       date_diff('day', first_d, last_d) / 7.0 AS recency_cltv_weekly,
       date_diff('day', first_d, (SELECT a FROM as_of)) / 7.0 AS T_weekly,
       CASE WHEN frequency > 0 THEN CAST(repeat_value AS DOUBLE) / frequency END AS monetary_cltv_avg
FROM per

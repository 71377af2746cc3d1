-- Gaps in days between successive purchase days of repeat customers.
WITH latest AS (
    SELECT * FROM order_log
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY ingest_ts DESC) = 1
), days AS (
    SELECT DISTINCT master_id, CAST(order_ts AS DATE) AS d
    FROM latest
    WHERE status = 'completed' AND lower(trim(order_channel)) IN ('android', 'ios', 'desktop', 'mobile', 'offline')
), gaps AS (
    SELECT master_id, date_diff('day', lag(d) OVER (PARTITION BY master_id ORDER BY d), d) AS gap FROM days
)
SELECT master_id, count(*) AS n_order_days, count(gap) AS n_gaps, CAST(min(gap) AS INTEGER) AS min_gap_days,
       avg(gap) AS mean_gap_days, quantile_cont(gap, 0.5) AS median_gap_days, CAST(max(gap) AS INTEGER) AS max_gap_days
FROM gaps
GROUP BY master_id
HAVING count(*) >= 2

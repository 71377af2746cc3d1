-- Customers of each first-purchase month active in each later month.
WITH latest AS (
    SELECT * FROM order_log
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY ingest_ts DESC) = 1
), active AS (
    SELECT DISTINCT master_id, CAST(date_trunc('month', CAST(order_ts AS DATE)) AS DATE) AS m
    FROM latest
    WHERE status = 'completed' AND lower(trim(order_channel)) IN ('android', 'ios', 'desktop', 'mobile', 'offline')
), cohorts AS (SELECT master_id, min(m) AS cohort_month FROM active GROUP BY master_id),
sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM cohorts GROUP BY cohort_month),
last_month AS (SELECT max(m) AS lm FROM active),
grid AS (
    SELECT s.cohort_month, s.cohort_size, unnest(range(0, CAST(date_diff('month', s.cohort_month, lm) AS BIGINT) + 1)) AS month_offset
    FROM sizes s, last_month
), activity AS (
    SELECT c.cohort_month, date_diff('month', c.cohort_month, a.m) AS month_offset, count(*) AS active_customers
    FROM active a JOIN cohorts c USING (master_id) GROUP BY ALL
)
SELECT g.cohort_month, CAST(g.month_offset AS INTEGER) AS month_offset, g.cohort_size,
       coalesce(a.active_customers, 0) AS active_customers,
       coalesce(a.active_customers, 0) / g.cohort_size AS retention
FROM grid g LEFT JOIN activity a ON a.cohort_month = g.cohort_month AND a.month_offset = g.month_offset

-- Monthly cohort retention per store of each customer's first purchase.
WITH latest AS (
    SELECT * FROM order_log
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY ingest_ts DESC) = 1
), completed AS (
    SELECT order_id, master_id, lower(trim(order_channel)) AS channel, store_id, order_ts,
           CAST(date_trunc('month', CAST(order_ts AS DATE)) AS DATE) AS m
    FROM latest
    WHERE status = 'completed' AND lower(trim(order_channel)) IN ('android', 'ios', 'desktop', 'mobile', 'offline')
), first_purchase AS (
    SELECT * FROM completed
    QUALIFY row_number() OVER (PARTITION BY master_id ORDER BY order_ts, order_id) = 1
), cohorts AS (
    SELECT master_id, store_id AS first_store_id, m AS cohort_month
    FROM first_purchase
    WHERE channel = 'offline' AND store_id IS NOT NULL
), active AS (SELECT DISTINCT master_id, m FROM completed),
sizes AS (SELECT first_store_id, cohort_month, count(*) AS cohort_size FROM cohorts GROUP BY ALL),
last_month AS (SELECT max(m) AS lm FROM completed),
grid AS (
    SELECT s.first_store_id, s.cohort_month, s.cohort_size,
           unnest(range(0, CAST(date_diff('month', s.cohort_month, lm) AS BIGINT) + 1)) AS month_offset
    FROM sizes s, last_month
), activity AS (
    SELECT c.first_store_id, c.cohort_month, date_diff('month', c.cohort_month, a.m) AS month_offset,
           count(*) AS active_customers
    FROM active a JOIN cohorts c USING (master_id) GROUP BY ALL
)
SELECT g.first_store_id, d.store_code, d.city, d.sales_region, d.store_format,
       g.cohort_month, CAST(g.month_offset AS INTEGER) AS month_offset, g.cohort_size,
       coalesce(a.active_customers, 0) AS active_customers,
       coalesce(a.active_customers, 0) / g.cohort_size AS retention
FROM grid g
LEFT JOIN activity a
  ON a.first_store_id = g.first_store_id AND a.cohort_month = g.cohort_month AND a.month_offset = g.month_offset
LEFT JOIN store_dim d ON d.store_id = g.first_store_id

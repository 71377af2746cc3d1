-- The share of customers that ordered again within so many days, those still waiting counted in.
WITH latest AS (
    SELECT * FROM order_log
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY ingest_ts DESC) = 1
), completed AS (
    SELECT order_id, master_id, order_ts, CAST(order_ts AS DATE) AS day, CAST(amount AS DECIMAL(18, 2)) AS amount, lower(trim(order_channel)) AS channel,
           list_distinct(categories) AS codes
    FROM latest
    WHERE status = 'completed' AND lower(trim(order_channel)) IN ('android', 'ios', 'desktop', 'mobile', 'offline')
), days AS (SELECT DISTINCT master_id, day FROM completed), waits AS (
    SELECT CASE WHEN lag(day) OVER w IS NULL THEN 'first' ELSE 'repeat' END AS wait_after, lead(day) OVER w AS next,
           coalesce(lead(day) OVER w, (SELECT max(day) FROM days)) - day AS days
    FROM days WINDOW w AS (PARTITION BY master_id ORDER BY day)
), lengths AS (SELECT DISTINCT wait_after, days FROM waits WHERE next IS NOT NULL), counts AS (
    SELECT l.wait_after, l.days, count(*) AS n_waiting, count(*) FILTER (w.days = l.days AND w.next IS NOT NULL) AS n_returned
    FROM lengths l JOIN waits w ON w.wait_after = l.wait_after AND w.days >= l.days GROUP BY ALL
)
SELECT a.wait_after, a.days::INTEGER AS days, a.n_waiting, a.n_returned, 1 - product(1 - b.n_returned / b.n_waiting) AS share_returned
FROM counts a JOIN counts b ON b.wait_after = a.wait_after AND b.days <= a.days GROUP BY ALL

-- Customers of each first channel that later bought on the other side (online or in a store).
WITH latest AS (
    SELECT * FROM order_log
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY ingest_ts DESC) = 1
), completed AS (
    SELECT order_id, master_id, order_ts, CAST(order_ts AS DATE) AS day, CAST(amount AS DECIMAL(18, 2)) AS amount, lower(trim(order_channel)) AS channel,
           list_distinct(categories) AS codes
    FROM latest
    WHERE status = 'completed' AND lower(trim(order_channel)) IN ('android', 'ios', 'desktop', 'mobile', 'offline')
), firsts AS (
    SELECT master_id, channel, day FROM completed QUALIFY row_number() OVER (PARTITION BY master_id ORDER BY order_ts, order_id) = 1
), per AS (
    SELECT f.master_id, f.channel, coalesce(sum(c.amount), 0)::DOUBLE AS spend,
           min(c.day) FILTER ((c.channel = 'offline') <> (f.channel = 'offline')) - f.day AS wait
    FROM firsts f JOIN completed c USING (master_id) GROUP BY f.master_id, f.channel, f.day
)
SELECT CASE channel WHEN 'ios' THEN 'iOS' ELSE upper(channel[1]) || channel[2:] END AS first_channel,
       count(*) AS n_customers, count(wait) AS n_adopters, count(wait) / count(*) AS adoption_rate, median(wait)::DOUBLE AS median_days_to_adopt,
       avg(spend) FILTER (wait IS NOT NULL) AS mean_spend_adopters, avg(spend) FILTER (wait IS NULL) AS mean_spend_others
FROM per GROUP BY channel

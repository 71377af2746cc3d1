-- The twelve-column customer snapshot rebuilt from each order's latest event.
WITH latest AS (
    SELECT * FROM order_log
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY ingest_ts DESC) = 1
), orders AS (
    SELECT order_id, master_id, order_ts, CAST(order_ts AS DATE) AS d, CAST(amount AS DECIMAL(18, 2)) AS amount, categories,
           CASE lower(trim(order_channel))
               WHEN 'android' THEN 'Android' WHEN 'ios' THEN 'iOS' WHEN 'desktop' THEN 'Desktop'
               WHEN 'mobile' THEN 'Mobile' WHEN 'offline' THEN 'Offline' END AS ch
    FROM latest
    WHERE status = 'completed'
), kept AS (SELECT * FROM orders WHERE ch IS NOT NULL),
per AS (
    SELECT master_id,
           arg_min(ch, (order_ts, order_id)) AS order_channel,
           arg_max(ch, (order_ts, order_id)) AS last_order_channel,
           min(d) AS first_order_date, max(d) AS last_order_date,
           max(d) FILTER (WHERE ch <> 'Offline') AS last_order_date_online,
           max(d) FILTER (WHERE ch = 'Offline') AS last_order_date_offline,
           count(*) FILTER (WHERE ch <> 'Offline') AS order_num_total_ever_online,
           count(*) FILTER (WHERE ch = 'Offline') AS order_num_total_ever_offline,
           CAST(coalesce(sum(amount) FILTER (WHERE ch = 'Offline'), 0) AS DECIMAL(18, 2)) AS customer_value_total_ever_offline,
           CAST(coalesce(sum(amount) FILTER (WHERE ch <> 'Offline'), 0) AS DECIMAL(18, 2)) AS customer_value_total_ever_online
    FROM kept GROUP BY master_id
), codes AS (
    SELECT k.master_id, list_sort(list_distinct(flatten(list(k.categories)))) AS c
    FROM kept k JOIN per p USING (master_id)
    WHERE k.d > p.last_order_date - 365
    GROUP BY k.master_id
)
SELECT p.*, '[' || array_to_string(coalesce(list_filter(c.c, lambda x: x IS NOT NULL), []), ', ') || ']' AS interested_in_categories_12
FROM per p LEFT JOIN codes c USING (master_id)

-- The valid snapshot rows, typed: dates parsed, whole counts, two-decimal spends.
WITH typed AS (
    SELECT *,
           CASE WHEN trim(coalesce(first_order_date, '')) = '' THEN NULL
                ELSE CAST(try_strptime(trim(first_order_date), '%Y-%m-%d') AS DATE) END AS f_d,
           CASE WHEN trim(coalesce(last_order_date, '')) = '' THEN NULL
                ELSE CAST(try_strptime(trim(last_order_date), '%Y-%m-%d') AS DATE) END AS l_d,
           CASE WHEN trim(coalesce(last_order_date_online, '')) = '' THEN NULL
                ELSE CAST(try_strptime(trim(last_order_date_online), '%Y-%m-%d') AS DATE) END AS on_d,
           CASE WHEN trim(coalesce(last_order_date_offline, '')) = '' THEN NULL
                ELSE CAST(try_strptime(trim(last_order_date_offline), '%Y-%m-%d') AS DATE) END AS off_d
    FROM shopper_snapshot
)
SELECT master_id, order_channel, last_order_channel, f_d AS first_order_date, l_d AS last_order_date,
       on_d AS last_order_date_online, off_d AS last_order_date_offline,
       CAST(order_num_total_ever_online AS BIGINT) AS order_num_total_ever_online,
       CAST(order_num_total_ever_offline AS BIGINT) AS order_num_total_ever_offline,
       CAST(customer_value_total_ever_offline AS DECIMAL(18, 2)) AS customer_value_total_ever_offline,
       CAST(customer_value_total_ever_online AS DECIMAL(18, 2)) AS customer_value_total_ever_online,
       interested_in_categories_12
FROM typed
WHERE f_d IS NOT NULL AND l_d IS NOT NULL
  AND (trim(coalesce(last_order_date_online, '')) = '' OR on_d IS NOT NULL)
  AND (trim(coalesce(last_order_date_offline, '')) = '' OR off_d IS NOT NULL)
  AND order_num_total_ever_online >= 0 AND order_num_total_ever_online = floor(order_num_total_ever_online)
  AND order_num_total_ever_offline >= 0 AND order_num_total_ever_offline = floor(order_num_total_ever_offline)
  AND customer_value_total_ever_offline >= 0 AND customer_value_total_ever_online >= 0
  AND l_d >= f_d

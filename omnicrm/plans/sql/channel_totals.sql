-- Total orders and spend of every snapshot row the loader keeps.
SELECT master_id,
       CAST(order_num_total_ever_online AS BIGINT) + CAST(order_num_total_ever_offline AS BIGINT) AS order_num_total,
       CAST(customer_value_total_ever_online AS DECIMAL(18, 2))
         + CAST(customer_value_total_ever_offline AS DECIMAL(18, 2)) AS customer_value_total
FROM shopper_snapshot
WHERE try_strptime(trim(first_order_date), '%Y-%m-%d') IS NOT NULL
  AND try_strptime(trim(last_order_date), '%Y-%m-%d') IS NOT NULL
  AND (trim(coalesce(last_order_date_online, '')) = '' OR try_strptime(trim(last_order_date_online), '%Y-%m-%d') IS NOT NULL)
  AND (trim(coalesce(last_order_date_offline, '')) = '' OR try_strptime(trim(last_order_date_offline), '%Y-%m-%d') IS NOT NULL)
  AND order_num_total_ever_online >= 0 AND order_num_total_ever_online = floor(order_num_total_ever_online)
  AND order_num_total_ever_offline >= 0 AND order_num_total_ever_offline = floor(order_num_total_ever_offline)
  AND customer_value_total_ever_offline >= 0 AND customer_value_total_ever_online >= 0
  AND strptime(trim(last_order_date), '%Y-%m-%d') >= strptime(trim(first_order_date), '%Y-%m-%d')

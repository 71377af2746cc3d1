-- Customer key, totals and order dates of every prepared snapshot row.
SELECT master_id AS customer_id,
       CAST(order_num_total_ever_online AS BIGINT) + CAST(order_num_total_ever_offline AS BIGINT) AS frequency,
       CAST(customer_value_total_ever_online AS DECIMAL(18, 2))
         + CAST(customer_value_total_ever_offline AS DECIMAL(18, 2)) AS monetary,
       CAST(strptime(trim(last_order_date), '%Y-%m-%d') AS DATE) AS last_order_date,
       CAST(strptime(trim(first_order_date), '%Y-%m-%d') AS DATE) AS first_order_date
FROM shopper_snapshot

-- Rows, total orders and total spend per first-order channel text.
SELECT order_channel,
       count(*) AS customer_count,
       CAST(sum(CAST(order_num_total_ever_online AS BIGINT) + CAST(order_num_total_ever_offline AS BIGINT)) AS BIGINT)
         AS order_num_total,
       CAST(sum(CAST(customer_value_total_ever_online AS DECIMAL(18, 2))
                + CAST(customer_value_total_ever_offline AS DECIMAL(18, 2))) AS DECIMAL(28, 2)) AS customer_value_total
FROM shopper_snapshot
WHERE order_channel IS NOT NULL
GROUP BY order_channel

-- The ten snapshot rows with the most orders, ties by id.
SELECT CAST(row_number() OVER (ORDER BY order_num_total DESC, master_id) AS INTEGER) AS rank, *
FROM (
    SELECT master_id, order_channel, last_order_channel, first_order_date, last_order_date,
           CAST(order_num_total_ever_online AS BIGINT) + CAST(order_num_total_ever_offline AS BIGINT) AS order_num_total,
           CAST(customer_value_total_ever_online AS DECIMAL(18, 2))
             + CAST(customer_value_total_ever_offline AS DECIMAL(18, 2)) AS customer_value_total,
           interested_in_categories_12
    FROM shopper_snapshot
)
QUALIFY rank <= 10

-- Stored nulls per column of the snapshot export.
UNPIVOT (
    SELECT count(*) FILTER (WHERE master_id IS NULL) AS master_id,
           count(*) FILTER (WHERE order_channel IS NULL) AS order_channel,
           count(*) FILTER (WHERE last_order_channel IS NULL) AS last_order_channel,
           count(*) FILTER (WHERE first_order_date IS NULL) AS first_order_date,
           count(*) FILTER (WHERE last_order_date IS NULL) AS last_order_date,
           count(*) FILTER (WHERE last_order_date_online IS NULL) AS last_order_date_online,
           count(*) FILTER (WHERE last_order_date_offline IS NULL) AS last_order_date_offline,
           count(*) FILTER (WHERE order_num_total_ever_online IS NULL) AS order_num_total_ever_online,
           count(*) FILTER (WHERE order_num_total_ever_offline IS NULL) AS order_num_total_ever_offline,
           count(*) FILTER (WHERE customer_value_total_ever_offline IS NULL) AS customer_value_total_ever_offline,
           count(*) FILTER (WHERE customer_value_total_ever_online IS NULL) AS customer_value_total_ever_online,
           count(*) FILTER (WHERE interested_in_categories_12 IS NULL) AS interested_in_categories_12
    FROM shopper_snapshot
) ON COLUMNS(*) INTO NAME column_name VALUE null_count

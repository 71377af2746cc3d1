-- Distinct snapshot rows with their copy count, flagging ids exported with
-- different figures.
WITH d AS (
    SELECT master_id, order_channel, last_order_channel, first_order_date, last_order_date, last_order_date_online,
           last_order_date_offline, order_num_total_ever_online, order_num_total_ever_offline,
           customer_value_total_ever_offline, customer_value_total_ever_online, interested_in_categories_12,
           count(*) AS n_copies
    FROM shopper_snapshot GROUP BY ALL
)
SELECT *, count(*) OVER (PARTITION BY master_id) > 1 AS has_conflict FROM d

-- 1st and 99th percentiles of each count and spend column and the fences
-- 1.5 times their distance beyond them.
WITH q AS (
    SELECT 'order_num_total_ever_online' AS column_name,
           quantile_cont(order_num_total_ever_online, [0.01, 0.99]) AS qs FROM shopper_snapshot
    UNION ALL
    SELECT 'order_num_total_ever_offline', quantile_cont(order_num_total_ever_offline, [0.01, 0.99]) FROM shopper_snapshot
    UNION ALL
    SELECT 'customer_value_total_ever_offline', quantile_cont(customer_value_total_ever_offline, [0.01, 0.99])
    FROM shopper_snapshot
    UNION ALL
    SELECT 'customer_value_total_ever_online', quantile_cont(customer_value_total_ever_online, [0.01, 0.99])
    FROM shopper_snapshot
)
SELECT column_name, qs[1] AS q_low, qs[2] AS q_high,
       qs[1] - 1.5 * (qs[2] - qs[1]) AS low_fence, qs[2] + 1.5 * (qs[2] - qs[1]) AS up_fence
FROM q

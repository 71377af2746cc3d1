-- Every snapshot row with counts and spends outside their fences replaced by
-- the fence rounded half to even.
WITH q AS (
    SELECT quantile_cont(order_num_total_ever_online, [0.01, 0.99]) AS a,
           quantile_cont(order_num_total_ever_offline, [0.01, 0.99]) AS b,
           quantile_cont(customer_value_total_ever_offline, [0.01, 0.99]) AS c,
           quantile_cont(customer_value_total_ever_online, [0.01, 0.99]) AS d
    FROM shopper_snapshot
), f AS (
    SELECT a[1] - 1.5 * (a[2] - a[1]) AS a_lo, a[2] + 1.5 * (a[2] - a[1]) AS a_hi,
           b[1] - 1.5 * (b[2] - b[1]) AS b_lo, b[2] + 1.5 * (b[2] - b[1]) AS b_hi,
           c[1] - 1.5 * (c[2] - c[1]) AS c_lo, c[2] + 1.5 * (c[2] - c[1]) AS c_hi,
           d[1] - 1.5 * (d[2] - d[1]) AS d_lo, d[2] + 1.5 * (d[2] - d[1]) AS d_hi
    FROM q
)
SELECT master_id, order_channel, last_order_channel, first_order_date, last_order_date,
       last_order_date_online, last_order_date_offline,
       CASE WHEN order_num_total_ever_online < a_lo THEN round_even(a_lo, 0)
            WHEN order_num_total_ever_online > a_hi THEN round_even(a_hi, 0)
            ELSE order_num_total_ever_online END AS order_num_total_ever_online,
       CASE WHEN order_num_total_ever_offline < b_lo THEN round_even(b_lo, 0)
            WHEN order_num_total_ever_offline > b_hi THEN round_even(b_hi, 0)
            ELSE order_num_total_ever_offline END AS order_num_total_ever_offline,
       CASE WHEN customer_value_total_ever_offline < c_lo THEN round_even(c_lo, 0)
            WHEN customer_value_total_ever_offline > c_hi THEN round_even(c_hi, 0)
            ELSE customer_value_total_ever_offline END AS customer_value_total_ever_offline,
       CASE WHEN customer_value_total_ever_online < d_lo THEN round_even(d_lo, 0)
            WHEN customer_value_total_ever_online > d_hi THEN round_even(d_hi, 0)
            ELSE customer_value_total_ever_online END AS customer_value_total_ever_online,
       interested_in_categories_12
FROM shopper_snapshot, f

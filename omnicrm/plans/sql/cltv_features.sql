-- Lifetime-value features per customer from the outlier-capped snapshot.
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
), capped AS (
    SELECT master_id,
           CAST(strptime(trim(first_order_date), '%Y-%m-%d') AS DATE) AS first_d,
           CAST(strptime(trim(last_order_date), '%Y-%m-%d') AS DATE) AS last_d,
           CAST(CASE WHEN order_num_total_ever_online < a_lo THEN round_even(a_lo, 0)
                     WHEN order_num_total_ever_online > a_hi THEN round_even(a_hi, 0)
                     ELSE order_num_total_ever_online END AS BIGINT)
         + CAST(CASE WHEN order_num_total_ever_offline < b_lo THEN round_even(b_lo, 0)
                     WHEN order_num_total_ever_offline > b_hi THEN round_even(b_hi, 0)
                     ELSE order_num_total_ever_offline END AS BIGINT) AS orders,
           CAST(CASE WHEN customer_value_total_ever_offline < c_lo THEN round_even(c_lo, 0)
                     WHEN customer_value_total_ever_offline > c_hi THEN round_even(c_hi, 0)
                     ELSE customer_value_total_ever_offline END AS DECIMAL(18, 2))
         + CAST(CASE WHEN customer_value_total_ever_online < d_lo THEN round_even(d_lo, 0)
                     WHEN customer_value_total_ever_online > d_hi THEN round_even(d_hi, 0)
                     ELSE customer_value_total_ever_online END AS DECIMAL(18, 2)) AS spend
    FROM shopper_snapshot, f
), as_of AS (SELECT max(last_d) + 2 AS d FROM capped)
SELECT master_id AS customer_id,
       CAST(sum(orders) AS BIGINT) AS frequency,
       date_diff('day', min(first_d), max(last_d)) / 7.0 AS recency_cltv_weekly,
       date_diff('day', min(first_d), (SELECT d FROM as_of)) / 7.0 AS T_weekly,
       CASE WHEN sum(orders) <> 0 THEN CAST(sum(spend) AS DOUBLE) / sum(orders) END AS monetary_cltv_avg
FROM capped
GROUP BY master_id

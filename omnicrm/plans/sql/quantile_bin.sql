-- Spend quintile bin and label of every customer.
WITH rows AS (
    SELECT master_id,
           CAST(strptime(trim(last_order_date), '%Y-%m-%d') AS DATE) AS last_order_date,
           CAST(order_num_total_ever_online AS BIGINT) + CAST(order_num_total_ever_offline AS BIGINT) AS orders,
           CAST(customer_value_total_ever_online AS DECIMAL(18, 2))
             + CAST(customer_value_total_ever_offline AS DECIMAL(18, 2)) AS spend
    FROM shopper_snapshot
), as_of AS (SELECT max(last_order_date) + 2 AS d FROM rows),
metrics AS (
    SELECT master_id AS customer_id,
           CAST(date_diff('day', max(last_order_date), (SELECT d FROM as_of)) AS INTEGER) AS recency,
           CAST(sum(orders) AS BIGINT) AS frequency,
           CAST(sum(spend) AS DECIMAL(18, 2)) AS monetary
    FROM rows
    GROUP BY master_id
), e AS (SELECT quantile_cont(CAST(monetary AS DOUBLE), [0.2, 0.4, 0.6, 0.8]) AS m FROM metrics)
SELECT customer_id, CAST(monetary AS DOUBLE) AS value,
       CAST(1 + (CAST(monetary AS DOUBLE) > m[1])::INTEGER + (CAST(monetary AS DOUBLE) > m[2])::INTEGER
              + (CAST(monetary AS DOUBLE) > m[3])::INTEGER + (CAST(monetary AS DOUBLE) > m[4])::INTEGER AS INTEGER) AS bin,
       CAST(1 + (CAST(monetary AS DOUBLE) > m[1])::INTEGER + (CAST(monetary AS DOUBLE) > m[2])::INTEGER
              + (CAST(monetary AS DOUBLE) > m[3])::INTEGER + (CAST(monetary AS DOUBLE) > m[4])::INTEGER AS VARCHAR) AS label
FROM metrics, e

-- Global rank of every customer by frequency, ties by id.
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
)
SELECT customer_id, CAST(frequency AS DOUBLE) AS value,
       row_number() OVER (ORDER BY frequency NULLS LAST, customer_id) AS rank
FROM metrics

-- Segment of every customer's recency-frequency code.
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
), edges AS (
    SELECT quantile_cont(recency, [0.2, 0.4, 0.6, 0.8]) AS r,
           quantile_cont(CAST(monetary AS DOUBLE), [0.2, 0.4, 0.6, 0.8]) AS m,
           count(*) AS n
    FROM metrics
), ranked AS (
    SELECT metrics.*, row_number() OVER (ORDER BY frequency, customer_id) AS k FROM metrics
), scored AS (
    SELECT customer_id, recency, frequency, monetary,
           CAST(5 - (recency > r[1])::INTEGER - (recency > r[2])::INTEGER
                  - (recency > r[3])::INTEGER - (recency > r[4])::INTEGER AS INTEGER) AS recency_score,
           CAST(CASE WHEN n = 1 THEN 1 ELSE greatest(1, ceil(5.0 * (k - 1) / (n - 1))) END AS INTEGER) AS frequency_score,
           CAST(1 + (CAST(monetary AS DOUBLE) > m[1])::INTEGER + (CAST(monetary AS DOUBLE) > m[2])::INTEGER
                  + (CAST(monetary AS DOUBLE) > m[3])::INTEGER + (CAST(monetary AS DOUBLE) > m[4])::INTEGER AS INTEGER)
             AS monetary_score
    FROM ranked, edges
), coded AS (
    SELECT *, CAST(recency_score AS VARCHAR) || CAST(frequency_score AS VARCHAR) AS RF_SCORE,
           CAST(recency_score AS VARCHAR) || CAST(frequency_score AS VARCHAR) || CAST(monetary_score AS VARCHAR) AS RFM_SCORE
    FROM scored
), rfm AS (
    SELECT *,
           CASE
               WHEN regexp_full_match(RF_SCORE, '[1-2][1-2]') THEN 'hibernating'
               WHEN regexp_full_match(RF_SCORE, '[1-2][3-4]') THEN 'at_Risk'
               WHEN regexp_full_match(RF_SCORE, '[1-2]5') THEN 'cant_loose'
               WHEN regexp_full_match(RF_SCORE, '3[1-2]') THEN 'about_to_sleep'
               WHEN regexp_full_match(RF_SCORE, '33') THEN 'need_attention'
               WHEN regexp_full_match(RF_SCORE, '[3-4][4-5]') THEN 'loyal_customers'
               WHEN regexp_full_match(RF_SCORE, '41') THEN 'promising'
               WHEN regexp_full_match(RF_SCORE, '51') THEN 'new_customers'
               WHEN regexp_full_match(RF_SCORE, '[4-5][2-3]') THEN 'potential_loyalists'
               WHEN regexp_full_match(RF_SCORE, '5[4-5]') THEN 'champions'
               ELSE RF_SCORE
           END AS segment
    FROM coded
)
SELECT customer_id, RF_SCORE, segment FROM rfm

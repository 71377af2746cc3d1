-- Lapsed good and new customers (cant_loose, hibernating, new_customers) with any row interested in men's (ERKEK) or children's (COCUK) products.
WITH rows AS (
    SELECT master_id,
           CAST(strptime(trim(last_order_date), '%Y-%m-%d') AS DATE) AS last_order_date,
           CAST(order_num_total_ever_online AS BIGINT) + CAST(order_num_total_ever_offline AS BIGINT) AS orders
    FROM shopper_snapshot
), as_of AS (SELECT max(last_order_date) + 2 AS d FROM rows),
metrics AS (
    SELECT master_id AS customer_id,
           CAST(date_diff('day', max(last_order_date), (SELECT d FROM as_of)) AS INTEGER) AS recency,
           CAST(sum(orders) AS BIGINT) AS frequency
    FROM rows GROUP BY master_id
), edges AS (
    SELECT quantile_cont(recency, [0.2, 0.4, 0.6, 0.8]) AS r, count(*) AS n FROM metrics
), ranked AS (
    SELECT metrics.*, row_number() OVER (ORDER BY frequency, customer_id) AS k FROM metrics
), scored AS (
    SELECT customer_id,
           CAST(5 - (recency > r[1])::INTEGER - (recency > r[2])::INTEGER
                  - (recency > r[3])::INTEGER - (recency > r[4])::INTEGER AS VARCHAR)
           || CAST(CASE WHEN n = 1 THEN 1 ELSE greatest(1, ceil(5.0 * (k - 1) / (n - 1))) END AS INTEGER) AS code
    FROM ranked, edges
), segmented AS (
    SELECT customer_id,
           CASE
               WHEN regexp_full_match(code, '[1-2][1-2]') THEN 'hibernating'
               WHEN regexp_full_match(code, '[1-2][3-4]') THEN 'at_Risk'
               WHEN regexp_full_match(code, '[1-2]5') THEN 'cant_loose'
               WHEN regexp_full_match(code, '3[1-2]') THEN 'about_to_sleep'
               WHEN regexp_full_match(code, '33') THEN 'need_attention'
               WHEN regexp_full_match(code, '[3-4][4-5]') THEN 'loyal_customers'
               WHEN regexp_full_match(code, '41') THEN 'promising'
               WHEN regexp_full_match(code, '51') THEN 'new_customers'
               WHEN regexp_full_match(code, '[4-5][2-3]') THEN 'potential_loyalists'
               WHEN regexp_full_match(code, '5[4-5]') THEN 'champions'
               ELSE code
           END AS segment
    FROM scored
)
SELECT DISTINCT s.master_id
FROM shopper_snapshot s
JOIN segmented g ON g.customer_id = s.master_id
WHERE g.segment IN ('cant_loose', 'hibernating', 'new_customers') AND (contains(interested_in_categories_12, 'ERKEK') OR contains(interested_in_categories_12, 'COCUK'))

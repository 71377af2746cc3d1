-- Customers won with promotional goods against others: who returns within 90 days, and who then pays full price.
WITH latest AS (
    SELECT * FROM order_log
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY ingest_ts DESC) = 1
), completed AS (
    SELECT order_id, master_id, order_ts, CAST(order_ts AS DATE) AS day, CAST(amount AS DECIMAL(18, 2)) AS amount, lower(trim(order_channel)) AS channel,
           list_distinct(categories) AS codes
    FROM latest
    WHERE status = 'completed' AND lower(trim(order_channel)) IN ('android', 'ios', 'desktop', 'mobile', 'offline')
), kinds AS (
    SELECT master_id, day, coalesce(amount, 0) AS amount, (SELECT max(is_promo::INTEGER) FROM category_codes WHERE list_contains(codes, category_code)) AS promo FROM completed
), firsts AS (
    SELECT master_id, day AS first, max(promo) AS won FROM kinds k WHERE day = (SELECT min(day) FROM kinds o WHERE o.master_id = k.master_id) GROUP BY ALL
), per AS (
    SELECT f.master_id, f.won, f.first <= (SELECT max(day) FROM kinds) - 90 AS followed, count(k.day) > 0 AS returned,
           coalesce(bool_or(k.promo = 0), false) AS paid_full, coalesce(sum(k.amount), 0) AS revenue
    FROM firsts f LEFT JOIN kinds k ON k.master_id = f.master_id AND k.day BETWEEN f.first + 1 AND f.first + 90 GROUP BY ALL
)
SELECT CASE won WHEN 1 THEN 'promotional' WHEN 0 THEN 'full_price' ELSE 'unknown' END AS first_purchase,
       count(*) AS n_customers, count(*) FILTER (followed) AS n_followed, count(*) FILTER (followed AND returned) AS n_returned,
       count(*) FILTER (followed AND paid_full) AS n_full_price,
       count(*) FILTER (followed AND returned) / nullif(count(*) FILTER (followed), 0) AS return_rate,
       count(*) FILTER (followed AND paid_full) / nullif(count(*) FILTER (followed), 0) AS full_price_rate,
       (sum(revenue) FILTER (followed))::DOUBLE / nullif(count(*) FILTER (followed), 0) AS revenue_per_customer
FROM per GROUP BY won

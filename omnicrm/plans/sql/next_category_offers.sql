-- For each customer the three categories it lacks that buyers of its own ones most often have.
WITH latest AS (
    SELECT * FROM order_log
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY ingest_ts DESC) = 1
), completed AS (
    SELECT order_id, master_id, order_ts, CAST(order_ts AS DATE) AS day, CAST(amount AS DECIMAL(18, 2)) AS amount, lower(trim(order_channel)) AS channel,
           list_distinct(categories) AS codes
    FROM latest
    WHERE status = 'completed' AND lower(trim(order_channel)) IN ('android', 'ios', 'desktop', 'mobile', 'offline')
), has AS (SELECT DISTINCT master_id, c FROM (SELECT master_id, unnest(codes) AS c FROM completed) WHERE c IS NOT NULL), shares AS (
    SELECT x.c AS b, y.c AS c, count(*) / (SELECT count(*) FROM has h WHERE h.c = x.c) AS share FROM has x JOIN has y USING (master_id) GROUP BY x.c, y.c
), scores AS (
    SELECT h.master_id, s.c, max(s.share) AS score FROM has h JOIN shares s ON s.b = h.c
    WHERE NOT EXISTS (FROM has o WHERE o.master_id = h.master_id AND o.c = s.c) GROUP BY ALL
)
SELECT master_id AS customer_id, row_number() OVER (PARTITION BY master_id ORDER BY score DESC, c)::INTEGER AS offer_rank, c AS category_code, score
FROM scores QUALIFY offer_rank <= 3

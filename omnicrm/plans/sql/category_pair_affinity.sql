-- Support, confidence both ways and lift of category pairs in completed orders.
WITH latest AS (
    SELECT * FROM order_log
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY ingest_ts DESC) = 1
), baskets AS (
    SELECT order_id, list_distinct(list_filter(categories, lambda x: x IS NOT NULL)) AS items
    FROM latest
    WHERE status = 'completed' AND lower(trim(order_channel)) IN ('android', 'ios', 'desktop', 'mobile', 'offline')
), nonempty AS (SELECT * FROM baskets WHERE len(items) > 0),
n AS (SELECT count(*) AS n FROM nonempty),
singles AS (SELECT unnest(items) AS item, order_id FROM nonempty),
counts AS (SELECT item, count(*) AS c FROM singles GROUP BY item),
pairs AS (
    SELECT a.item AS item_a, b.item AS item_b, count(*) AS n_both
    FROM singles a JOIN singles b ON a.order_id = b.order_id AND a.item < b.item
    GROUP BY ALL
)
SELECT item_a, item_b, n_both, ca.c AS n_a, cb.c AS n_b, n_both / n AS support, n_both / ca.c AS confidence_ab,
       n_both / cb.c AS confidence_ba, n_both * n / (ca.c * cb.c) AS lift
FROM pairs JOIN counts ca ON ca.item = item_a JOIN counts cb ON cb.item = item_b, n

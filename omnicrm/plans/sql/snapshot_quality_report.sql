-- Snapshot rows failing each data-quality check.
WITH d AS (
    SELECT *, count(*) AS copies FROM shopper_snapshot GROUP BY ALL
), versions AS (
    SELECT master_id, count(*) AS v, sum(copies) AS rows FROM d GROUP BY master_id
), row_checks AS (
    SELECT count(*) FILTER (WHERE order_channel IS NULL) AS null_order_channel,
           count(*) FILTER (WHERE interested_in_categories_12 IS NULL) AS null_categories,
           count(*) FILTER (WHERE interested_in_categories_12 = '[]') AS empty_categories,
           count(*) FILTER (WHERE (last_order_date_online IS NOT NULL AND trim(last_order_date_online) = '')
                               OR (last_order_date_offline IS NOT NULL AND trim(last_order_date_offline) = '')) AS blank_channel_date,
           count(*) FILTER (WHERE (trim(coalesce(first_order_date, '')) <> '' AND try_strptime(trim(first_order_date), '%Y-%m-%d') IS NULL)
                               OR (trim(coalesce(last_order_date, '')) <> '' AND try_strptime(trim(last_order_date), '%Y-%m-%d') IS NULL)
                               OR (trim(coalesce(last_order_date_online, '')) <> '' AND try_strptime(trim(last_order_date_online), '%Y-%m-%d') IS NULL)
                               OR (trim(coalesce(last_order_date_offline, '')) <> '' AND try_strptime(trim(last_order_date_offline), '%Y-%m-%d') IS NULL)) AS bad_date,
           count(*) FILTER (WHERE try_strptime(trim(last_order_date), '%Y-%m-%d') < try_strptime(trim(first_order_date), '%Y-%m-%d')) AS last_before_first,
           count(*) FILTER (WHERE customer_value_total_ever_offline < 0 OR customer_value_total_ever_online < 0) AS negative_spend,
           count(*) FILTER (WHERE order_num_total_ever_online < 0 OR order_num_total_ever_online <> floor(order_num_total_ever_online)
                               OR order_num_total_ever_offline < 0 OR order_num_total_ever_offline <> floor(order_num_total_ever_offline)) AS bad_count
    FROM shopper_snapshot
)
SELECT 'repeat_row' AS check_name, (SELECT count(*) FROM shopper_snapshot) - (SELECT count(*) FROM (SELECT DISTINCT * FROM shopper_snapshot)) AS failing_rows
UNION ALL SELECT 'conflicting_id', CAST(coalesce((SELECT sum(rows) FROM versions WHERE v > 1), 0) AS BIGINT)
UNION ALL SELECT 'null_order_channel', null_order_channel FROM row_checks
UNION ALL SELECT 'null_categories', null_categories FROM row_checks
UNION ALL SELECT 'empty_categories', empty_categories FROM row_checks
UNION ALL SELECT 'blank_channel_date', blank_channel_date FROM row_checks
UNION ALL SELECT 'bad_date', bad_date FROM row_checks
UNION ALL SELECT 'last_before_first', last_before_first FROM row_checks
UNION ALL SELECT 'negative_spend', negative_spend FROM row_checks
UNION ALL SELECT 'bad_count', bad_count FROM row_checks

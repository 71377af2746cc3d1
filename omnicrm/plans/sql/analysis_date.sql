-- Latest order date of the snapshot and the analysis date two days later.
SELECT max(CAST(strptime(trim(last_order_date), '%Y-%m-%d') AS DATE)) AS latest_order_date,
       max(CAST(strptime(trim(last_order_date), '%Y-%m-%d') AS DATE)) + 2 AS analysis_date
FROM shopper_snapshot

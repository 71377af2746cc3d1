-- Row and column counts of the snapshot export.
SELECT count(*) AS n_rows, 12 AS n_columns FROM shopper_snapshot

-- Snapshot rows whose interests contain ERKEK or COCUK (case-sensitive, anywhere).
SELECT * FROM shopper_snapshot
WHERE contains(interested_in_categories_12, 'ERKEK') OR contains(interested_in_categories_12, 'COCUK')

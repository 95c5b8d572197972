-- Distinct pool keys in history, newest snapshot, both and one only.
WITH h AS (SELECT DISTINCT pool_id AS k FROM pool_points WHERE pool_id IS NOT NULL),
s AS (SELECT DISTINCT pool AS k FROM pool_snapshots WHERE snapshot_date = (SELECT max(snapshot_date) FROM pool_snapshots) AND pool IS NOT NULL)
SELECT (SELECT count(*) FROM h) AS history_keys, (SELECT count(*) FROM s) AS dimension_keys,
       (SELECT count(*) FROM h JOIN s USING (k)) AS both,
       (SELECT count(*) FROM h WHERE k NOT IN (SELECT k FROM s)) AS history_only,
       (SELECT count(*) FROM s WHERE k NOT IN (SELECT k FROM h)) AS dimension_only

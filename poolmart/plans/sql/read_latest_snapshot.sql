-- Rows of the newest snapshot.
SELECT * FROM pool_snapshots WHERE snapshot_date = (SELECT max(snapshot_date) FROM pool_snapshots)

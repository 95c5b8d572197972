-- Each distinct non-empty snapshot slug and whether the protocol table has it.
SELECT r.slug, EXISTS (SELECT 1 FROM protocols p WHERE p.slug = r.slug) AS found
FROM (SELECT DISTINCT protocol_slug AS slug FROM pool_snapshots WHERE protocol_slug IS NOT NULL AND protocol_slug <> '') r

-- Each distinct history timestamp text: written day and canonical ISO seconds.
SELECT timestamp, day_of(timestamp) AS day,
  CASE WHEN regexp_full_match(timestamp, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|\+00:00)')
        AND TRY_CAST(substr(timestamp, 1, 10) || ' ' || substr(timestamp, 12, 8) AS TIMESTAMP) IS NOT NULL
       THEN substr(timestamp, 1, 19) || 'Z' END AS iso_seconds
FROM (SELECT DISTINCT timestamp FROM pool_points)

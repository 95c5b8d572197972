-- Points whose written day lies in 2024-12-01 .. 2024-12-24.
SELECT * FROM pool_points WHERE day_of(timestamp) BETWEEN DATE '2024-12-01' AND DATE '2024-12-24'

WITH r AS (SELECT DISTINCT * FROM range_requests),
b AS (SELECT request_id, as_of, CASE WHEN as_of IS NOT NULL THEN CASE route WHEN '/lastday' THEN 1 WHEN '/lastmonth' THEN 30 WHEN '/lastyear' THEN 365
                WHEN '/user' THEN 1 WHEN '/#' THEN 1 END END AS days FROM r)
SELECT request_id, CAST(days AS INTEGER) AS days,
  CASE WHEN days IS NOT NULL THEN as_of - to_microseconds(days * 86400000000) END AS range_start,
  CASE WHEN days IS NOT NULL THEN as_of END AS range_end
FROM b

SELECT row_id,
  CASE WHEN count(*) OVER w3 = 3 AND count(tourists) OVER w3 = 3 THEN avg(tourists) OVER w3 END AS mean_3m,
  CASE WHEN count(*) OVER w6 = 6 AND count(tourists) OVER w6 = 6 THEN avg(tourists) OVER w6 END AS mean_6m,
  CASE WHEN count(*) OVER w9 = 9 AND count(tourists) OVER w9 = 9 THEN avg(tourists) OVER w9 END AS mean_9m,
  CASE WHEN count(*) OVER w12 = 12 AND count(tourists) OVER w12 = 12 THEN avg(tourists) OVER w12 END AS mean_12m
FROM panel
WINDOW w3 AS (PARTITION BY municipality ORDER BY period, row_id ROWS BETWEEN 2 PRECEDING AND CURRENT ROW),
       w6 AS (PARTITION BY municipality ORDER BY period, row_id ROWS BETWEEN 5 PRECEDING AND CURRENT ROW),
       w9 AS (PARTITION BY municipality ORDER BY period, row_id ROWS BETWEEN 8 PRECEDING AND CURRENT ROW),
       w12 AS (PARTITION BY municipality ORDER BY period, row_id ROWS BETWEEN 11 PRECEDING AND CURRENT ROW)

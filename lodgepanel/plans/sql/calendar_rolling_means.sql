SELECT * FROM (
  WITH per AS (
    SELECT municipality, (period // 100) * 12 + period % 100 - 1 AS mi,
           sum(tourists) AS s, count(tourists) AS c FROM panel GROUP BY 1, 2
  ), roll AS (
    SELECT municipality, mi,
      sum(s) OVER (PARTITION BY municipality ORDER BY mi RANGE BETWEEN 2 PRECEDING AND CURRENT ROW) AS s3,
      sum(c) OVER (PARTITION BY municipality ORDER BY mi RANGE BETWEEN 2 PRECEDING AND CURRENT ROW) AS c3,
      sum(s) OVER (PARTITION BY municipality ORDER BY mi RANGE BETWEEN 5 PRECEDING AND CURRENT ROW) AS s6,
      sum(c) OVER (PARTITION BY municipality ORDER BY mi RANGE BETWEEN 5 PRECEDING AND CURRENT ROW) AS c6,
      sum(s) OVER (PARTITION BY municipality ORDER BY mi RANGE BETWEEN 8 PRECEDING AND CURRENT ROW) AS s9,
      sum(c) OVER (PARTITION BY municipality ORDER BY mi RANGE BETWEEN 8 PRECEDING AND CURRENT ROW) AS c9,
      sum(s) OVER (PARTITION BY municipality ORDER BY mi RANGE BETWEEN 11 PRECEDING AND CURRENT ROW) AS s12,
      sum(c) OVER (PARTITION BY municipality ORDER BY mi RANGE BETWEEN 11 PRECEDING AND CURRENT ROW) AS c12
    FROM per)
  SELECT p.row_id,
         CASE WHEN c3 > 0 THEN s3 / CAST(c3 AS DOUBLE) END AS mean_3m,
         CASE WHEN c6 > 0 THEN s6 / CAST(c6 AS DOUBLE) END AS mean_6m,
         CASE WHEN c9 > 0 THEN s9 / CAST(c9 AS DOUBLE) END AS mean_9m,
         CASE WHEN c12 > 0 THEN s12 / CAST(c12 AS DOUBLE) END AS mean_12m
  FROM panel p JOIN roll r
    ON r.municipality IS NOT DISTINCT FROM p.municipality AND r.mi = (p.period // 100) * 12 + p.period % 100 - 1
)

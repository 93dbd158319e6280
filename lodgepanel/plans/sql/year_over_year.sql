SELECT a.country, a.date, a.total, b.total AS prior_total,
       CASE WHEN b.total <> 0 THEN a.total / CAST(b.total AS DOUBLE) END AS ratio
FROM (SELECT country, make_date(period // 100, period % 100, 1) AS date, CAST(coalesce(sum(tourists), 0) AS BIGINT) AS total
      FROM panel GROUP BY 1, 2) a
LEFT JOIN (SELECT country, make_date(period // 100, period % 100, 1) AS date, CAST(coalesce(sum(tourists), 0) AS BIGINT) AS total
           FROM panel GROUP BY 1, 2) b
  ON a.country IS NOT DISTINCT FROM b.country AND b.date = a.date - INTERVAL 12 MONTH

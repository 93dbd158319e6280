SELECT t.year, t.country, c.name, t.nights,
       CAST(rank() OVER (PARTITION BY t.year ORDER BY t.nights DESC) AS INTEGER) AS rank
FROM (SELECT CAST(period // 100 AS INTEGER) AS year, country, CAST(coalesce(sum(nights), 0) AS BIGINT) AS nights
      FROM panel GROUP BY 1, 2) t
LEFT JOIN countries c ON c.country = t.country

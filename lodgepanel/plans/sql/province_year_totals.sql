SELECT province, year, tourists, nights,
       CASE WHEN sum(tourists) OVER (PARTITION BY year) <> 0
            THEN tourists / CAST(sum(tourists) OVER (PARTITION BY year) AS DOUBLE) END AS share_tourists
FROM (SELECT province, CAST(period // 100 AS INTEGER) AS year,
             CAST(coalesce(sum(tourists), 0) AS BIGINT) AS tourists,
             CAST(coalesce(sum(nights), 0) AS BIGINT) AS nights
      FROM panel GROUP BY 1, 2)

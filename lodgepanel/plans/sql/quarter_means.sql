SELECT CAST(period // 100 * 10 + ((period % 100) - 1) // 3 + 1 AS DOUBLE) / 10 AS quarter,
       avg(tourists) AS mean, count(tourists) AS n_values
FROM panel GROUP BY 1

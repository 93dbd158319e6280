SELECT 'municipality' AS level, municipality AS code, make_date(period // 100, period % 100, 1) AS date,
       avg(tourists) AS mean, count(tourists) AS n_values FROM panel GROUP BY 2, 3
UNION ALL
SELECT 'county', county, make_date(period // 100, period % 100, 1), avg(tourists), count(tourists) FROM panel GROUP BY 2, 3
UNION ALL
SELECT 'province', province, make_date(period // 100, period % 100, 1), avg(tourists), count(tourists) FROM panel GROUP BY 2, 3

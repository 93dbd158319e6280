SELECT 'province' AS level, province, CAST(NULL AS INTEGER) AS county, CAST(NULL AS INTEGER) AS municipality,
       make_date(period // 100, period % 100, 1) AS date, avg(tourists) AS mean, count(tourists) AS n_values
FROM panel GROUP BY province, period
UNION ALL
SELECT 'county', province, county, NULL, make_date(period // 100, period % 100, 1), avg(tourists), count(tourists)
FROM panel GROUP BY province, county, period
UNION ALL
SELECT 'municipality', province, county, municipality, make_date(period // 100, period % 100, 1), avg(tourists), count(tourists)
FROM panel GROUP BY province, county, municipality, period

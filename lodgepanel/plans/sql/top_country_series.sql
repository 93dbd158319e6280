SELECT country, make_date(period // 100, period % 100, 1) AS date, CAST(coalesce(sum(tourists), 0) AS BIGINT) AS total
FROM panel
WHERE country IN (SELECT country FROM panel GROUP BY country ORDER BY coalesce(sum(tourists), 0) DESC, country LIMIT 5)
GROUP BY 1, 2

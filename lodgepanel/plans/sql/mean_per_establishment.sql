SELECT make_date(period // 100, period % 100, 1) AS date,
       CAST(coalesce(sum(tourists), 0) AS DOUBLE) / count(DISTINCT unit_id) AS tourists_per_unit,
       CAST(coalesce(sum(nights), 0) AS DOUBLE) / count(DISTINCT unit_id) AS nights_per_unit
FROM panel GROUP BY 1

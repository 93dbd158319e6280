SELECT make_date(period // 100, period % 100, 1) AS date,
       CAST(coalesce(sum(tourists), 0) AS BIGINT) AS tourists,
       CAST(coalesce(sum(nights), 0) AS BIGINT) AS nights,
       count(DISTINCT unit_id) AS n_units
FROM panel GROUP BY 1

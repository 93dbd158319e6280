SELECT country, CAST(coalesce(sum(tourists), 0) AS BIGINT) AS tourists_total,
       CAST(coalesce(sum(nights), 0) AS BIGINT) AS nights_total, count(*) AS n_rows
FROM panel GROUP BY country

SELECT measure, CAST(rank AS INTEGER) AS rank, country, total FROM (
  SELECT 'tourists' AS measure, country, CAST(coalesce(sum(tourists), 0) AS BIGINT) AS total,
         row_number() OVER (ORDER BY coalesce(sum(tourists), 0) DESC, country) AS rank
  FROM panel GROUP BY country
  UNION ALL
  SELECT 'nights', country, CAST(coalesce(sum(nights), 0) AS BIGINT),
         row_number() OVER (ORDER BY coalesce(sum(nights), 0) DESC, country)
  FROM panel GROUP BY country
) WHERE rank <= 5

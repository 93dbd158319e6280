SELECT reason, period AS period_text, count(*) AS n_rows FROM (
  SELECT period,
         CASE WHEN NOT coalesce(regexp_full_match(period, '[0-9]{6}') AND substr(period, 5, 2) BETWEEN '01' AND '12', false)
                THEN 'bad_period'
              WHEN country IS NULL THEN 'no_country'
              WHEN coalesce(tourists < 0 AND NOT isnan(tourists), false) OR coalesce(nights < 0 AND NOT isnan(nights), false)
                THEN 'negative_measure' END AS reason
  FROM (SELECT DISTINCT ON (row_id) * FROM reports ORDER BY row_id)
) WHERE reason IS NOT NULL
GROUP BY 1, 2

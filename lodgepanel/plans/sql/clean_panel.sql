-- Accepted report rows: one per row_id, NaN measures as NULL, valid period and country, no negative measure.
SELECT row_id, unit_id, CAST(period AS INTEGER) AS period, country, unit_type, province, county, municipality, beds,
       CAST(CASE WHEN NOT isnan(tourists) THEN tourists END AS BIGINT) AS tourists,
       CAST(CASE WHEN NOT isnan(nights) THEN nights END AS BIGINT) AS nights,
       received_at
FROM (SELECT DISTINCT ON (row_id) * FROM reports ORDER BY row_id)
WHERE coalesce(regexp_full_match(period, '[0-9]{6}'), false)
  AND substr(period, 5, 2) BETWEEN '01' AND '12'
  AND country IS NOT NULL
  AND NOT coalesce(tourists < 0 AND NOT isnan(tourists), false)
  AND NOT coalesce(nights < 0 AND NOT isnan(nights), false)

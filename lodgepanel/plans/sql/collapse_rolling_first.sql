SELECT unit_id, period, mean_3m, mean_6m, mean_9m, mean_12m FROM (
  SELECT p.unit_id, p.period, r.*,
         row_number() OVER (PARTITION BY p.unit_id, p.period ORDER BY p.municipality NULLS LAST, p.row_id) AS rn
  FROM panel p JOIN rolling r ON r.row_id = p.row_id
) WHERE rn = 1

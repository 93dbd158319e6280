-- The clean panel with corrections applied: per line the latest version wins,
-- ties to a correction, then to the higher revision_id.
SELECT * FROM (
  WITH revs AS (
    SELECT revision_id, unit_id, CAST(period AS INTEGER) AS period, country, upper(trim(op)) AS op,
           tourists, nights, received_at
    FROM (SELECT DISTINCT ON (revision_id) * FROM revisions ORDER BY revision_id)
  ), usable AS (
    SELECT * FROM revs
    WHERE op IN ('U', 'D')
      AND (unit_id IN (SELECT unit_id FROM establishments) OR unit_id IN (SELECT unit_id FROM clean))
  ), versions AS (
    SELECT unit_id, period, country, received_at, 0 AS is_rev, CAST(NULL AS BIGINT) AS revision_id FROM clean
    UNION ALL
    SELECT unit_id, period, country, received_at, 1, revision_id FROM usable
  ), winners AS (
    SELECT * FROM (
      SELECT *, row_number() OVER (PARTITION BY unit_id, period, country
                                   ORDER BY received_at DESC, is_rev DESC, revision_id DESC) AS rn
      FROM versions) WHERE rn = 1 AND is_rev = 1
  ), latest_base AS (
    SELECT * FROM (
      SELECT *, row_number() OVER (PARTITION BY unit_id, period, country ORDER BY row_id DESC) AS rn FROM clean
    ) WHERE rn = 1
  )
  SELECT c.* FROM clean c
  WHERE NOT EXISTS (SELECT 1 FROM winners w
                    WHERE w.unit_id = c.unit_id AND w.period = c.period AND w.country = c.country)
  UNION ALL
  SELECT coalesce(b.row_id, -u.revision_id) AS row_id, u.unit_id, u.period, u.country,
         CASE WHEN b.row_id IS NOT NULL THEN b.unit_type ELSE e.unit_type END,
         CASE WHEN b.row_id IS NOT NULL THEN b.province ELSE e.province END,
         CASE WHEN b.row_id IS NOT NULL THEN b.county ELSE e.county END,
         CASE WHEN b.row_id IS NOT NULL THEN b.municipality ELSE e.municipality END,
         CASE WHEN b.row_id IS NOT NULL THEN b.beds ELSE e.beds END,
         u.tourists, u.nights, u.received_at
  FROM winners w
  JOIN usable u ON u.revision_id = w.revision_id
  LEFT JOIN latest_base b ON b.unit_id = u.unit_id AND b.period = u.period AND b.country = u.country
  LEFT JOIN establishments e ON e.unit_id = u.unit_id
  WHERE u.op = 'U'
)

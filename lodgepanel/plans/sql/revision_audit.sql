SELECT * FROM (
  WITH revs AS (
    SELECT revision_id, unit_id, CAST(period AS INTEGER) AS period, country, upper(trim(op)) AS op, received_at
    FROM (SELECT DISTINCT ON (revision_id) * FROM revisions ORDER BY revision_id)
  ), usable AS (
    SELECT * FROM revs WHERE op IN ('U', 'D')
      AND (unit_id IN (SELECT unit_id FROM establishments) OR unit_id IN (SELECT unit_id FROM clean))
  ), versions AS (
    SELECT unit_id, period, country, received_at, 0 AS is_rev, CAST(NULL AS BIGINT) AS revision_id FROM clean
    UNION ALL
    SELECT unit_id, period, country, received_at, 1, revision_id FROM usable
  ), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY unit_id, period, country
                                 ORDER BY received_at DESC, is_rev DESC, revision_id DESC) AS rn FROM versions
  ), base_lines AS (SELECT DISTINCT unit_id, period, country FROM clean)
  SELECT make_date(r.period // 100, r.period % 100, 1) AS date,
         count(*) AS n_revisions,
         count(*) FILTER (WHERE k.rn = 1 AND r.op = 'U') AS n_updates,
         count(*) FILTER (WHERE k.rn = 1 AND r.op = 'D') AS n_deletes,
         count(*) FILTER (WHERE k.rn = 1 AND r.op = 'U' AND b.unit_id IS NULL) AS n_inserts,
         count(*) FILTER (WHERE k.rn > 1) AS n_superseded,
         count(*) FILTER (WHERE r.op NOT IN ('U', 'D')) AS n_invalid_op
  FROM revs r
  LEFT JOIN ranked k ON k.is_rev = 1 AND k.revision_id = r.revision_id
  LEFT JOIN base_lines b ON b.unit_id = r.unit_id AND b.period = r.period AND b.country = r.country
  GROUP BY 1
)

-- Means that never see the row's own value: leave-one-out area and quarter means, rolling means over earlier months.
SELECT * FROM (
  WITH b AS (
    SELECT *, CAST(period // 100 * 10 + ((period % 100) - 1) // 3 + 1 AS DOUBLE) / 10 AS quarter FROM panel
  ), g0 AS (SELECT municipality, period, sum(tourists) AS s, count(tourists) AS c FROM b GROUP BY municipality, period
  ), g1 AS (SELECT county, period, sum(tourists) AS s, count(tourists) AS c FROM b GROUP BY county, period
  ), g2 AS (SELECT province, period, sum(tourists) AS s, count(tourists) AS c FROM b GROUP BY province, period
  ), g3 AS (SELECT quarter, sum(tourists) AS s, count(tourists) AS c FROM b GROUP BY quarter
  ), ranked AS (
    SELECT municipality, period, row_id, tourists,
           row_number() OVER (PARTITION BY municipality ORDER BY period, row_id) AS pos FROM panel
  ), blocks AS (
    SELECT municipality, period, min(pos) AS first_pos FROM ranked GROUP BY municipality, period
  ), prior AS (
    SELECT bl.municipality, bl.period,
      CASE WHEN count(*) FILTER (WHERE r.pos >= bl.first_pos - 3) = 3 AND count(r.tourists) FILTER (WHERE r.pos >= bl.first_pos - 3) = 3 THEN avg(r.tourists) FILTER (WHERE r.pos >= bl.first_pos - 3) END AS mean_3m,
      CASE WHEN count(*) FILTER (WHERE r.pos >= bl.first_pos - 6) = 6 AND count(r.tourists) FILTER (WHERE r.pos >= bl.first_pos - 6) = 6 THEN avg(r.tourists) FILTER (WHERE r.pos >= bl.first_pos - 6) END AS mean_6m,
      CASE WHEN count(*) FILTER (WHERE r.pos >= bl.first_pos - 9) = 9 AND count(r.tourists) FILTER (WHERE r.pos >= bl.first_pos - 9) = 9 THEN avg(r.tourists) FILTER (WHERE r.pos >= bl.first_pos - 9) END AS mean_9m,
      CASE WHEN count(*) FILTER (WHERE r.pos >= bl.first_pos - 12) = 12 AND count(r.tourists) FILTER (WHERE r.pos >= bl.first_pos - 12) = 12 THEN avg(r.tourists) FILTER (WHERE r.pos >= bl.first_pos - 12) END AS mean_12m
    FROM blocks bl
    LEFT JOIN ranked r ON r.municipality IS NOT DISTINCT FROM bl.municipality
                      AND r.pos BETWEEN bl.first_pos - 12 AND bl.first_pos - 1
    GROUP BY bl.municipality, bl.period
  )
  SELECT b.row_id,
    CASE WHEN g0.c - CAST(b.tourists IS NOT NULL AS INTEGER) > 0 THEN (g0.s - coalesce(b.tourists, 0)) / CAST(g0.c - CAST(b.tourists IS NOT NULL AS INTEGER) AS DOUBLE) END AS mean_municipality,
    CASE WHEN g1.c - CAST(b.tourists IS NOT NULL AS INTEGER) > 0 THEN (g1.s - coalesce(b.tourists, 0)) / CAST(g1.c - CAST(b.tourists IS NOT NULL AS INTEGER) AS DOUBLE) END AS mean_county,
    CASE WHEN g2.c - CAST(b.tourists IS NOT NULL AS INTEGER) > 0 THEN (g2.s - coalesce(b.tourists, 0)) / CAST(g2.c - CAST(b.tourists IS NOT NULL AS INTEGER) AS DOUBLE) END AS mean_province,
    CASE WHEN g3.c - CAST(b.tourists IS NOT NULL AS INTEGER) > 0 THEN (g3.s - coalesce(b.tourists, 0)) / CAST(g3.c - CAST(b.tourists IS NOT NULL AS INTEGER) AS DOUBLE) END AS quarter_mean,
    p.mean_3m, p.mean_6m, p.mean_9m, p.mean_12m
  FROM b
  LEFT JOIN g0 ON g0.municipality IS NOT DISTINCT FROM b.municipality AND g0.period IS NOT DISTINCT FROM b.period
  LEFT JOIN g1 ON g1.county IS NOT DISTINCT FROM b.county AND g1.period IS NOT DISTINCT FROM b.period
  LEFT JOIN g2 ON g2.province IS NOT DISTINCT FROM b.province AND g2.period IS NOT DISTINCT FROM b.period
  LEFT JOIN g3 ON g3.quarter IS NOT DISTINCT FROM b.quarter
  LEFT JOIN prior p ON p.municipality IS NOT DISTINCT FROM b.municipality AND p.period = b.period
)

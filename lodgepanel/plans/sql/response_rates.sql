SELECT * FROM (
  WITH months AS (
    SELECT CAST(d AS DATE) AS date FROM generate_series(DATE '2018-01-01', DATE '2020-12-01', INTERVAL 1 MONTH) g(d)
  ), expected AS (
    SELECT e.unit_id, m.date FROM establishments e JOIN months m
      ON e.registered_on <= m.date + INTERVAL 1 MONTH - INTERVAL 1 DAY
     AND (e.closed_on IS NULL OR e.closed_on >= m.date)
     AND (e.open_months IS NULL OR list_contains(e.open_months, month(m.date)))
  ), lines AS (
    SELECT unit_id, make_date(period // 100, period % 100, 1) AS date, tourists, nights FROM panel
  )
  SELECT m.date,
         (SELECT count(*) FROM expected x WHERE x.date = m.date) AS n_expected,
         (SELECT count(*) FROM expected x WHERE x.date = m.date
            AND EXISTS (SELECT 1 FROM lines l WHERE l.unit_id = x.unit_id AND l.date = x.date)) AS n_reporting,
         CASE WHEN (SELECT count(*) FROM expected x WHERE x.date = m.date) > 0 THEN
           (SELECT count(*) FROM expected x WHERE x.date = m.date
              AND EXISTS (SELECT 1 FROM lines l WHERE l.unit_id = x.unit_id AND l.date = x.date))
           / CAST((SELECT count(*) FROM expected x WHERE x.date = m.date) AS DOUBLE) END AS unit_rate,
         (SELECT count(*) FILTER (WHERE tourists IS NULL) / CAST(nullif(count(*), 0) AS DOUBLE) FROM lines l WHERE l.date = m.date) AS missing_tourists,
         (SELECT count(*) FILTER (WHERE nights IS NULL) / CAST(nullif(count(*), 0) AS DOUBLE) FROM lines l WHERE l.date = m.date) AS missing_nights
  FROM months m
)

SELECT date, province, n_expected, n_reporting, tourists, nights,
       CASE WHEN n_reporting > 0 THEN CAST(tourists AS DOUBLE) * n_expected / n_reporting END AS tourists_estimated,
       CASE WHEN n_reporting > 0 THEN CAST(nights AS DOUBLE) * n_expected / n_reporting END AS nights_estimated
FROM (
  SELECT m.date, e.province,
         count(DISTINCT e.unit_id) AS n_expected,
         count(DISTINCT l.unit_id) AS n_reporting,
         CAST(coalesce(sum(l.tourists), 0) AS BIGINT) AS tourists,
         CAST(coalesce(sum(l.nights), 0) AS BIGINT) AS nights
  FROM establishments e
  JOIN (SELECT CAST(d AS DATE) AS date FROM generate_series(DATE '2018-01-01', DATE '2020-12-01', INTERVAL 1 MONTH) g(d)) m
    ON e.registered_on <= last_day(m.date)
   AND (e.closed_on IS NULL OR e.closed_on >= m.date)
   AND (e.open_months IS NULL OR list_contains(e.open_months, month(m.date)))
  LEFT JOIN panel l ON l.unit_id = e.unit_id AND make_date(l.period // 100, l.period % 100, 1) = m.date
  GROUP BY m.date, e.province
)

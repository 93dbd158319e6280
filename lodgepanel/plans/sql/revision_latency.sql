-- Days from a form's first accepted arrival to each valid correction, per month.
SELECT * FROM (
  WITH revs AS (
    SELECT unit_id, CAST(period AS INTEGER) AS period, upper(trim(op)) AS op, received_at
    FROM (SELECT DISTINCT ON (revision_id) * FROM revisions ORDER BY revision_id)
  ), forms AS (
    SELECT unit_id, period, min(received_at) AS arrival FROM clean GROUP BY unit_id, period
  ), measured AS (
    SELECT make_date(r.period // 100, r.period % 100, 1) AS date,
           (epoch_us(r.received_at) - epoch_us(f.arrival)) / 86400000000.0 AS days
    FROM revs r LEFT JOIN forms f ON f.unit_id = r.unit_id AND f.period = r.period
    WHERE r.op IN ('U', 'D')
  )
  SELECT date,
         count(*) AS n_corrections,
         count(*) - count(days) AS n_unmatched,
         avg(days) AS mean_days,
         quantile_cont(days, 0.5) AS median_days,
         quantile_cont(days, 0.9) AS p90_days,
         max(days) AS max_days
  FROM measured
  GROUP BY date
)

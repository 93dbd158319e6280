SELECT date, count(*) AS n_forms,
       count(*) FILTER (WHERE arrival >= deadline) AS n_late,
       CAST(coalesce(max(floor(epoch_us(arrival) / 86400000000.0 - epoch_us(deadline) / 86400000000.0))
                     FILTER (WHERE arrival >= deadline), 0) AS INTEGER) AS max_delay_days,
       count(*) FILTER (WHERE arrival < month_end) AS n_early
FROM (
  SELECT make_date(period // 100, period % 100, 1) AS date, min(received_at) AS arrival,
         make_timestamptz(CAST(year(make_date(period // 100, period % 100, 1) + INTERVAL 1 MONTH) AS BIGINT),
                          CAST(month(make_date(period // 100, period % 100, 1) + INTERVAL 1 MONTH) AS BIGINT), 11, 0, 0, 0, 'UTC') AS deadline,
         make_timestamptz(CAST(year(make_date(period // 100, period % 100, 1) + INTERVAL 1 MONTH) AS BIGINT),
                          CAST(month(make_date(period // 100, period % 100, 1) + INTERVAL 1 MONTH) AS BIGINT), 1, 0, 0, 0, 'UTC') AS month_end
  FROM clean GROUP BY unit_id, period
) GROUP BY date

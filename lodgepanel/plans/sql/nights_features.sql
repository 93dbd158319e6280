-- Nights feature table of the five leading nights countries; rolling means collapsed by first row.
SELECT * FROM (
  WITH cut AS (
    SELECT * FROM panel
    WHERE country IN (SELECT country FROM panel GROUP BY country ORDER BY coalesce(sum(nights), 0) DESC, country LIMIT 5)
  ), base AS (
    SELECT row_id, unit_id, period, country, unit_type, province, county, municipality, beds, nights, received_at,
           CAST(period // 100 AS INTEGER) AS year, CAST(period % 100 AS INTEGER) AS month,
           make_date(period // 100, period % 100, 1) AS date,
           CAST(period // 100 * 10 + ((period % 100) - 1) // 3 + 1 AS DOUBLE) / 10 AS quarter
    FROM cut
  ), mm AS (SELECT municipality, date, avg(nights) AS v FROM base GROUP BY municipality, date
  ), mc AS (SELECT county, date, avg(nights) AS v FROM base GROUP BY county, date
  ), mp AS (SELECT province, date, avg(nights) AS v FROM base GROUP BY province, date
  ), mq AS (SELECT quarter, avg(nights) AS v FROM base GROUP BY quarter
  ), roll AS (
    SELECT row_id, unit_id, date, municipality,
      CASE WHEN count(*) OVER w3 = 3 AND count(nights) OVER w3 = 3 THEN avg(nights) OVER w3 END AS mean_3m,
      CASE WHEN count(*) OVER w6 = 6 AND count(nights) OVER w6 = 6 THEN avg(nights) OVER w6 END AS mean_6m,
      CASE WHEN count(*) OVER w9 = 9 AND count(nights) OVER w9 = 9 THEN avg(nights) OVER w9 END AS mean_9m,
      CASE WHEN count(*) OVER w12 = 12 AND count(nights) OVER w12 = 12 THEN avg(nights) OVER w12 END AS mean_12m
    FROM base
    WINDOW w3 AS (PARTITION BY municipality ORDER BY date, row_id ROWS BETWEEN 2 PRECEDING AND CURRENT ROW),
           w6 AS (PARTITION BY municipality ORDER BY date, row_id ROWS BETWEEN 5 PRECEDING AND CURRENT ROW),
           w9 AS (PARTITION BY municipality ORDER BY date, row_id ROWS BETWEEN 8 PRECEDING AND CURRENT ROW),
           w12 AS (PARTITION BY municipality ORDER BY date, row_id ROWS BETWEEN 11 PRECEDING AND CURRENT ROW)
  ), coll AS (
    SELECT unit_id, date, mean_3m, mean_6m, mean_9m, mean_12m FROM (
      SELECT *, row_number() OVER (PARTITION BY unit_id, date ORDER BY municipality NULLS LAST, row_id) AS rn FROM roll
    ) WHERE rn = 1
  ), lagged AS (
    SELECT row_id,
      lag(nights, 1) OVER w AS lag_1,
      lag(nights, 2) OVER w AS lag_2,
      lag(nights, 3) OVER w AS lag_3,
      lag(nights, 4) OVER w AS lag_4,
      lag(nights, 5) OVER w AS lag_5,
      lag(nights, 6) OVER w AS lag_6,
      lag(nights, 7) OVER w AS lag_7,
      lag(nights, 8) OVER w AS lag_8,
      lag(nights, 9) OVER w AS lag_9,
      lag(nights, 10) OVER w AS lag_10,
      lag(nights, 11) OVER w AS lag_11,
      lag(nights, 12) OVER w AS lag_12
    FROM base
    WINDOW w AS (PARTITION BY unit_id, country ORDER BY date, row_id)
  )
  SELECT b.*, mm.v AS nights_mean_municipality, mc.v AS nights_mean_county, mp.v AS nights_mean_province,
         mq.v AS nights_quarter_mean, coll.mean_3m, coll.mean_6m, coll.mean_9m, coll.mean_12m,
         l.lag_1, l.lag_2, l.lag_3, l.lag_4, l.lag_5, l.lag_6, l.lag_7, l.lag_8, l.lag_9, l.lag_10, l.lag_11, l.lag_12
  FROM base b
  LEFT JOIN mm ON mm.municipality IS NOT DISTINCT FROM b.municipality AND mm.date = b.date
  LEFT JOIN mc ON mc.county IS NOT DISTINCT FROM b.county AND mc.date = b.date
  LEFT JOIN mp ON mp.province IS NOT DISTINCT FROM b.province AND mp.date = b.date
  LEFT JOIN mq ON mq.quarter = b.quarter
  LEFT JOIN coll ON coll.unit_id = b.unit_id AND coll.date = b.date
  LEFT JOIN lagged l ON l.row_id = b.row_id
)

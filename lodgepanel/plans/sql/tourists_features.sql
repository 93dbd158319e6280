-- Tourists feature table of the five leading tourist countries; rolling means collapsed by mean.
SELECT * FROM (
  WITH cut AS (
    SELECT * FROM panel
    WHERE country IN (SELECT country FROM panel GROUP BY country ORDER BY coalesce(sum(tourists), 0) DESC, country LIMIT 5)
  ), base AS (
    SELECT row_id, unit_id, period, country, unit_type, province, county, municipality, beds, tourists, received_at,
           CAST(period // 100 AS INTEGER) AS year, CAST(period % 100 AS INTEGER) AS month,
           make_date(period // 100, period % 100, 1) AS date,
           CAST(period // 100 * 10 + ((period % 100) - 1) // 3 + 1 AS DOUBLE) / 10 AS quarter
    FROM cut
  ), mm AS (SELECT municipality, date, avg(tourists) AS v FROM base GROUP BY municipality, date
  ), mc AS (SELECT county, date, avg(tourists) AS v FROM base GROUP BY county, date
  ), mp AS (SELECT province, date, avg(tourists) AS v FROM base GROUP BY province, date
  ), mq AS (SELECT quarter, avg(tourists) AS v FROM base GROUP BY quarter
  ), roll AS (
    SELECT row_id, unit_id, date, municipality,
      CASE WHEN count(*) OVER w3 = 3 AND count(tourists) OVER w3 = 3 THEN avg(tourists) OVER w3 END AS mean_3m,
      CASE WHEN count(*) OVER w6 = 6 AND count(tourists) OVER w6 = 6 THEN avg(tourists) OVER w6 END AS mean_6m,
      CASE WHEN count(*) OVER w9 = 9 AND count(tourists) OVER w9 = 9 THEN avg(tourists) OVER w9 END AS mean_9m,
      CASE WHEN count(*) OVER w12 = 12 AND count(tourists) OVER w12 = 12 THEN avg(tourists) OVER w12 END AS mean_12m
    FROM base
    WINDOW w3 AS (PARTITION BY municipality ORDER BY date, row_id ROWS BETWEEN 2 PRECEDING AND CURRENT ROW),
           w6 AS (PARTITION BY municipality ORDER BY date, row_id ROWS BETWEEN 5 PRECEDING AND CURRENT ROW),
           w9 AS (PARTITION BY municipality ORDER BY date, row_id ROWS BETWEEN 8 PRECEDING AND CURRENT ROW),
           w12 AS (PARTITION BY municipality ORDER BY date, row_id ROWS BETWEEN 11 PRECEDING AND CURRENT ROW)
  ), coll AS (
    SELECT unit_id, date, avg(mean_3m) AS mean_3m, avg(mean_6m) AS mean_6m, avg(mean_9m) AS mean_9m, avg(mean_12m) AS mean_12m
    FROM roll GROUP BY unit_id, date
  ), lagged AS (
    SELECT row_id,
      lag(tourists, 1) OVER w AS lag_1,
      lag(tourists, 2) OVER w AS lag_2,
      lag(tourists, 3) OVER w AS lag_3,
      lag(tourists, 4) OVER w AS lag_4,
      lag(tourists, 5) OVER w AS lag_5,
      lag(tourists, 6) OVER w AS lag_6,
      lag(tourists, 7) OVER w AS lag_7,
      lag(tourists, 8) OVER w AS lag_8,
      lag(tourists, 9) OVER w AS lag_9,
      lag(tourists, 10) OVER w AS lag_10,
      lag(tourists, 11) OVER w AS lag_11,
      lag(tourists, 12) OVER w AS lag_12
    FROM base
    WINDOW w AS (PARTITION BY unit_id, country ORDER BY date, row_id)
  )
  SELECT b.*, mm.v AS tourists_mean_municipality, mc.v AS tourists_mean_county, mp.v AS tourists_mean_province,
         mq.v AS tourists_quarter_mean, coll.mean_3m, coll.mean_6m, coll.mean_9m, coll.mean_12m,
         l.lag_1, l.lag_2, l.lag_3, l.lag_4, l.lag_5, l.lag_6, l.lag_7, l.lag_8, l.lag_9, l.lag_10, l.lag_11, l.lag_12
  FROM base b
  LEFT JOIN mm ON mm.municipality IS NOT DISTINCT FROM b.municipality AND mm.date = b.date
  LEFT JOIN mc ON mc.county IS NOT DISTINCT FROM b.county AND mc.date = b.date
  LEFT JOIN mp ON mp.province IS NOT DISTINCT FROM b.province AND mp.date = b.date
  LEFT JOIN mq ON mq.quarter = b.quarter
  LEFT JOIN coll ON coll.unit_id = b.unit_id AND coll.date = b.date
  LEFT JOIN lagged l ON l.row_id = b.row_id
)

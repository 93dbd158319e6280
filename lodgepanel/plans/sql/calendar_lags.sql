SELECT * FROM (
  WITH indexed AS (SELECT *, (period // 100) * 12 + period % 100 - 1 AS mi FROM panel),
  last_value AS (
    SELECT unit_id, country, mi, v FROM (
      SELECT unit_id, country, mi, tourists AS v,
             row_number() OVER (PARTITION BY unit_id, country, mi ORDER BY row_id DESC) AS rn FROM indexed
    ) WHERE rn = 1)
  SELECT p.row_id, l1.v AS lag_1, l2.v AS lag_2, l3.v AS lag_3, l4.v AS lag_4, l5.v AS lag_5, l6.v AS lag_6, l7.v AS lag_7, l8.v AS lag_8, l9.v AS lag_9, l10.v AS lag_10, l11.v AS lag_11, l12.v AS lag_12
  FROM indexed p
LEFT JOIN last_value l1 ON l1.unit_id = p.unit_id AND l1.country = p.country AND l1.mi = p.mi - 1
LEFT JOIN last_value l2 ON l2.unit_id = p.unit_id AND l2.country = p.country AND l2.mi = p.mi - 2
LEFT JOIN last_value l3 ON l3.unit_id = p.unit_id AND l3.country = p.country AND l3.mi = p.mi - 3
LEFT JOIN last_value l4 ON l4.unit_id = p.unit_id AND l4.country = p.country AND l4.mi = p.mi - 4
LEFT JOIN last_value l5 ON l5.unit_id = p.unit_id AND l5.country = p.country AND l5.mi = p.mi - 5
LEFT JOIN last_value l6 ON l6.unit_id = p.unit_id AND l6.country = p.country AND l6.mi = p.mi - 6
LEFT JOIN last_value l7 ON l7.unit_id = p.unit_id AND l7.country = p.country AND l7.mi = p.mi - 7
LEFT JOIN last_value l8 ON l8.unit_id = p.unit_id AND l8.country = p.country AND l8.mi = p.mi - 8
LEFT JOIN last_value l9 ON l9.unit_id = p.unit_id AND l9.country = p.country AND l9.mi = p.mi - 9
LEFT JOIN last_value l10 ON l10.unit_id = p.unit_id AND l10.country = p.country AND l10.mi = p.mi - 10
LEFT JOIN last_value l11 ON l11.unit_id = p.unit_id AND l11.country = p.country AND l11.mi = p.mi - 11
LEFT JOIN last_value l12 ON l12.unit_id = p.unit_id AND l12.country = p.country AND l12.mi = p.mi - 12
)

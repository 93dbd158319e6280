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
FROM panel
WINDOW w AS (PARTITION BY unit_id, country ORDER BY period, row_id)

SELECT row_id, year, month,
       CASE WHEN month BETWEEN 1 AND 12 THEN make_date(year, month, 1) END AS date,
       CASE WHEN month BETWEEN 1 AND 12 THEN (year * 10 + (month - 1) // 3 + 1) / 10.0::DOUBLE END AS quarter
FROM (SELECT row_id,
             CASE WHEN regexp_full_match(period, '[0-9]{6}') THEN CAST(substr(period, 1, 4) AS INTEGER) END AS year,
             CASE WHEN regexp_full_match(period, '[0-9]{6}') THEN CAST(substr(period, 5, 2) AS INTEGER) END AS month
      FROM (SELECT DISTINCT ON (row_id) * FROM reports ORDER BY row_id))

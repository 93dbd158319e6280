SELECT * FROM (
  SELECT p.row_id, p.unit_id, p.period, p.country, p.tourists, p.nights,
         coalesce(p.nights < p.tourists, false) AS fewer_nights,
         coalesce((SELECT sum(f.nights) FROM panel f WHERE f.unit_id = p.unit_id AND f.period = p.period)
                  > e.beds * day(last_day(make_date(p.period // 100, p.period % 100, 1))), false) AS over_capacity
  FROM panel p LEFT JOIN establishments e ON e.unit_id = p.unit_id
) WHERE fewer_nights OR over_capacity

SELECT p.unit_id, p.period, avg(r.mean_3m) AS mean_3m, avg(r.mean_6m) AS mean_6m,
       avg(r.mean_9m) AS mean_9m, avg(r.mean_12m) AS mean_12m
FROM panel p JOIN rolling r ON r.row_id = p.row_id
GROUP BY 1, 2

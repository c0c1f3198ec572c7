-- Reference result of the corrected trip drift job, for DuckDB over the tables as views.
WITH cv AS (SELECT id AS vehicle_id, list_filter(['Легковой', 'Грузовой фургон', 'Микроавтобус', 'Тягач', 'Самосвал', 'Рефрижератор'], lambda x: lower(x) = lower(trim(regexp_replace(body.vehicle_type, '\s+', ' ', 'g'))))[1] AS vehicle_type, body FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY loaded_at DESC) AS rn FROM vehicle_docs) WHERE rn = 1),
t AS (SELECT id, arg_max(coalesce(body.vehicle_id, -1), loaded_at) AS vehicle_id, count(DISTINCT loaded_at) > 1 AS again, max(loaded_at) AS latest, min(loaded_at) AS earliest FROM trip_docs GROUP BY id),
d AS (SELECT DISTINCT id, loaded_at, body.duration AS duration FROM trip_docs),
r AS (SELECT v.vehicle_type, t.again, a.duration AS now, b.duration AS first, CASE WHEN t.again THEN abs(a.duration - b.duration) END AS drift
      FROM t JOIN d a ON a.id = t.id AND a.loaded_at = t.latest JOIN d b ON b.id = t.id AND b.loaded_at = t.earliest LEFT JOIN cv v ON v.vehicle_id = t.vehicle_id)
SELECT vehicle_type, count(*) AS trips, count(*) FILTER (again) AS resent, count(*) FILTER (again AND now > first) AS longer,
       count(*) FILTER (again AND now < first) AS shorter, avg(drift) AS mean_drift, median(drift) AS median_drift
FROM r GROUP BY vehicle_type

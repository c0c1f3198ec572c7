-- Reference result of the late trip documents job, for DuckDB over the tables as views.
SELECT id AS trip_id, body.trip_date AS trip_date, loaded_at AS first_loaded_at,
       (loaded_at::DATE - body.trip_date)::INT AS days_late
FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY loaded_at ASC) AS rn FROM trip_docs)
WHERE rn = 1 AND body.trip_date IS NOT NULL AND (loaded_at::DATE - body.trip_date) > 7

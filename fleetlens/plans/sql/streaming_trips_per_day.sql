-- Reference result of the streaming trips per day job, for DuckDB over the tables as views.
WITH r AS (SELECT id, loaded_at, body.trip_date AS trip_date,
                  loaded_at < (body.trip_date + INTERVAL 8 DAY) AS on_time
           FROM trip_docs WHERE body IS NOT NULL AND body.trip_date IS NOT NULL)
SELECT trip_date, count(DISTINCT id) FILTER (WHERE on_time) AS trips, count(*) FILTER (WHERE NOT on_time) AS late_rows
FROM r GROUP BY trip_date

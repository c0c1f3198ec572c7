-- Reference result of the longest trips per vehicle job, for DuckDB over the tables as views.
WITH ct AS (
  SELECT id AS trip_id, body.driver_id AS driver_id, body.driver_name AS driver_name, body.trip_date AS trip_date,
         body.vehicle_id AS vehicle_id, body.waybill AS waybill, body.trip_address AS trip_address,
         body.duration AS duration, loaded_at, first_loaded_at
  FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY loaded_at DESC) AS rn,
               min(loaded_at) OVER (PARTITION BY id) AS first_loaded_at FROM trip_docs)
  WHERE rn = 1
),
r AS (SELECT vehicle_id, trip_id, duration,
             row_number() OVER (PARTITION BY vehicle_id ORDER BY duration DESC, trip_id ASC)::INT AS rank
      FROM ct WHERE vehicle_id IS NOT NULL AND duration IS NOT NULL)
SELECT vehicle_id, rank, trip_id, duration FROM r WHERE rank <= 3

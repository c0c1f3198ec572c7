-- Reference result of the drivers shared vehicle job, for DuckDB over the tables as views.
WITH ct AS (
  SELECT id AS trip_id, body.driver_id AS driver_id, body.driver_name AS driver_name, body.trip_date AS trip_date,
         body.vehicle_id AS vehicle_id, body.waybill AS waybill, body.trip_address AS trip_address,
         body.duration AS duration, loaded_at, first_loaded_at
  FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY loaded_at DESC) AS rn,
               min(loaded_at) OVER (PARTITION BY id) AS first_loaded_at FROM trip_docs)
  WHERE rn = 1
),
p AS (SELECT DISTINCT driver_id, vehicle_id FROM ct WHERE driver_id IS NOT NULL AND vehicle_id IS NOT NULL)
SELECT x.driver_id AS driver_a, y.driver_id AS driver_b, count(*) AS shared_vehicles
FROM p x JOIN p y ON x.vehicle_id = y.vehicle_id AND x.driver_id < y.driver_id
GROUP BY 1, 2 HAVING count(*) >= 2

-- Reference result of the vehicle trip link audit job, for DuckDB over the tables as views.
WITH ct AS (
  SELECT id AS trip_id, body.driver_id AS driver_id, body.driver_name AS driver_name, body.trip_date AS trip_date,
         body.vehicle_id AS vehicle_id, body.waybill AS waybill, body.trip_address AS trip_address,
         body.duration AS duration, loaded_at, first_loaded_at
  FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY loaded_at DESC) AS rn,
               min(loaded_at) OVER (PARTITION BY id) AS first_loaded_at FROM trip_docs)
  WHERE rn = 1
),
v AS (SELECT DISTINCT id AS vehicle_id FROM vehicle_docs)
SELECT 'used' AS kind, vehicle_id AS id FROM v WHERE vehicle_id IN (SELECT vehicle_id FROM ct WHERE vehicle_id IS NOT NULL)
UNION ALL
SELECT 'idle', vehicle_id FROM v WHERE vehicle_id NOT IN (SELECT vehicle_id FROM ct WHERE vehicle_id IS NOT NULL)
UNION ALL
SELECT 'orphan', trip_id FROM ct WHERE vehicle_id IS NOT NULL AND vehicle_id NOT IN (SELECT vehicle_id FROM v)

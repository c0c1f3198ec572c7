-- Reference result of the overdue vehicles still driven job, for DuckDB over the tables as views.
WITH cv AS (
  SELECT id AS vehicle_id, body.plate AS plate, body.vehicle_type AS vehicle_type, body.service_date AS service_date,
         body.fuel_per_100km AS fuel_per_100km, body.mileage AS mileage, body.inspection_report AS inspection_report,
         loaded_at
  FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY loaded_at DESC) AS rn FROM vehicle_docs)
  WHERE rn = 1
), ct AS (
  SELECT id AS trip_id, body.driver_id AS driver_id, body.driver_name AS driver_name, body.trip_date AS trip_date,
         body.vehicle_id AS vehicle_id, body.waybill AS waybill, body.trip_address AS trip_address,
         body.duration AS duration, loaded_at, first_loaded_at
  FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY loaded_at DESC) AS rn,
               min(loaded_at) OVER (PARTITION BY id) AS first_loaded_at FROM trip_docs)
  WHERE rn = 1
)
SELECT cv.vehicle_id, cv.service_date, count(*) AS december_trips, coalesce(sum((ct.duration)::DECIMAL(38,9))::DOUBLE, 0.0) AS december_hours
FROM cv JOIN ct ON ct.vehicle_id = cv.vehicle_id
WHERE cv.service_date IS NOT NULL AND (DATE '2026-01-01' - cv.service_date) > 365
  AND ct.trip_date BETWEEN DATE '2025-12-01' AND DATE '2025-12-31'
GROUP BY cv.vehicle_id, cv.service_date

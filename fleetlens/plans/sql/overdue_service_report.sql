-- Reference result of the overdue service report job, for DuckDB over the tables as views.
WITH cv AS (
  SELECT id AS vehicle_id, body.plate AS plate, body.vehicle_type AS vehicle_type, body.service_date AS service_date,
         body.fuel_per_100km AS fuel_per_100km, body.mileage AS mileage, body.inspection_report AS inspection_report,
         loaded_at
  FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY loaded_at DESC) AS rn FROM vehicle_docs)
  WHERE rn = 1
)
SELECT vehicle_id, service_date, (DATE '2026-01-01' - service_date)::INT AS days_since
FROM cv WHERE service_date IS NOT NULL AND (DATE '2026-01-01' - service_date) > 365

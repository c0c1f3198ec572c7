-- Reference result of the current vehicles job, for DuckDB over the tables as views.
SELECT id AS vehicle_id, body.plate AS plate, body.vehicle_type AS vehicle_type, body.service_date AS service_date,
       body.fuel_per_100km AS fuel_per_100km, body.mileage AS mileage, body.inspection_report AS inspection_report,
       loaded_at, versions
FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY loaded_at DESC) AS rn,
             count(DISTINCT loaded_at) OVER (PARTITION BY id) AS versions FROM vehicle_docs)
WHERE rn = 1

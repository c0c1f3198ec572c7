-- Reference result of the trip vehicle state job, for DuckDB over the tables as views.
WITH ct AS (
  SELECT id AS trip_id, body.vehicle_id AS vehicle_id, body.trip_date AS trip_date
  FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY loaded_at DESC) AS rn FROM trip_docs)
  WHERE rn = 1
), v AS (SELECT DISTINCT ON (id, loaded_at) id, loaded_at, body FROM vehicle_docs)
SELECT ct.trip_id, ct.vehicle_id, ct.trip_date, v.loaded_at AS known_at, v.body.mileage AS mileage, v.body.service_date AS service_date,
       v.body.inspection_report AS inspection_report
FROM ct ASOF LEFT JOIN v ON ct.vehicle_id = v.id AND ct.trip_date::TIMESTAMP > v.loaded_at

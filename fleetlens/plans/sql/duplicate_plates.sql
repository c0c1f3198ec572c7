-- Reference result of the duplicate plates job, for DuckDB over the tables as views.
WITH cv AS (
  SELECT id AS vehicle_id, body.plate AS plate, body.vehicle_type AS vehicle_type, body.service_date AS service_date,
         body.fuel_per_100km AS fuel_per_100km, body.mileage AS mileage, body.inspection_report AS inspection_report,
         loaded_at
  FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY loaded_at DESC) AS rn FROM vehicle_docs)
  WHERE rn = 1
)
SELECT trim(regexp_replace(translate(upper(plate), 'ABEKMHOPCTYX', 'АВЕКМНОРСТУХ'), '\s+', ' ', 'g')) AS plate,
       count(*) AS vehicles, min(vehicle_id) AS first_vehicle_id
FROM cv WHERE plate IS NOT NULL GROUP BY 1 HAVING count(*) >= 2

-- Reference result of the orphan trips by month job, for DuckDB over the tables as views.
WITH ct AS (
  SELECT id AS trip_id, body.driver_id AS driver_id, body.driver_name AS driver_name, body.trip_date AS trip_date,
         body.vehicle_id AS vehicle_id, body.waybill AS waybill, body.trip_address AS trip_address,
         body.duration AS duration, loaded_at, first_loaded_at
  FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY loaded_at DESC) AS rn,
               min(loaded_at) OVER (PARTITION BY id) AS first_loaded_at FROM trip_docs)
  WHERE rn = 1
),
v AS (SELECT DISTINCT id AS vehicle_id FROM vehicle_docs)
SELECT date_trunc('month', trip_date)::DATE AS month, count(*) AS trips,
       count(*) FILTER (WHERE ct.vehicle_id IS NOT NULL AND v.vehicle_id IS NULL) AS orphans,
       count(*) FILTER (WHERE ct.vehicle_id IS NULL) AS unlinked
FROM ct LEFT JOIN v ON v.vehicle_id = ct.vehicle_id
WHERE trip_date IS NOT NULL GROUP BY 1

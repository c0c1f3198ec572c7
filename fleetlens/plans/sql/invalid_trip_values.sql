-- Reference result of the invalid trip values job, for DuckDB over the tables as views.
WITH ct AS (
  SELECT id AS trip_id, body.driver_id AS driver_id, body.driver_name AS driver_name, body.trip_date AS trip_date,
         body.vehicle_id AS vehicle_id, body.waybill AS waybill, body.trip_address AS trip_address,
         body.duration AS duration, loaded_at, first_loaded_at
  FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY loaded_at DESC) AS rn,
               min(loaded_at) OVER (PARTITION BY id) AS first_loaded_at FROM trip_docs)
  WHERE rn = 1
),
v AS (SELECT DISTINCT id AS vid FROM vehicle_docs),
p AS (SELECT trip_id, unnest([
  CASE WHEN duration IS NULL THEN 'duration_missing' END,
  CASE WHEN duration NOT BETWEEN 0.3 AND 14.0 THEN 'duration_out_of_range' END,
  CASE WHEN trip_date IS NULL THEN 'date_missing' END,
  CASE WHEN trip_date NOT BETWEEN DATE '2025-07-01' AND DATE '2025-12-31' THEN 'date_out_of_range' END,
  CASE WHEN vehicle_id IS NULL THEN 'vehicle_missing' END,
  CASE WHEN vehicle_id IS NOT NULL AND vid IS NULL THEN 'vehicle_unknown' END,
  CASE WHEN driver_id IS NULL THEN 'driver_missing' END,
  CASE WHEN (waybill IS NULL OR trim(regexp_replace(waybill, '\s+', ' ', 'g')) = '') THEN 'waybill_missing' END]) AS problem
  FROM ct LEFT JOIN v ON v.vid = ct.vehicle_id)
SELECT trip_id, problem FROM p WHERE problem IS NOT NULL

-- Reference result of the remarks per month job, for DuckDB over the tables as views.
WITH ct AS (
  SELECT id AS trip_id, body.driver_id AS driver_id, body.driver_name AS driver_name, body.trip_date AS trip_date,
         body.vehicle_id AS vehicle_id, body.waybill AS waybill, body.trip_address AS trip_address,
         body.duration AS duration, loaded_at, first_loaded_at
  FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY loaded_at DESC) AS rn,
               min(loaded_at) OVER (PARTITION BY id) AS first_loaded_at FROM trip_docs)
  WHERE rn = 1
)
SELECT date_trunc('month', trip_date)::DATE AS month, lower(trim(regexp_replace(CASE WHEN regexp_matches(regexp_replace(waybill, '\s+', ' ', 'g'), 'особые отметки:([^.]*)', 'i') THEN regexp_extract(regexp_replace(waybill, '\s+', ' ', 'g'), 'особые отметки:([^.]*)', 1, 'i') END, '\s+', ' ', 'g'))) AS remark, count(*) AS trips
FROM ct WHERE trip_date IS NOT NULL GROUP BY 1, 2

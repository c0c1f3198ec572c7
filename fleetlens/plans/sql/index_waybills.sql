-- Reference result of the index waybills job, for DuckDB over the tables as views.
WITH ct AS (
  SELECT id AS trip_id, body.driver_id AS driver_id, body.driver_name AS driver_name, body.trip_date AS trip_date,
         body.vehicle_id AS vehicle_id, body.waybill AS waybill, body.trip_address AS trip_address,
         body.duration AS duration, loaded_at, first_loaded_at
  FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY loaded_at DESC) AS rn,
               min(loaded_at) OVER (PARTITION BY id) AS first_loaded_at FROM trip_docs)
  WHERE rn = 1
),
t AS (SELECT trip_id AS doc, coalesce(regexp_extract_all(lower(waybill), '[\p{L}\p{N}]+'), []) AS tk FROM ct),
p AS (SELECT doc, unnest(tk) AS term, unnest(range(0, len(tk)))::INTEGER AS pos FROM t)
SELECT term, doc AS trip_id, count(*) AS tf, list(pos ORDER BY pos) AS positions FROM p GROUP BY term, doc

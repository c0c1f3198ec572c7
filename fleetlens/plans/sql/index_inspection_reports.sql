-- Reference result of the index inspection reports job, for DuckDB over the tables as views.
WITH cv AS (
  SELECT id AS vehicle_id, body.plate AS plate, body.vehicle_type AS vehicle_type, body.service_date AS service_date,
         body.fuel_per_100km AS fuel_per_100km, body.mileage AS mileage, body.inspection_report AS inspection_report,
         loaded_at
  FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY loaded_at DESC) AS rn FROM vehicle_docs)
  WHERE rn = 1
),
t AS (SELECT vehicle_id AS doc, coalesce(regexp_extract_all(lower(inspection_report), '[\p{L}\p{N}]+'), []) AS tk FROM cv),
p AS (SELECT doc, unnest(tk) AS term, unnest(range(0, len(tk)))::INTEGER AS pos FROM t)
SELECT term, doc AS vehicle_id, count(*) AS tf, list(pos ORDER BY pos) AS positions FROM p GROUP BY term, doc

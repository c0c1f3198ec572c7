-- Reference result of the search reports phrase job, for DuckDB over the tables as views.
WITH cv AS (
  SELECT id AS vehicle_id, body.plate AS plate, body.vehicle_type AS vehicle_type, body.service_date AS service_date,
         body.fuel_per_100km AS fuel_per_100km, body.mileage AS mileage, body.inspection_report AS inspection_report,
         loaded_at
  FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY loaded_at DESC) AS rn FROM vehicle_docs)
  WHERE rn = 1
)
SELECT vehicle_id, occurrences FROM (
  SELECT vehicle_id, len(list_filter(range(1, len(tk) - 2 + 2), lambda i: tk[i + 0] = 'замена' AND tk[i + 1] = 'масла'))::BIGINT AS occurrences FROM (SELECT vehicle_id, coalesce(regexp_extract_all(lower(inspection_report), '[\p{L}\p{N}]+'), []) AS tk FROM cv))
WHERE occurrences > 0

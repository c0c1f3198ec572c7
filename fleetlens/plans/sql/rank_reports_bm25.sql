-- Reference result of the rank reports bm25 job, for DuckDB over the tables as views.
WITH cv AS (
  SELECT id AS vehicle_id, body.plate AS plate, body.vehicle_type AS vehicle_type, body.service_date AS service_date,
         body.fuel_per_100km AS fuel_per_100km, body.mileage AS mileage, body.inspection_report AS inspection_report,
         loaded_at
  FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY loaded_at DESC) AS rn FROM vehicle_docs)
  WHERE rn = 1
),
d AS (SELECT vehicle_id AS id, len(tk) AS dl, len(list_filter(tk, lambda x: x = 'вибрация')) AS tf0, len(list_filter(tk, lambda x: x = 'двигателя')) AS tf1 FROM (SELECT vehicle_id, coalesce(regexp_extract_all(lower(inspection_report), '[\p{L}\p{N}]+'), []) AS tk FROM cv) WHERE len(tk) > 0),
s AS (SELECT count(*) AS n, avg(dl) AS avgdl, count(*) FILTER (WHERE tf0 > 0) AS df0, count(*) FILTER (WHERE tf1 > 0) AS df1 FROM d),
r AS (SELECT id, round(CASE WHEN tf0 > 0 THEN ln(1 + (n - df0 + 0.5) / (df0 + 0.5)) * tf0 * 2.2 / (tf0 + 1.2 * (0.25 + 0.75 * dl / avgdl)) ELSE 0 END + CASE WHEN tf1 > 0 THEN ln(1 + (n - df1 + 0.5) / (df1 + 0.5)) * tf1 * 2.2 / (tf1 + 1.2 * (0.25 + 0.75 * dl / avgdl)) ELSE 0 END, 6) AS score FROM d, s)
SELECT row_number() OVER (ORDER BY score DESC, id ASC)::INTEGER AS rank, id AS vehicle_id, score
FROM r WHERE score > 0 ORDER BY score DESC, id ASC LIMIT 20

-- Reference result of the rank waybills bm25 job, for DuckDB over the tables as views.
WITH ct AS (
  SELECT id AS trip_id, body.driver_id AS driver_id, body.driver_name AS driver_name, body.trip_date AS trip_date,
         body.vehicle_id AS vehicle_id, body.waybill AS waybill, body.trip_address AS trip_address,
         body.duration AS duration, loaded_at, first_loaded_at
  FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY loaded_at DESC) AS rn,
               min(loaded_at) OVER (PARTITION BY id) AS first_loaded_at FROM trip_docs)
  WHERE rn = 1
),
d AS (SELECT trip_id AS id, len(tk) AS dl, len(list_filter(tk, lambda x: x = 'медикаменты')) AS tf0, len(list_filter(tk, lambda x: x = 'туманск')) AS tf1 FROM (SELECT trip_id, coalesce(regexp_extract_all(lower(waybill), '[\p{L}\p{N}]+'), []) AS tk FROM ct) WHERE len(tk) > 0),
s AS (SELECT count(*) AS n, avg(dl) AS avgdl, count(*) FILTER (WHERE tf0 > 0) AS df0, count(*) FILTER (WHERE tf1 > 0) AS df1 FROM d),
r AS (SELECT id, round(CASE WHEN tf0 > 0 THEN ln(1 + (n - df0 + 0.5) / (df0 + 0.5)) * tf0 * 2.2 / (tf0 + 1.2 * (0.25 + 0.75 * dl / avgdl)) ELSE 0 END + CASE WHEN tf1 > 0 THEN ln(1 + (n - df1 + 0.5) / (df1 + 0.5)) * tf1 * 2.2 / (tf1 + 1.2 * (0.25 + 0.75 * dl / avgdl)) ELSE 0 END, 6) AS score FROM d, s)
SELECT row_number() OVER (ORDER BY score DESC, id ASC)::INTEGER AS rank, id AS trip_id, score
FROM r WHERE score > 0 ORDER BY score DESC, id ASC LIMIT 10

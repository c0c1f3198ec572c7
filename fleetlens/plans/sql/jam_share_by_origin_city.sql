-- Reference result of the jam share by origin city job, for DuckDB over the tables as views.
WITH ct AS (
  SELECT id AS trip_id, body.driver_id AS driver_id, body.driver_name AS driver_name, body.trip_date AS trip_date,
         body.vehicle_id AS vehicle_id, body.waybill AS waybill, body.trip_address AS trip_address,
         body.duration AS duration, loaded_at, first_loaded_at
  FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY loaded_at DESC) AS rn,
               min(loaded_at) OVER (PARTITION BY id) AS first_loaded_at FROM trip_docs)
  WHERE rn = 1
),
t AS (SELECT lower(trim(regexp_replace(CASE WHEN regexp_matches(regexp_replace(waybill, '\s+', ' ', 'g'), 'маршрут:([^,]*),', 'i') THEN regexp_extract(regexp_replace(waybill, '\s+', ' ', 'g'), 'маршрут:([^,]*),', 1, 'i') END, '\s+', ' ', 'g'))) AS origin_city,
             len(list_filter(range(1, len(tk) - 3 + 2), lambda i: tk[i + 0] = 'пробка' AND tk[i + 1] = 'на' AND tk[i + 2] = 'мкад')) > 0 AS jam
      FROM (SELECT waybill, coalesce(regexp_extract_all(lower(waybill), '[\p{L}\p{N}]+'), []) AS tk FROM ct))
SELECT origin_city, count(*) AS trips, count(*) FILTER (WHERE jam) AS jammed,
       count(*) FILTER (WHERE jam) / count(*) AS share
FROM t WHERE origin_city IS NOT NULL GROUP BY origin_city

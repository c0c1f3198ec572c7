-- Reference result of the empty runs between cities job, for DuckDB over the tables as views.
WITH ct AS (
  SELECT id AS trip_id, body.driver_id AS driver_id, body.driver_name AS driver_name, body.trip_date AS trip_date,
         body.vehicle_id AS vehicle_id, body.waybill AS waybill, body.trip_address AS trip_address,
         body.duration AS duration, loaded_at, first_loaded_at
  FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY loaded_at DESC) AS rn,
               min(loaded_at) OVER (PARTITION BY id) AS first_loaded_at FROM trip_docs)
  WHERE rn = 1
),
r AS (SELECT trip_id, vehicle_id, trip_date, lower(trim(regexp_replace(CASE WHEN regexp_matches(regexp_replace(waybill, '\s+', ' ', 'g'), 'маршрут: ?([^,]*), (.*?) д\.([0-9]+) ?(?:→|->) ?([^,]*), (.*?) д\.([0-9]+)\.', 'i') THEN regexp_extract(regexp_replace(waybill, '\s+', ' ', 'g'), 'маршрут: ?([^,]*), (.*?) д\.([0-9]+) ?(?:→|->) ?([^,]*), (.*?) д\.([0-9]+)\.', 1, 'i') END, '\s+', ' ', 'g'))) AS origin, lower(trim(regexp_replace(CASE WHEN regexp_matches(regexp_replace(waybill, '\s+', ' ', 'g'), 'маршрут: ?([^,]*), (.*?) д\.([0-9]+) ?(?:→|->) ?([^,]*), (.*?) д\.([0-9]+)\.', 'i') THEN regexp_extract(regexp_replace(waybill, '\s+', ' ', 'g'), 'маршрут: ?([^,]*), (.*?) д\.([0-9]+) ?(?:→|->) ?([^,]*), (.*?) д\.([0-9]+)\.', 4, 'i') END, '\s+', ' ', 'g'))) AS dest FROM ct
  WHERE vehicle_id IS NOT NULL AND trip_date IS NOT NULL),
n AS (SELECT vehicle_id, dest AS from_city, trip_date, lead(origin) OVER w AS to_city, lead(trip_date) OVER w AS next_date
      FROM r WINDOW w AS (PARTITION BY vehicle_id ORDER BY trip_date, trip_id))
SELECT from_city, to_city, count(*) AS runs, count(DISTINCT vehicle_id) AS vehicles, avg(next_date - trip_date) AS mean_days
FROM n WHERE from_city <> to_city GROUP BY from_city, to_city

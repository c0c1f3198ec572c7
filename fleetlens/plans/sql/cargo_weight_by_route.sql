-- Reference result of the cargo weight by route job, for DuckDB over the tables as views.
WITH ct AS (
  SELECT id AS trip_id, body.driver_id AS driver_id, body.driver_name AS driver_name, body.trip_date AS trip_date,
         body.vehicle_id AS vehicle_id, body.waybill AS waybill, body.trip_address AS trip_address,
         body.duration AS duration, loaded_at, first_loaded_at
  FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY loaded_at DESC) AS rn,
               min(loaded_at) OVER (PARTITION BY id) AS first_loaded_at FROM trip_docs)
  WHERE rn = 1
),
t AS (SELECT lower(trim(regexp_replace(CASE WHEN regexp_matches(regexp_replace(waybill, '\s+', ' ', 'g'), 'маршрут: ?([^,]*), (.*?) д\.([0-9]+) ?(?:→|->) ?([^,]*), (.*?) д\.([0-9]+)\.', 'i') THEN regexp_extract(regexp_replace(waybill, '\s+', ' ', 'g'), 'маршрут: ?([^,]*), (.*?) д\.([0-9]+) ?(?:→|->) ?([^,]*), (.*?) д\.([0-9]+)\.', 1, 'i') END, '\s+', ' ', 'g'))) AS origin_city, lower(trim(regexp_replace(CASE WHEN regexp_matches(regexp_replace(waybill, '\s+', ' ', 'g'), 'маршрут: ?([^,]*), (.*?) д\.([0-9]+) ?(?:→|->) ?([^,]*), (.*?) д\.([0-9]+)\.', 'i') THEN regexp_extract(regexp_replace(waybill, '\s+', ' ', 'g'), 'маршрут: ?([^,]*), (.*?) д\.([0-9]+) ?(?:→|->) ?([^,]*), (.*?) д\.([0-9]+)\.', 4, 'i') END, '\s+', ' ', 'g'))) AS dest_city,
             TRY_CAST(CASE WHEN regexp_matches(regexp_replace(waybill, '\s+', ' ', 'g'), 'вес: ?([0-9]+) ?кг', 'i') THEN regexp_extract(regexp_replace(waybill, '\s+', ' ', 'g'), 'вес: ?([0-9]+) ?кг', 1, 'i') END AS BIGINT) AS w FROM ct)
SELECT origin_city, dest_city, count(*) AS trips, coalesce(sum(w), 0)::BIGINT AS weight_kg,
       count(*) FILTER (WHERE w IS NULL) AS unweighed
FROM t WHERE origin_city IS NOT NULL GROUP BY 1, 2

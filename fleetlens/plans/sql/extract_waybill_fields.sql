-- Reference result of the extract waybill fields job, for DuckDB over the tables as views.
WITH ct AS (
  SELECT id AS trip_id, body.driver_id AS driver_id, body.driver_name AS driver_name, body.trip_date AS trip_date,
         body.vehicle_id AS vehicle_id, body.waybill AS waybill, body.trip_address AS trip_address,
         body.duration AS duration, loaded_at, first_loaded_at
  FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY loaded_at DESC) AS rn,
               min(loaded_at) OVER (PARTITION BY id) AS first_loaded_at FROM trip_docs)
  WHERE rn = 1
)
SELECT trip_id,
       trim(regexp_replace(CASE WHEN regexp_matches(regexp_replace(waybill, '\s+', ' ', 'g'), 'маршрут: ?([^,]*), (.*?) д\.([0-9]+) ?(?:→|->) ?([^,]*), (.*?) д\.([0-9]+)\.', 'i') THEN regexp_extract(regexp_replace(waybill, '\s+', ' ', 'g'), 'маршрут: ?([^,]*), (.*?) д\.([0-9]+) ?(?:→|->) ?([^,]*), (.*?) д\.([0-9]+)\.', 1, 'i') END, '\s+', ' ', 'g')) AS origin_city, trim(regexp_replace(CASE WHEN regexp_matches(regexp_replace(waybill, '\s+', ' ', 'g'), 'маршрут: ?([^,]*), (.*?) д\.([0-9]+) ?(?:→|->) ?([^,]*), (.*?) д\.([0-9]+)\.', 'i') THEN regexp_extract(regexp_replace(waybill, '\s+', ' ', 'g'), 'маршрут: ?([^,]*), (.*?) д\.([0-9]+) ?(?:→|->) ?([^,]*), (.*?) д\.([0-9]+)\.', 2, 'i') END, '\s+', ' ', 'g')) AS origin_street,
       TRY_CAST(CASE WHEN regexp_matches(regexp_replace(waybill, '\s+', ' ', 'g'), 'маршрут: ?([^,]*), (.*?) д\.([0-9]+) ?(?:→|->) ?([^,]*), (.*?) д\.([0-9]+)\.', 'i') THEN regexp_extract(regexp_replace(waybill, '\s+', ' ', 'g'), 'маршрут: ?([^,]*), (.*?) д\.([0-9]+) ?(?:→|->) ?([^,]*), (.*?) д\.([0-9]+)\.', 3, 'i') END AS INTEGER) AS origin_house,
       trim(regexp_replace(CASE WHEN regexp_matches(regexp_replace(waybill, '\s+', ' ', 'g'), 'маршрут: ?([^,]*), (.*?) д\.([0-9]+) ?(?:→|->) ?([^,]*), (.*?) д\.([0-9]+)\.', 'i') THEN regexp_extract(regexp_replace(waybill, '\s+', ' ', 'g'), 'маршрут: ?([^,]*), (.*?) д\.([0-9]+) ?(?:→|->) ?([^,]*), (.*?) д\.([0-9]+)\.', 4, 'i') END, '\s+', ' ', 'g')) AS dest_city, trim(regexp_replace(CASE WHEN regexp_matches(regexp_replace(waybill, '\s+', ' ', 'g'), 'маршрут: ?([^,]*), (.*?) д\.([0-9]+) ?(?:→|->) ?([^,]*), (.*?) д\.([0-9]+)\.', 'i') THEN regexp_extract(regexp_replace(waybill, '\s+', ' ', 'g'), 'маршрут: ?([^,]*), (.*?) д\.([0-9]+) ?(?:→|->) ?([^,]*), (.*?) д\.([0-9]+)\.', 5, 'i') END, '\s+', ' ', 'g')) AS dest_street,
       TRY_CAST(CASE WHEN regexp_matches(regexp_replace(waybill, '\s+', ' ', 'g'), 'маршрут: ?([^,]*), (.*?) д\.([0-9]+) ?(?:→|->) ?([^,]*), (.*?) д\.([0-9]+)\.', 'i') THEN regexp_extract(regexp_replace(waybill, '\s+', ' ', 'g'), 'маршрут: ?([^,]*), (.*?) д\.([0-9]+) ?(?:→|->) ?([^,]*), (.*?) д\.([0-9]+)\.', 6, 'i') END AS INTEGER) AS dest_house,
       lower(trim(regexp_replace(CASE WHEN regexp_matches(regexp_replace(waybill, '\s+', ' ', 'g'), 'груз: ?([^.]*)\.', 'i') THEN regexp_extract(regexp_replace(waybill, '\s+', ' ', 'g'), 'груз: ?([^.]*)\.', 1, 'i') END, '\s+', ' ', 'g'))) AS cargo, TRY_CAST(CASE WHEN regexp_matches(regexp_replace(waybill, '\s+', ' ', 'g'), 'вес: ?([0-9]+) ?кг', 'i') THEN regexp_extract(regexp_replace(waybill, '\s+', ' ', 'g'), 'вес: ?([0-9]+) ?кг', 1, 'i') END AS BIGINT) AS weight_kg,
       lower(trim(regexp_replace(CASE WHEN regexp_matches(regexp_replace(waybill, '\s+', ' ', 'g'), 'особые отметки:([^.]*)', 'i') THEN regexp_extract(regexp_replace(waybill, '\s+', ' ', 'g'), 'особые отметки:([^.]*)', 1, 'i') END, '\s+', ' ', 'g'))) AS remark
FROM ct

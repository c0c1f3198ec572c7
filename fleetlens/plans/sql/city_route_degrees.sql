-- Reference result of the city route degrees job, for DuckDB over the tables as views.
WITH ct AS (
  SELECT id AS trip_id, body.driver_id AS driver_id, body.driver_name AS driver_name, body.trip_date AS trip_date,
         body.vehicle_id AS vehicle_id, body.waybill AS waybill, body.trip_address AS trip_address,
         body.duration AS duration, loaded_at, first_loaded_at
  FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY loaded_at DESC) AS rn,
               min(loaded_at) OVER (PARTITION BY id) AS first_loaded_at FROM trip_docs)
  WHERE rn = 1
),
r AS (SELECT lower(trim(regexp_replace(CASE WHEN regexp_matches(regexp_replace(waybill, '\s+', ' ', 'g'), 'маршрут: ?([^,]*), (.*?) д\.([0-9]+) ?(?:→|->) ?([^,]*), (.*?) д\.([0-9]+)\.', 'i') THEN regexp_extract(regexp_replace(waybill, '\s+', ' ', 'g'), 'маршрут: ?([^,]*), (.*?) д\.([0-9]+) ?(?:→|->) ?([^,]*), (.*?) д\.([0-9]+)\.', 1, 'i') END, '\s+', ' ', 'g'))) AS src, lower(trim(regexp_replace(CASE WHEN regexp_matches(regexp_replace(waybill, '\s+', ' ', 'g'), 'маршрут: ?([^,]*), (.*?) д\.([0-9]+) ?(?:→|->) ?([^,]*), (.*?) д\.([0-9]+)\.', 'i') THEN regexp_extract(regexp_replace(waybill, '\s+', ' ', 'g'), 'маршрут: ?([^,]*), (.*?) д\.([0-9]+) ?(?:→|->) ?([^,]*), (.*?) д\.([0-9]+)\.', 4, 'i') END, '\s+', ' ', 'g'))) AS dst FROM ct),
l AS (SELECT * FROM r WHERE src IS NOT NULL AND dst IS NOT NULL),
ends AS (SELECT src AS city, dst AS other, 1 AS o, 0 AS i FROM l UNION ALL SELECT dst, src, 0, 1 FROM l)
SELECT city, sum(o)::BIGINT AS outbound, sum(i)::BIGINT AS inbound, count(DISTINCT other) FILTER (WHERE other <> city) AS partners
FROM ends GROUP BY city

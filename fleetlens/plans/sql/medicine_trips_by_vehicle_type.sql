-- Reference result of the medicine trips by vehicle type job, for DuckDB over the tables as views.
WITH cv AS (
  SELECT id AS vehicle_id, body.plate AS plate, body.vehicle_type AS vehicle_type, body.service_date AS service_date,
         body.fuel_per_100km AS fuel_per_100km, body.mileage AS mileage, body.inspection_report AS inspection_report,
         loaded_at
  FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY loaded_at DESC) AS rn FROM vehicle_docs)
  WHERE rn = 1
), ct AS (
  SELECT id AS trip_id, body.driver_id AS driver_id, body.driver_name AS driver_name, body.trip_date AS trip_date,
         body.vehicle_id AS vehicle_id, body.waybill AS waybill, body.trip_address AS trip_address,
         body.duration AS duration, loaded_at, first_loaded_at
  FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY loaded_at DESC) AS rn,
               min(loaded_at) OVER (PARTITION BY id) AS first_loaded_at FROM trip_docs)
  WHERE rn = 1
),
v AS (SELECT vehicle_id, CASE lower(trim(regexp_replace(vehicle_type, '\s+', ' ', 'g')))
    WHEN 'легковой' THEN 'Легковой' WHEN 'грузовой фургон' THEN 'Грузовой фургон'
    WHEN 'микроавтобус' THEN 'Микроавтобус' WHEN 'тягач' THEN 'Тягач'
    WHEN 'самосвал' THEN 'Самосвал' WHEN 'рефрижератор' THEN 'Рефрижератор' END AS vehicle_type FROM cv),
t AS (SELECT trip_id, vehicle_id, duration, coalesce(TRY_CAST(CASE WHEN regexp_matches(regexp_replace(waybill, '\s+', ' ', 'g'), 'вес: ?([0-9]+) ?кг', 'i') THEN regexp_extract(regexp_replace(waybill, '\s+', ' ', 'g'), 'вес: ?([0-9]+) ?кг', 1, 'i') END AS BIGINT), 0) AS w FROM ct
      WHERE list_contains(coalesce(regexp_extract_all(lower(waybill), '[\p{L}\p{N}]+'), []), 'медикаменты'))
SELECT v.vehicle_type, count(*) AS trips, coalesce(sum((t.duration)::DECIMAL(38,9))::DOUBLE, 0.0) AS hours, coalesce(sum(t.w), 0)::BIGINT AS weight_kg
FROM t JOIN v ON v.vehicle_id = t.vehicle_id
GROUP BY v.vehicle_type

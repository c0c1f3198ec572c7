-- Reference result of the oil change usage by type job, for DuckDB over the tables as views.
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
m AS (SELECT vehicle_id, CASE lower(trim(regexp_replace(vehicle_type, '\s+', ' ', 'g')))
    WHEN 'легковой' THEN 'Легковой' WHEN 'грузовой фургон' THEN 'Грузовой фургон'
    WHEN 'микроавтобус' THEN 'Микроавтобус' WHEN 'тягач' THEN 'Тягач'
    WHEN 'самосвал' THEN 'Самосвал' WHEN 'рефрижератор' THEN 'Рефрижератор' END AS vehicle_type FROM cv
      WHERE len(list_filter(range(1, len(coalesce(regexp_extract_all(lower(inspection_report), '[\p{L}\p{N}]+'), [])) - 2 + 2), lambda i: coalesce(regexp_extract_all(lower(inspection_report), '[\p{L}\p{N}]+'), [])[i + 0] = 'замена' AND coalesce(regexp_extract_all(lower(inspection_report), '[\p{L}\p{N}]+'), [])[i + 1] = 'масла')) > 0)
SELECT m.vehicle_type, count(DISTINCT m.vehicle_id) AS vehicles, count(ct.trip_id) AS trips, coalesce(sum((ct.duration)::DECIMAL(38,9))::DOUBLE, 0.0) AS hours
FROM m LEFT JOIN ct ON ct.vehicle_id = m.vehicle_id
GROUP BY m.vehicle_type

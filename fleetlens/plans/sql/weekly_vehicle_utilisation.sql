-- Reference result of the weekly vehicle utilisation job, for DuckDB over the tables as views.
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
w AS (SELECT vehicle_id, date_trunc('week', trip_date)::DATE AS week, count(*) AS trips, coalesce(sum((duration)::DECIMAL(38,9))::DOUBLE, 0.0) AS hours
      FROM ct WHERE vehicle_id IS NOT NULL AND trip_date IS NOT NULL GROUP BY 1, 2),
cal AS (SELECT vehicle_id, unnest(generate_series(min(week), max(week), INTERVAL 7 DAY))::DATE AS week FROM w GROUP BY vehicle_id)
SELECT cal.vehicle_id, CASE lower(trim(regexp_replace(cv.vehicle_type, '\s+', ' ', 'g')))
    WHEN 'легковой' THEN 'Легковой' WHEN 'грузовой фургон' THEN 'Грузовой фургон'
    WHEN 'микроавтобус' THEN 'Микроавтобус' WHEN 'тягач' THEN 'Тягач'
    WHEN 'самосвал' THEN 'Самосвал' WHEN 'рефрижератор' THEN 'Рефрижератор' END AS vehicle_type, cal.week, coalesce(w.trips, 0)::BIGINT AS trips, coalesce(w.hours, 0.0) AS hours
FROM cal LEFT JOIN w USING (vehicle_id, week) JOIN cv ON cv.vehicle_id = cal.vehicle_id

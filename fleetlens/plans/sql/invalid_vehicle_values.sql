-- Reference result of the invalid vehicle values job, for DuckDB over the tables as views.
WITH cv AS (
  SELECT id AS vehicle_id, body.plate AS plate, body.vehicle_type AS vehicle_type, body.service_date AS service_date,
         body.fuel_per_100km AS fuel_per_100km, body.mileage AS mileage, body.inspection_report AS inspection_report,
         loaded_at
  FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY loaded_at DESC) AS rn FROM vehicle_docs)
  WHERE rn = 1
),
p AS (SELECT vehicle_id, unnest([
  CASE WHEN fuel_per_100km IS NULL THEN 'fuel_missing' END,
  CASE WHEN fuel_per_100km NOT BETWEEN 6.5 AND 28.0 THEN 'fuel_out_of_range' END,
  CASE WHEN mileage IS NULL THEN 'mileage_missing' END,
  CASE WHEN mileage NOT BETWEEN 5000 AND 350000 THEN 'mileage_out_of_range' END,
  CASE WHEN service_date IS NULL THEN 'service_date_missing' END,
  CASE WHEN service_date > DATE '2026-01-01' THEN 'service_date_future' END,
  CASE WHEN (CASE lower(trim(regexp_replace(vehicle_type, '\s+', ' ', 'g')))
    WHEN 'легковой' THEN 'Легковой' WHEN 'грузовой фургон' THEN 'Грузовой фургон'
    WHEN 'микроавтобус' THEN 'Микроавтобус' WHEN 'тягач' THEN 'Тягач'
    WHEN 'самосвал' THEN 'Самосвал' WHEN 'рефрижератор' THEN 'Рефрижератор' END) IS NULL THEN 'type_unknown' END,
  CASE WHEN plate IS NULL THEN 'plate_missing' END,
  CASE WHEN NOT regexp_full_match(plate, '[АВЕКМНОРСТУХ][0-9]{3}[АВЕКМНОРСТУХ]{2} (1[0-9]{2}|[1-9][0-9])') THEN 'plate_malformed' END,
  CASE WHEN (inspection_report IS NULL OR trim(regexp_replace(inspection_report, '\s+', ' ', 'g')) = '') THEN 'report_missing' END]) AS problem FROM cv)
SELECT vehicle_id, problem FROM p WHERE problem IS NOT NULL

-- Reference result of the search reports terms job, for DuckDB over the tables as views.
WITH cv AS (
  SELECT id AS vehicle_id, body.plate AS plate, body.vehicle_type AS vehicle_type, body.service_date AS service_date,
         body.fuel_per_100km AS fuel_per_100km, body.mileage AS mileage, body.inspection_report AS inspection_report,
         loaded_at
  FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY loaded_at DESC) AS rn FROM vehicle_docs)
  WHERE rn = 1
)
SELECT vehicle_id FROM cv
WHERE CASE lower(trim(regexp_replace(vehicle_type, '\s+', ' ', 'g')))
    WHEN 'легковой' THEN 'Легковой' WHEN 'грузовой фургон' THEN 'Грузовой фургон'
    WHEN 'микроавтобус' THEN 'Микроавтобус' WHEN 'тягач' THEN 'Тягач'
    WHEN 'самосвал' THEN 'Самосвал' WHEN 'рефрижератор' THEN 'Рефрижератор' END = 'Тягач'
  AND len(list_filter(coalesce(regexp_extract_all(lower(inspection_report), '[\p{L}\p{N}]+'), []), lambda x: starts_with(x, 'двигател'))) > 0
  AND len(list_filter(coalesce(regexp_extract_all(lower(inspection_report), '[\p{L}\p{N}]+'), []), lambda x: starts_with(x, 'вибрац'))) = 0

-- Reference result of the service year type top job, for DuckDB over the tables as views.
WITH cv AS (
  SELECT id AS vehicle_id, body.plate AS plate, body.vehicle_type AS vehicle_type, body.service_date AS service_date,
         body.fuel_per_100km AS fuel_per_100km, body.mileage AS mileage, body.inspection_report AS inspection_report,
         loaded_at
  FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY loaded_at DESC) AS rn FROM vehicle_docs)
  WHERE rn = 1
),
c AS (SELECT year(service_date)::INT AS year, CASE lower(trim(regexp_replace(vehicle_type, '\s+', ' ', 'g')))
    WHEN 'легковой' THEN 'Легковой' WHEN 'грузовой фургон' THEN 'Грузовой фургон'
    WHEN 'микроавтобус' THEN 'Микроавтобус' WHEN 'тягач' THEN 'Тягач'
    WHEN 'самосвал' THEN 'Самосвал' WHEN 'рефрижератор' THEN 'Рефрижератор' END AS vehicle_type, count(*) AS vehicles
      FROM cv WHERE service_date IS NOT NULL AND CASE lower(trim(regexp_replace(vehicle_type, '\s+', ' ', 'g')))
    WHEN 'легковой' THEN 'Легковой' WHEN 'грузовой фургон' THEN 'Грузовой фургон'
    WHEN 'микроавтобус' THEN 'Микроавтобус' WHEN 'тягач' THEN 'Тягач'
    WHEN 'самосвал' THEN 'Самосвал' WHEN 'рефрижератор' THEN 'Рефрижератор' END IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY year ORDER BY vehicles DESC, vehicle_type ASC)::INT AS rank FROM c)
SELECT year, rank, vehicle_type, vehicles FROM r WHERE rank <= 3

-- Reference result of the fuel mileage stats by type job, for DuckDB over the tables as views.
WITH cv AS (
  SELECT id AS vehicle_id, body.plate AS plate, body.vehicle_type AS vehicle_type, body.service_date AS service_date,
         body.fuel_per_100km AS fuel_per_100km, body.mileage AS mileage, body.inspection_report AS inspection_report,
         loaded_at
  FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY loaded_at DESC) AS rn FROM vehicle_docs)
  WHERE rn = 1
)
SELECT CASE lower(trim(regexp_replace(vehicle_type, '\s+', ' ', 'g')))
    WHEN 'легковой' THEN 'Легковой' WHEN 'грузовой фургон' THEN 'Грузовой фургон'
    WHEN 'микроавтобус' THEN 'Микроавтобус' WHEN 'тягач' THEN 'Тягач'
    WHEN 'самосвал' THEN 'Самосвал' WHEN 'рефрижератор' THEN 'Рефрижератор' END AS vehicle_type, count(*) AS vehicles, count(DISTINCT plate) AS plates,
       min(fuel_per_100km) AS fuel_min, max(fuel_per_100km) AS fuel_max, (sum((fuel_per_100km)::DECIMAL(38,9))::DOUBLE / count(fuel_per_100km)) AS fuel_mean,
       sum(mileage)::BIGINT AS mileage_sum, quantile_cont(mileage, 0.5)::DOUBLE AS mileage_median,
       quantile_cont(mileage, 0.9)::DOUBLE AS mileage_p90
FROM cv GROUP BY 1

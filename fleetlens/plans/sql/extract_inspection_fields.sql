-- Reference result of the extract inspection fields job, for DuckDB over the tables as views.
WITH cv AS (
  SELECT id AS vehicle_id, body.plate AS plate, body.vehicle_type AS vehicle_type, body.service_date AS service_date,
         body.fuel_per_100km AS fuel_per_100km, body.mileage AS mileage, body.inspection_report AS inspection_report,
         loaded_at
  FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY loaded_at DESC) AS rn FROM vehicle_docs)
  WHERE rn = 1
)
SELECT vehicle_id,
       CASE WHEN contains(lower(regexp_replace(inspection_report, '\s+', ' ', 'g')), 'двигатель работает ровно') THEN 'Двигатель работает ровно'
            WHEN contains(lower(regexp_replace(inspection_report, '\s+', ' ', 'g')), 'обнаружена незначительная вибрация двигателя') THEN 'Обнаружена незначительная вибрация двигателя'
            WHEN contains(lower(regexp_replace(inspection_report, '\s+', ' ', 'g')), 'требуется замена масла') THEN 'Требуется замена масла' END AS engine,
       CASE WHEN contains(lower(regexp_replace(inspection_report, '\s+', ' ', 'g')), 'кузов без повреждений') THEN 'Кузов без повреждений'
            WHEN contains(lower(regexp_replace(inspection_report, '\s+', ' ', 'g')), 'имеются мелкие царапины на левом борту') THEN 'Имеются мелкие царапины на левом борту'
            WHEN contains(lower(regexp_replace(inspection_report, '\s+', ' ', 'g')), 'требуется покраска заднего бампера') THEN 'Требуется покраска заднего бампера' END AS bodywork,
       try(make_date(TRY_CAST(CASE WHEN regexp_matches(regexp_replace(inspection_report, '\s+', ' ', 'g'), 'техосмотр ([0-9]{1,2})\.([0-9]{1,2})\.([0-9]{4})', 'i') THEN regexp_extract(regexp_replace(inspection_report, '\s+', ' ', 'g'), 'техосмотр ([0-9]{1,2})\.([0-9]{1,2})\.([0-9]{4})', 3, 'i') END AS INTEGER), TRY_CAST(CASE WHEN regexp_matches(regexp_replace(inspection_report, '\s+', ' ', 'g'), 'техосмотр ([0-9]{1,2})\.([0-9]{1,2})\.([0-9]{4})', 'i') THEN regexp_extract(regexp_replace(inspection_report, '\s+', ' ', 'g'), 'техосмотр ([0-9]{1,2})\.([0-9]{1,2})\.([0-9]{4})', 1, 'i') END AS INTEGER),
                     TRY_CAST(CASE WHEN regexp_matches(regexp_replace(inspection_report, '\s+', ' ', 'g'), 'техосмотр ([0-9]{1,2})\.([0-9]{1,2})\.([0-9]{4})', 'i') THEN regexp_extract(regexp_replace(inspection_report, '\s+', ' ', 'g'), 'техосмотр ([0-9]{1,2})\.([0-9]{1,2})\.([0-9]{4})', 2, 'i') END AS INTEGER))) AS inspection_date,
       contains(lower(regexp_replace(inspection_report, '\s+', ' ', 'g')), 'замена масла') AS oil_change
FROM cv

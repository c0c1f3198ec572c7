-- Reference result of the ingest monitor hourly job, for DuckDB over the tables as views.
WITH r AS (SELECT file, date_trunc('hour', received_at)::TIMESTAMP AS window_start,
       CASE WHEN file = 'cars.json' THEN CASE WHEN trim(line) = '' THEN 'blank_line' WHEN j IS NULL THEN 'malformed_json' WHEN json_type(j) <> 'OBJECT' THEN 'not_an_object' WHEN coalesce(json_type(j, '$.id'), 'ABSENT') NOT IN ('BIGINT', 'UBIGINT') THEN 'id_not_integer' WHEN coalesce(json_type(j, '$.doc_type'), 'ABSENT') <> 'VARCHAR' THEN 'doc_type_not_string' WHEN NOT (coalesce(json_type(j, '$.index'), 'ABSENT') = 'VARCHAR' AND (j->>'$.index') = 'cars') THEN 'index_mismatch' WHEN coalesce(json_type(j, '$.body'), 'ABSENT') <> 'OBJECT' THEN 'body_missing' WHEN NOT coalesce(json_type(j, '$.body."id_машины"'), 'ABSENT') IN ('BIGINT', 'UBIGINT', 'NULL', 'ABSENT') THEN 'bad_vehicle_id' WHEN NOT coalesce(json_type(j, '$.body."регистрационный_номер"'), 'ABSENT') IN ('VARCHAR', 'NULL', 'ABSENT') THEN 'bad_plate' WHEN NOT coalesce(json_type(j, '$.body."тип_машины"'), 'ABSENT') IN ('VARCHAR', 'NULL', 'ABSENT') THEN 'bad_vehicle_type' WHEN NOT (coalesce(json_type(j, '$.body."дата_профилактики"'), 'ABSENT') IN ('NULL', 'ABSENT') OR (coalesce(json_type(j, '$.body."дата_профилактики"'), 'ABSENT') = 'VARCHAR' AND regexp_full_match((j->>'$.body."дата_профилактики"'), '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND TRY_CAST((j->>'$.body."дата_профилактики"') AS DATE) IS NOT NULL)) THEN 'bad_service_date' WHEN NOT coalesce(json_type(j, '$.body."расход_горючего_на_100_км"'), 'ABSENT') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'NULL', 'ABSENT') THEN 'bad_fuel_per_100km' WHEN NOT coalesce(json_type(j, '$.body."пробег"'), 'ABSENT') IN ('BIGINT', 'UBIGINT', 'NULL', 'ABSENT') THEN 'bad_mileage' WHEN NOT coalesce(json_type(j, '$.body."акт_осмотра_машины"'), 'ABSENT') IN ('VARCHAR', 'NULL', 'ABSENT') THEN 'bad_inspection_report' END WHEN file = 'drivers.json' THEN CASE WHEN trim(line) = '' THEN 'blank_line' WHEN j IS NULL THEN 'malformed_json' WHEN json_type(j) <> 'OBJECT' THEN 'not_an_object' WHEN coalesce(json_type(j, '$.id'), 'ABSENT') NOT IN ('BIGINT', 'UBIGINT') THEN 'id_not_integer' WHEN coalesce(json_type(j, '$.doc_type'), 'ABSENT') <> 'VARCHAR' THEN 'doc_type_not_string' WHEN NOT (coalesce(json_type(j, '$.index'), 'ABSENT') = 'VARCHAR' AND (j->>'$.index') = 'drivers') THEN 'index_mismatch' WHEN coalesce(json_type(j, '$.body'), 'ABSENT') <> 'OBJECT' THEN 'body_missing' WHEN NOT coalesce(json_type(j, '$.body."id_водителя"'), 'ABSENT') IN ('BIGINT', 'UBIGINT', 'NULL', 'ABSENT') THEN 'bad_driver_id' WHEN NOT coalesce(json_type(j, '$.body."персональные_данные_водителя"'), 'ABSENT') IN ('VARCHAR', 'NULL', 'ABSENT') THEN 'bad_driver_name' WHEN NOT (coalesce(json_type(j, '$.body."дата_поездки"'), 'ABSENT') IN ('NULL', 'ABSENT') OR (coalesce(json_type(j, '$.body."дата_поездки"'), 'ABSENT') = 'VARCHAR' AND regexp_full_match((j->>'$.body."дата_поездки"'), '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND TRY_CAST((j->>'$.body."дата_поездки"') AS DATE) IS NOT NULL)) THEN 'bad_trip_date' WHEN NOT coalesce(json_type(j, '$.body."id_машины"'), 'ABSENT') IN ('BIGINT', 'UBIGINT', 'NULL', 'ABSENT') THEN 'bad_vehicle_id' WHEN NOT coalesce(json_type(j, '$.body."путевой_лист"'), 'ABSENT') IN ('VARCHAR', 'NULL', 'ABSENT') THEN 'bad_waybill' WHEN NOT coalesce(json_type(j, '$.body."адрес_поездки"'), 'ABSENT') IN ('VARCHAR', 'NULL', 'ABSENT') THEN 'bad_trip_address' WHEN NOT coalesce(json_type(j, '$.body."длительность_поездки"'), 'ABSENT') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'NULL', 'ABSENT') THEN 'bad_duration' END ELSE 'unknown_file' END AS reason
  FROM (SELECT *, CASE WHEN json_valid(line) THEN line::JSON END AS j FROM fleet_doc_lines))
SELECT file, window_start, count(*) AS lines, count(*) FILTER (WHERE reason IS NULL) AS accepted,
       count(*) FILTER (WHERE reason IS NOT NULL) AS rejected
FROM r GROUP BY file, window_start

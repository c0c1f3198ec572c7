-- Reference result of the load vehicle lines job, for DuckDB over the tables as views.
SELECT line_id, received_at, (j->>'$.id')::BIGINT AS id, (j->>'$.body."id_машины"')::BIGINT AS vehicle_id, (j->>'$.body."регистрационный_номер"') AS plate, (j->>'$.body."тип_машины"') AS vehicle_type, (j->>'$.body."дата_профилактики"')::DATE AS service_date, (j->>'$.body."расход_горючего_на_100_км"')::DOUBLE AS fuel_per_100km, (j->>'$.body."пробег"')::BIGINT AS mileage, (j->>'$.body."акт_осмотра_машины"') AS inspection_report
FROM (SELECT *, CASE WHEN json_valid(line) THEN line::JSON END AS j FROM fleet_doc_lines)
WHERE file = 'cars.json' AND j IS NOT NULL AND json_type(j) = 'OBJECT' AND coalesce(json_type(j, '$.id'), 'ABSENT') IN ('BIGINT', 'UBIGINT') AND coalesce(json_type(j, '$.doc_type'), 'ABSENT') = 'VARCHAR' AND coalesce(json_type(j, '$.index'), 'ABSENT') = 'VARCHAR' AND (j->>'$.index') = 'cars' AND coalesce(json_type(j, '$.body'), 'ABSENT') = 'OBJECT' AND coalesce(json_type(j, '$.body."id_машины"'), 'ABSENT') IN ('BIGINT', 'UBIGINT', 'NULL', 'ABSENT') AND coalesce(json_type(j, '$.body."регистрационный_номер"'), 'ABSENT') IN ('VARCHAR', 'NULL', 'ABSENT') AND coalesce(json_type(j, '$.body."тип_машины"'), 'ABSENT') IN ('VARCHAR', 'NULL', 'ABSENT') AND (coalesce(json_type(j, '$.body."дата_профилактики"'), 'ABSENT') IN ('NULL', 'ABSENT') OR (coalesce(json_type(j, '$.body."дата_профилактики"'), 'ABSENT') = 'VARCHAR' AND regexp_full_match((j->>'$.body."дата_профилактики"'), '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND TRY_CAST((j->>'$.body."дата_профилактики"') AS DATE) IS NOT NULL)) AND coalesce(json_type(j, '$.body."расход_горючего_на_100_км"'), 'ABSENT') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'NULL', 'ABSENT') AND coalesce(json_type(j, '$.body."пробег"'), 'ABSENT') IN ('BIGINT', 'UBIGINT', 'NULL', 'ABSENT') AND coalesce(json_type(j, '$.body."акт_осмотра_машины"'), 'ABSENT') IN ('VARCHAR', 'NULL', 'ABSENT')

-- Reference result of the load trip lines job, for DuckDB over the tables as views.
SELECT line_id, received_at, (j->>'$.id')::BIGINT AS id, (j->>'$.body."id_водителя"')::BIGINT AS driver_id, (j->>'$.body."персональные_данные_водителя"') AS driver_name, (j->>'$.body."дата_поездки"')::DATE AS trip_date, (j->>'$.body."id_машины"')::BIGINT AS vehicle_id, (j->>'$.body."путевой_лист"') AS waybill, (j->>'$.body."адрес_поездки"') AS trip_address, (j->>'$.body."длительность_поездки"')::DOUBLE AS duration
FROM (SELECT *, CASE WHEN json_valid(line) THEN line::JSON END AS j FROM fleet_doc_lines)
WHERE file = 'drivers.json' AND j IS NOT NULL AND json_type(j) = 'OBJECT' AND coalesce(json_type(j, '$.id'), 'ABSENT') IN ('BIGINT', 'UBIGINT') AND coalesce(json_type(j, '$.doc_type'), 'ABSENT') = 'VARCHAR' AND coalesce(json_type(j, '$.index'), 'ABSENT') = 'VARCHAR' AND (j->>'$.index') = 'drivers' AND coalesce(json_type(j, '$.body'), 'ABSENT') = 'OBJECT' AND coalesce(json_type(j, '$.body."id_водителя"'), 'ABSENT') IN ('BIGINT', 'UBIGINT', 'NULL', 'ABSENT') AND coalesce(json_type(j, '$.body."персональные_данные_водителя"'), 'ABSENT') IN ('VARCHAR', 'NULL', 'ABSENT') AND (coalesce(json_type(j, '$.body."дата_поездки"'), 'ABSENT') IN ('NULL', 'ABSENT') OR (coalesce(json_type(j, '$.body."дата_поездки"'), 'ABSENT') = 'VARCHAR' AND regexp_full_match((j->>'$.body."дата_поездки"'), '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND TRY_CAST((j->>'$.body."дата_поездки"') AS DATE) IS NOT NULL)) AND coalesce(json_type(j, '$.body."id_машины"'), 'ABSENT') IN ('BIGINT', 'UBIGINT', 'NULL', 'ABSENT') AND coalesce(json_type(j, '$.body."путевой_лист"'), 'ABSENT') IN ('VARCHAR', 'NULL', 'ABSENT') AND coalesce(json_type(j, '$.body."адрес_поездки"'), 'ABSENT') IN ('VARCHAR', 'NULL', 'ABSENT') AND coalesce(json_type(j, '$.body."длительность_поездки"'), 'ABSENT') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'NULL', 'ABSENT')

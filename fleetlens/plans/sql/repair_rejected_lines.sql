-- Reference result of the repair rejected lines job, for DuckDB over the tables as views.
WITH parsed AS (SELECT *, CASE WHEN json_valid(line) THEN line::JSON END AS j FROM fleet_doc_lines),
numbers AS (
  SELECT line_id, file, j,
         CASE WHEN json_type(j, '$.body."пробег"') = 'VARCHAR' AND regexp_full_match(j->>'$.body."пробег"', '\s*[0-9]+\s*\p{L}*\s*') THEN
         TRY_CAST(replace(regexp_extract(j->>'$.body."пробег"', '[0-9]+([.,][0-9]+)?'), ',', '.') AS BIGINT) END AS mileage,
         CASE WHEN json_type(j, '$.body."расход_горючего_на_100_км"') = 'VARCHAR' AND regexp_full_match(j->>'$.body."расход_горючего_на_100_км"', '\s*[0-9]+([.,][0-9]+)?\s*\p{L}*\s*') THEN
         TRY_CAST(replace(regexp_extract(j->>'$.body."расход_горючего_на_100_км"', '[0-9]+([.,][0-9]+)?'), ',', '.') AS DOUBLE) END AS fuel,
         CASE WHEN json_type(j, '$.body."длительность_поездки"') = 'VARCHAR' AND regexp_full_match(j->>'$.body."длительность_поездки"', '\s*[0-9]+([.,][0-9]+)?\s*\p{L}*\s*') THEN
         TRY_CAST(replace(regexp_extract(j->>'$.body."длительность_поездки"', '[0-9]+([.,][0-9]+)?'), ',', '.') AS DOUBLE) END AS duration
  FROM parsed WHERE j IS NOT NULL AND json_type(j) = 'OBJECT' AND json_type(j, '$.body') = 'OBJECT'
), patched AS (
  SELECT line_id, file, json_merge_patch(j, json_object('body', json_merge_patch(json_merge_patch(
           CASE WHEN mileage IS NOT NULL THEN json_object('пробег', mileage) ELSE '{}'::JSON END,
           CASE WHEN fuel IS NOT NULL THEN json_object('расход_горючего_на_100_км', fuel) ELSE '{}'::JSON END),
           CASE WHEN duration IS NOT NULL THEN json_object('длительность_поездки', duration) ELSE '{}'::JSON END))) AS j
  FROM numbers
  WHERE (file = 'cars.json' AND (mileage IS NOT NULL OR fuel IS NOT NULL)) OR (file = 'drivers.json' AND duration IS NOT NULL)
)
SELECT line_id, file, (j->>'$.id')::BIGINT AS id, (j->>'$.body."пробег"')::BIGINT AS mileage,
       (j->>'$.body."расход_горючего_на_100_км"')::DOUBLE AS fuel_per_100km, NULL::DOUBLE AS duration
FROM patched WHERE file = 'cars.json' AND j IS NOT NULL AND json_type(j) = 'OBJECT' AND coalesce(json_type(j, '$.id'), 'ABSENT') IN ('BIGINT', 'UBIGINT') AND coalesce(json_type(j, '$.doc_type'), 'ABSENT') = 'VARCHAR' AND coalesce(json_type(j, '$.index'), 'ABSENT') = 'VARCHAR' AND (j->>'$.index') = 'cars' AND coalesce(json_type(j, '$.body'), 'ABSENT') = 'OBJECT' AND coalesce(json_type(j, '$.body."id_машины"'), 'ABSENT') IN ('BIGINT', 'UBIGINT', 'NULL', 'ABSENT') AND coalesce(json_type(j, '$.body."регистрационный_номер"'), 'ABSENT') IN ('VARCHAR', 'NULL', 'ABSENT') AND coalesce(json_type(j, '$.body."тип_машины"'), 'ABSENT') IN ('VARCHAR', 'NULL', 'ABSENT') AND (coalesce(json_type(j, '$.body."дата_профилактики"'), 'ABSENT') IN ('NULL', 'ABSENT') OR (coalesce(json_type(j, '$.body."дата_профилактики"'), 'ABSENT') = 'VARCHAR' AND regexp_full_match((j->>'$.body."дата_профилактики"'), '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND TRY_CAST((j->>'$.body."дата_профилактики"') AS DATE) IS NOT NULL)) AND coalesce(json_type(j, '$.body."расход_горючего_на_100_км"'), 'ABSENT') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'NULL', 'ABSENT') AND coalesce(json_type(j, '$.body."пробег"'), 'ABSENT') IN ('BIGINT', 'UBIGINT', 'NULL', 'ABSENT') AND coalesce(json_type(j, '$.body."акт_осмотра_машины"'), 'ABSENT') IN ('VARCHAR', 'NULL', 'ABSENT')
UNION ALL
SELECT line_id, file, (j->>'$.id')::BIGINT, NULL, NULL, (j->>'$.body."длительность_поездки"')::DOUBLE
FROM patched WHERE file = 'drivers.json' AND j IS NOT NULL AND json_type(j) = 'OBJECT' AND coalesce(json_type(j, '$.id'), 'ABSENT') IN ('BIGINT', 'UBIGINT') AND coalesce(json_type(j, '$.doc_type'), 'ABSENT') = 'VARCHAR' AND coalesce(json_type(j, '$.index'), 'ABSENT') = 'VARCHAR' AND (j->>'$.index') = 'drivers' AND coalesce(json_type(j, '$.body'), 'ABSENT') = 'OBJECT' AND coalesce(json_type(j, '$.body."id_водителя"'), 'ABSENT') IN ('BIGINT', 'UBIGINT', 'NULL', 'ABSENT') AND coalesce(json_type(j, '$.body."персональные_данные_водителя"'), 'ABSENT') IN ('VARCHAR', 'NULL', 'ABSENT') AND (coalesce(json_type(j, '$.body."дата_поездки"'), 'ABSENT') IN ('NULL', 'ABSENT') OR (coalesce(json_type(j, '$.body."дата_поездки"'), 'ABSENT') = 'VARCHAR' AND regexp_full_match((j->>'$.body."дата_поездки"'), '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND TRY_CAST((j->>'$.body."дата_поездки"') AS DATE) IS NOT NULL)) AND coalesce(json_type(j, '$.body."id_машины"'), 'ABSENT') IN ('BIGINT', 'UBIGINT', 'NULL', 'ABSENT') AND coalesce(json_type(j, '$.body."путевой_лист"'), 'ABSENT') IN ('VARCHAR', 'NULL', 'ABSENT') AND coalesce(json_type(j, '$.body."адрес_поездки"'), 'ABSENT') IN ('VARCHAR', 'NULL', 'ABSENT') AND coalesce(json_type(j, '$.body."длительность_поездки"'), 'ABSENT') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'NULL', 'ABSENT')

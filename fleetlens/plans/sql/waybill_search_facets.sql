-- Reference result of the waybill search facets job, for DuckDB over the tables as views.
WITH ct AS (
  SELECT id AS trip_id, body.driver_id AS driver_id, body.driver_name AS driver_name, body.trip_date AS trip_date,
         body.vehicle_id AS vehicle_id, body.waybill AS waybill, body.trip_address AS trip_address,
         body.duration AS duration, loaded_at, first_loaded_at
  FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY loaded_at DESC) AS rn,
               min(loaded_at) OVER (PARTITION BY id) AS first_loaded_at FROM trip_docs)
  WHERE rn = 1
),
fields AS (SELECT trip_id,
       trim(regexp_replace(CASE WHEN regexp_matches(regexp_replace(waybill, '\s+', ' ', 'g'), 'маршрут: ?([^,]*), (.*?) д\.([0-9]+) ?(?:→|->) ?([^,]*), (.*?) д\.([0-9]+)\.', 'i') THEN regexp_extract(regexp_replace(waybill, '\s+', ' ', 'g'), 'маршрут: ?([^,]*), (.*?) д\.([0-9]+) ?(?:→|->) ?([^,]*), (.*?) д\.([0-9]+)\.', 1, 'i') END, '\s+', ' ', 'g')) AS origin_city, trim(regexp_replace(CASE WHEN regexp_matches(regexp_replace(waybill, '\s+', ' ', 'g'), 'маршрут: ?([^,]*), (.*?) д\.([0-9]+) ?(?:→|->) ?([^,]*), (.*?) д\.([0-9]+)\.', 'i') THEN regexp_extract(regexp_replace(waybill, '\s+', ' ', 'g'), 'маршрут: ?([^,]*), (.*?) д\.([0-9]+) ?(?:→|->) ?([^,]*), (.*?) д\.([0-9]+)\.', 2, 'i') END, '\s+', ' ', 'g')) AS origin_street,
       TRY_CAST(CASE WHEN regexp_matches(regexp_replace(waybill, '\s+', ' ', 'g'), 'маршрут: ?([^,]*), (.*?) д\.([0-9]+) ?(?:→|->) ?([^,]*), (.*?) д\.([0-9]+)\.', 'i') THEN regexp_extract(regexp_replace(waybill, '\s+', ' ', 'g'), 'маршрут: ?([^,]*), (.*?) д\.([0-9]+) ?(?:→|->) ?([^,]*), (.*?) д\.([0-9]+)\.', 3, 'i') END AS INTEGER) AS origin_house,
       trim(regexp_replace(CASE WHEN regexp_matches(regexp_replace(waybill, '\s+', ' ', 'g'), 'маршрут: ?([^,]*), (.*?) д\.([0-9]+) ?(?:→|->) ?([^,]*), (.*?) д\.([0-9]+)\.', 'i') THEN regexp_extract(regexp_replace(waybill, '\s+', ' ', 'g'), 'маршрут: ?([^,]*), (.*?) д\.([0-9]+) ?(?:→|->) ?([^,]*), (.*?) д\.([0-9]+)\.', 4, 'i') END, '\s+', ' ', 'g')) AS dest_city, trim(regexp_replace(CASE WHEN regexp_matches(regexp_replace(waybill, '\s+', ' ', 'g'), 'маршрут: ?([^,]*), (.*?) д\.([0-9]+) ?(?:→|->) ?([^,]*), (.*?) д\.([0-9]+)\.', 'i') THEN regexp_extract(regexp_replace(waybill, '\s+', ' ', 'g'), 'маршрут: ?([^,]*), (.*?) д\.([0-9]+) ?(?:→|->) ?([^,]*), (.*?) д\.([0-9]+)\.', 5, 'i') END, '\s+', ' ', 'g')) AS dest_street,
       TRY_CAST(CASE WHEN regexp_matches(regexp_replace(waybill, '\s+', ' ', 'g'), 'маршрут: ?([^,]*), (.*?) д\.([0-9]+) ?(?:→|->) ?([^,]*), (.*?) д\.([0-9]+)\.', 'i') THEN regexp_extract(regexp_replace(waybill, '\s+', ' ', 'g'), 'маршрут: ?([^,]*), (.*?) д\.([0-9]+) ?(?:→|->) ?([^,]*), (.*?) д\.([0-9]+)\.', 6, 'i') END AS INTEGER) AS dest_house,
       lower(trim(regexp_replace(CASE WHEN regexp_matches(regexp_replace(waybill, '\s+', ' ', 'g'), 'груз: ?([^.]*)\.', 'i') THEN regexp_extract(regexp_replace(waybill, '\s+', ' ', 'g'), 'груз: ?([^.]*)\.', 1, 'i') END, '\s+', ' ', 'g'))) AS cargo, TRY_CAST(CASE WHEN regexp_matches(regexp_replace(waybill, '\s+', ' ', 'g'), 'вес: ?([0-9]+) ?кг', 'i') THEN regexp_extract(regexp_replace(waybill, '\s+', ' ', 'g'), 'вес: ?([0-9]+) ?кг', 1, 'i') END AS BIGINT) AS weight_kg,
       lower(trim(regexp_replace(CASE WHEN regexp_matches(regexp_replace(waybill, '\s+', ' ', 'g'), 'особые отметки:([^.]*)', 'i') THEN regexp_extract(regexp_replace(waybill, '\s+', ' ', 'g'), 'особые отметки:([^.]*)', 1, 'i') END, '\s+', ' ', 'g'))) AS remark
FROM ct),
d AS (SELECT trip_id, driver_id, duration, lower(f.dest_city) AS city, f.cargo, coalesce(regexp_extract_all(lower(waybill), '[\p{L}\p{N}]+'), []) AS tk
      FROM ct JOIN fields f USING (trip_id)),
qt AS (SELECT query_id, target, mode, coalesce(regexp_extract_all(lower(query_text), '[\p{L}\p{N}]+\*?'), []) AS raw FROM search_queries),
q AS (SELECT query_id, target, mode, [x.rtrim('*') FOR x IN raw] AS words,
             [CASE WHEN mode = 'terms' AND ends_with(x, '*') THEN 1 ELSE 0 END FOR x IN raw] AS pref FROM qt WHERE len(raw) > 0),
hits AS (
  SELECT q.query_id, d.* FROM q, d WHERE q.target = 'drivers' AND city IS NOT NULL AND CASE q.mode
    WHEN 'terms' THEN len(list_filter(range(1, len(q.words) + 1), lambda i:
        CASE WHEN q.pref[i] = 1 THEN len(list_filter(d.tk, lambda x: starts_with(x, q.words[i]))) = 0
             ELSE NOT list_contains(d.tk, q.words[i]) END)) = 0
    WHEN 'phrase' THEN len(list_filter(range(1, len(d.tk) - len(q.words) + 2), lambda s:
        len(list_filter(range(1, len(q.words) + 1), lambda j: d.tk[s + j - 1] <> q.words[j])) = 0)) > 0
    ELSE list_has_any(d.tk, q.words) END),
c AS (SELECT query_id, city, count(*) AS city_trips, row_number() OVER (PARTITION BY query_id ORDER BY count(*) DESC, city)::INTEGER AS city_rank FROM hits GROUP BY query_id, city)
SELECT query_id, city_rank, city, city_trips, cargo, count(*) AS trips, count(DISTINCT driver_id) AS drivers,
       sum(duration::DECIMAL(38,9))::DOUBLE / nullif(count(duration), 0) AS mean_hours
FROM hits JOIN c USING (query_id, city) WHERE city_rank <= 5 GROUP BY query_id, city_rank, city, city_trips, cargo

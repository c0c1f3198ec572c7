-- Reference result of the batch search queries job, for DuckDB over the tables as views.
WITH cv AS (
  SELECT id AS vehicle_id, body.plate AS plate, body.vehicle_type AS vehicle_type, body.service_date AS service_date,
         body.fuel_per_100km AS fuel_per_100km, body.mileage AS mileage, body.inspection_report AS inspection_report,
         loaded_at
  FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY loaded_at DESC) AS rn FROM vehicle_docs)
  WHERE rn = 1
), ct AS (
  SELECT id AS trip_id, body.driver_id AS driver_id, body.driver_name AS driver_name, body.trip_date AS trip_date,
         body.vehicle_id AS vehicle_id, body.waybill AS waybill, body.trip_address AS trip_address,
         body.duration AS duration, loaded_at, first_loaded_at
  FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY loaded_at DESC) AS rn,
               min(loaded_at) OVER (PARTITION BY id) AS first_loaded_at FROM trip_docs)
  WHERE rn = 1
),
docs AS (SELECT 'cars' AS target, vehicle_id AS doc_id, coalesce(regexp_extract_all(lower(inspection_report), '[\p{L}\p{N}]+'), []) AS tk FROM cv
         UNION ALL SELECT 'drivers', trip_id, coalesce(regexp_extract_all(lower(waybill), '[\p{L}\p{N}]+'), []) FROM ct),
d AS (SELECT * , len(tk) AS dl FROM docs WHERE len(tk) > 0),
stats AS (SELECT target, count(*) AS n, avg(dl) AS avgdl FROM d GROUP BY target),
qt AS (SELECT query_id, target, mode, k, coalesce(regexp_extract_all(lower(query_text), '[\p{L}\p{N}]+\*?'), []) AS raw FROM search_queries),
q AS (SELECT query_id, target, mode, k, [x.rtrim('*') FOR x IN raw] AS words,
             [CASE WHEN mode = 'terms' AND ends_with(x, '*') THEN 1 ELSE 0 END FOR x IN raw] AS pref FROM qt WHERE len(raw) > 0),
terms_hit AS (
  SELECT q.query_id, d.doc_id, NULL::INTEGER AS rank, NULL::DOUBLE AS score FROM q JOIN d ON d.target = q.target
  WHERE q.mode = 'terms' AND len(list_filter(range(1, len(q.words) + 1), lambda i:
        CASE WHEN q.pref[i] = 1 THEN len(list_filter(d.tk, lambda x: starts_with(x, q.words[i]))) = 0
             ELSE NOT list_contains(d.tk, q.words[i]) END)) = 0),
phrase_hit AS (
  SELECT q.query_id, d.doc_id, NULL::INTEGER AS rank, NULL::DOUBLE AS score FROM q JOIN d ON d.target = q.target
  WHERE q.mode = 'phrase' AND len(list_filter(range(1, len(d.tk) - len(q.words) + 2), lambda s:
        len(list_filter(range(1, len(q.words) + 1), lambda j: d.tk[s + j - 1] <> q.words[j])) = 0)) > 0),
rq AS (SELECT query_id, target, k, unnest(list_distinct(words)) AS term FROM q WHERE mode = 'ranked'),
tfs AS (SELECT rq.query_id, rq.k, rq.term, d.doc_id, d.dl, d.target, len(list_filter(d.tk, lambda x: x = rq.term)) AS tf
        FROM rq JOIN d ON d.target = rq.target WHERE list_contains(d.tk, rq.term)),
dfs AS (SELECT target, term, count(DISTINCT doc_id) AS df FROM tfs GROUP BY target, term),
sc AS (SELECT tfs.query_id, tfs.k, tfs.doc_id,
              round(sum(ln(1 + (s.n - dfs.df + 0.5) / (dfs.df + 0.5)) * tf * 2.2 / (tf + 1.2 * (0.25 + 0.75 * tfs.dl / s.avgdl))), 6) AS score
       FROM tfs JOIN dfs USING (target, term) JOIN stats s USING (target) GROUP BY tfs.query_id, tfs.k, tfs.doc_id),
rk AS (SELECT query_id, doc_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, doc_id ASC)::INTEGER AS rank, score, k
       FROM sc WHERE score > 0)
SELECT * FROM terms_hit UNION ALL SELECT * FROM phrase_hit
UNION ALL SELECT query_id, doc_id, rank, score FROM rk WHERE rank <= k

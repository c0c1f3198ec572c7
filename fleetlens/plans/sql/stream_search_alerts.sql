-- Reference result of the stream search alerts job, for DuckDB over the tables as views.
WITH d AS (
  SELECT DISTINCT 'cars' AS target, id AS doc_id, loaded_at, coalesce(regexp_extract_all(lower(body.inspection_report), '[\p{L}\p{N}]+'), []) AS tk FROM vehicle_docs
  UNION ALL
  SELECT DISTINCT 'drivers', id, loaded_at, coalesce(regexp_extract_all(lower(body.waybill), '[\p{L}\p{N}]+'), []) FROM trip_docs),
latest AS (SELECT target, doc_id, max(loaded_at) AS latest FROM d GROUP BY ALL),
qt AS (SELECT query_id, target, mode, coalesce(regexp_extract_all(lower(query_text), '[\p{L}\p{N}]+\*?'), []) AS raw FROM search_queries),
q AS (SELECT query_id, target, mode, [x.rtrim('*') FOR x IN raw] AS words,
             [CASE WHEN mode = 'terms' AND ends_with(x, '*') THEN 1 ELSE 0 END FOR x IN raw] AS pref FROM qt WHERE len(raw) > 0),
m AS (
  SELECT q.query_id, d.target, d.doc_id, d.loaded_at FROM q JOIN d ON d.target = q.target
  WHERE q.mode = 'terms' AND len(list_filter(range(1, len(q.words) + 1), lambda i:
        CASE WHEN q.pref[i] = 1 THEN len(list_filter(d.tk, lambda x: starts_with(x, q.words[i]))) = 0
             ELSE NOT list_contains(d.tk, q.words[i]) END)) = 0
  UNION ALL
  SELECT q.query_id, d.target, d.doc_id, d.loaded_at FROM q JOIN d ON d.target = q.target
  WHERE q.mode = 'phrase' AND len(list_filter(range(1, len(d.tk) - len(q.words) + 2), lambda s:
        len(list_filter(range(1, len(q.words) + 1), lambda j: d.tk[s + j - 1] <> q.words[j])) = 0)) > 0)
SELECT query_id, doc_id, min(loaded_at) AS first_match_at, max(loaded_at) = any_value(latest) AS active
FROM m JOIN latest USING (target, doc_id) GROUP BY query_id, doc_id

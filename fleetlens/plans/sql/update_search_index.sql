-- Reference result of the search index updates, for DuckDB over the tables as views.
WITH d AS (SELECT 'cars' AS index, id, loaded_at, body.inspection_report AS text FROM vehicle_docs
           UNION ALL SELECT 'drivers', id, loaded_at, body.waybill FROM trip_docs),
m AS (SELECT index, id, date_trunc('month', loaded_at)::DATE AS month, coalesce(regexp_extract_all(lower(text), '[\p{L}\p{N}]+'), []) AS words
      FROM d QUALIFY row_number() OVER (PARTITION BY index, id, date_trunc('month', loaded_at) ORDER BY loaded_at DESC) = 1),
c AS (SELECT *, words IS DISTINCT FROM lag(words, 1, []) OVER (PARTITION BY index, id ORDER BY month) AS changed FROM m),
l AS (SELECT index, id, arg_max(words, month) AS words, max(month) FILTER (WHERE changed) AS changed_in FROM c GROUP BY index, id),
p AS (SELECT index, id, changed_in, unnest(words) AS term, unnest(range(0, len(words)))::INTEGER AS pos FROM l)
SELECT index, id, term, count(*) AS tf, list(pos ORDER BY pos) AS positions, changed_in FROM p GROUP BY index, id, term, changed_in

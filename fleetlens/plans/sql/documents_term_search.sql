-- Reference result of the documents term search job, for DuckDB over the tables as views.
SELECT doc_id, list_contains(tk, 'thon') AS has_thon, list_contains(tk, 'erin') AS has_erin
FROM (SELECT doc_id, coalesce(regexp_extract_all(lower(text), '[\p{L}\p{N}]+'), []) AS tk FROM documents)
WHERE list_contains(tk, 'thon') OR list_contains(tk, 'erin')

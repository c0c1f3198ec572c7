-- Reference result of the documents phrase search job, for DuckDB over the tables as views.
SELECT doc_id, occurrences FROM (
  SELECT doc_id, len(list_filter(range(1, len(tk) - 2 + 2), lambda i: tk[i + 0] = 'of' AND tk[i + 1] = 'the'))::BIGINT AS occurrences FROM (SELECT doc_id, coalesce(regexp_extract_all(lower(text), '[\p{L}\p{N}]+'), []) AS tk FROM documents))
WHERE occurrences > 0

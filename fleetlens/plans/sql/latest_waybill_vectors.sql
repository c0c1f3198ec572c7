-- Reference result of the latest waybill vectors job, for DuckDB over the tables as views.
SELECT trip_id, vec_id, embedded_at FROM (
  SELECT *, row_number() OVER (PARTITION BY trip_id ORDER BY embedded_at DESC, vec_id DESC) AS rn
  FROM waybill_vectors WHERE embedding IS NOT NULL AND len(embedding) = 32 AND len(list_filter(embedding, lambda x: x <> 0)) > 0 AND len(list_filter(embedding, lambda x: x IS NULL)) = 0)
WHERE rn = 1

-- Reference result of the duplicate waybill vectors job, for DuckDB over the tables as views.
SELECT vec_id, min(vec_id) OVER (PARTITION BY embedding) AS group_vec_id FROM waybill_vectors
WHERE embedding IS NOT NULL QUALIFY count(*) OVER (PARTITION BY embedding) >= 2

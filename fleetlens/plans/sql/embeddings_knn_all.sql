-- Reference result of the embeddings knn all job, for DuckDB over the tables as views.
WITH v AS (SELECT vec_id, embedding FROM embeddings WHERE embedding IS NOT NULL AND len(list_filter(embedding, lambda x: x <> 0)) > 0 AND len(list_filter(embedding, lambda x: x IS NULL)) = 0),
s AS (SELECT q.vec_id AS query_vec_id, c.vec_id, round(list_dot_product(q.embedding::DOUBLE[], c.embedding::DOUBLE[]) / sqrt(list_dot_product(q.embedding::DOUBLE[], q.embedding::DOUBLE[]) * list_dot_product(c.embedding::DOUBLE[], c.embedding::DOUBLE[])), 6) AS similarity
      FROM v q JOIN v c ON c.vec_id <> q.vec_id AND len(c.embedding) = len(q.embedding)),
r AS (SELECT *, row_number() OVER (PARTITION BY query_vec_id ORDER BY similarity DESC, vec_id ASC)::INTEGER AS rank FROM s)
SELECT query_vec_id, rank, vec_id, similarity FROM r WHERE rank <= 5

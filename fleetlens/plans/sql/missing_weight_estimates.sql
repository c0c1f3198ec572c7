-- Reference result of the missing weight estimates job, for DuckDB over the tables as views.
WITH ct AS (
  SELECT id AS trip_id, TRY_CAST(nullif(regexp_extract(regexp_replace(body.waybill, '\s+', ' ', 'g'), 'вес: ?([0-9]+) ?кг', 1, 'i'), '') AS BIGINT) AS weight
  FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY loaded_at DESC) AS rn FROM trip_docs) WHERE rn = 1
), v AS (
  SELECT trip_id, embedding::DOUBLE[] AS vector FROM (
    SELECT *, row_number() OVER (PARTITION BY trip_id ORDER BY embedded_at DESC, vec_id DESC) AS rn FROM waybill_vectors
    WHERE embedding IS NOT NULL AND len(embedding) = 32 AND len(list_filter(embedding, lambda x: x <> 0)) > 0 AND len(list_filter(embedding, lambda x: x IS NULL)) = 0)
  WHERE rn = 1
), d AS (
  SELECT q.trip_id, c.trip_id AS near_id, c.weight, round(list_distance(qv.vector, cv.vector), 6) AS distance
  FROM ct q JOIN v qv USING (trip_id), ct c JOIN v cv ON c.trip_id = cv.trip_id WHERE q.weight IS NULL AND c.weight IS NOT NULL
), n AS (
  SELECT trip_id, count(*)::INTEGER AS neighbours, min(distance) AS nearest_distance, avg(weight) AS weight_kg
  FROM (SELECT *, row_number() OVER (PARTITION BY trip_id ORDER BY distance, near_id) AS rn FROM d) WHERE rn <= 10 GROUP BY trip_id
)
SELECT trip_id, coalesce(neighbours, 0)::INTEGER AS neighbours, nearest_distance, weight_kg FROM ct LEFT JOIN n USING (trip_id) WHERE weight IS NULL

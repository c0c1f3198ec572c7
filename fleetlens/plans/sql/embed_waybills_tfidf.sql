-- Reference result of the embed waybills tfidf job, for DuckDB over the tables as views.
WITH ct AS (
  SELECT id AS trip_id, body.driver_id AS driver_id, body.driver_name AS driver_name, body.trip_date AS trip_date,
         body.vehicle_id AS vehicle_id, body.waybill AS waybill, body.trip_address AS trip_address,
         body.duration AS duration, loaded_at, first_loaded_at
  FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY loaded_at DESC) AS rn,
               min(loaded_at) OVER (PARTITION BY id) AS first_loaded_at FROM trip_docs)
  WHERE rn = 1
),
tok AS (SELECT trip_id AS id, unnest(coalesce(regexp_extract_all(lower(waybill), '[\p{L}\p{N}]+'), [])) AS term FROM ct),
tf AS (SELECT id, term, count(*) AS tf FROM tok GROUP BY id, term),
n AS (SELECT count(DISTINCT id) AS n FROM tf),
st AS (SELECT term, count(*) AS df FROM tf GROUP BY term),
w AS (SELECT tf.id, (('0x' || substr(md5(tf.term), 1, 13))::BIGINT % 64)::INTEGER AS bucket,
             (tf.tf * ln(1 + (n.n - st.df + 0.5) / (st.df + 0.5)))::DECIMAL(38,18) AS w
      FROM tf JOIN st USING (term), n),
b AS (SELECT id, bucket, sum(w)::DOUBLE AS v FROM w GROUP BY id, bucket HAVING sum(w) <> 0),
u AS (SELECT id, bucket, v / sqrt(sum((v * v)::DECIMAL(38,18)) OVER (PARTITION BY id)::DOUBLE) AS weight FROM b)
SELECT id AS trip_id, bucket, weight FROM u

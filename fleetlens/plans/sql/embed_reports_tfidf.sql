-- Reference result of the embed reports tfidf job, for DuckDB over the tables as views.
WITH cv AS (
  SELECT id AS vehicle_id, body.plate AS plate, body.vehicle_type AS vehicle_type, body.service_date AS service_date,
         body.fuel_per_100km AS fuel_per_100km, body.mileage AS mileage, body.inspection_report AS inspection_report,
         loaded_at
  FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY loaded_at DESC) AS rn FROM vehicle_docs)
  WHERE rn = 1
),
tok AS (SELECT vehicle_id AS id, unnest(coalesce(regexp_extract_all(lower(inspection_report), '[\p{L}\p{N}]+'), [])) AS term FROM cv),
tf AS (SELECT id, term, count(*) AS tf FROM tok GROUP BY id, term),
n AS (SELECT count(DISTINCT id) AS n FROM tf),
st AS (SELECT term, count(*) AS df FROM tf GROUP BY term),
w AS (SELECT tf.id, (('0x' || substr(md5(tf.term), 1, 13))::BIGINT % 64)::INTEGER AS bucket,
             (tf.tf * ln(1 + (n.n - st.df + 0.5) / (st.df + 0.5)))::DECIMAL(38,18) AS w
      FROM tf JOIN st USING (term), n),
b AS (SELECT id, bucket, sum(w)::DOUBLE AS v FROM w GROUP BY id, bucket HAVING sum(w) <> 0),
u AS (SELECT id, bucket, v / sqrt(sum((v * v)::DECIMAL(38,18)) OVER (PARTITION BY id)::DOUBLE) AS weight FROM b)
SELECT id AS vehicle_id, bucket, weight FROM u

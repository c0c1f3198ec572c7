-- Reference result of the trip corrections job, for DuckDB over the tables as views.
WITH f AS (SELECT id, body.duration AS d, body.waybill AS w
           FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY loaded_at ASC) AS rn FROM trip_docs) WHERE rn = 1),
c AS (SELECT id, body.duration AS d, body.waybill AS w
      FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY loaded_at DESC) AS rn FROM trip_docs) WHERE rn = 1)
SELECT f.id AS trip_id, f.d AS first_duration, c.d AS current_duration, (f.w IS DISTINCT FROM c.w) AS waybill_changed
FROM f JOIN c USING (id)
WHERE f.d IS DISTINCT FROM c.d OR f.w IS DISTINCT FROM c.w

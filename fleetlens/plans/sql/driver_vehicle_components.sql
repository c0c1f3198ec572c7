-- Reference result of the driver vehicle components job, for DuckDB over the tables as views.
WITH RECURSIVE ct AS (
  SELECT id AS trip_id, body.driver_id AS driver_id, body.driver_name AS driver_name, body.trip_date AS trip_date,
         body.vehicle_id AS vehicle_id, body.waybill AS waybill, body.trip_address AS trip_address,
         body.duration AS duration, loaded_at, first_loaded_at
  FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY loaded_at DESC) AS rn,
               min(loaded_at) OVER (PARTITION BY id) AS first_loaded_at FROM trip_docs)
  WHERE rn = 1
), e AS (SELECT trip_id, 'driver:' || driver_id::VARCHAR AS src, 'vehicle:' || vehicle_id::VARCHAR AS dst, duration AS hours
      FROM ct WHERE driver_id IS NOT NULL AND vehicle_id IS NOT NULL), vx AS (SELECT src AS id FROM e UNION SELECT dst FROM e UNION SELECT 'vehicle:' || id::VARCHAR FROM vehicle_docs),
adj AS (SELECT DISTINCT src AS u, dst AS v FROM e UNION SELECT DISTINCT dst, src FROM e UNION SELECT id, id FROM vx),
lab(vertex, component) USING KEY (vertex) AS (
  SELECT id, id FROM vx
  UNION
  SELECT adj.u, min(l.component) FROM lab l JOIN adj ON adj.v = l.vertex
  JOIN recurring.lab AS cur ON cur.vertex = adj.u
  GROUP BY adj.u, cur.component HAVING min(l.component) < cur.component)
SELECT vertex, component FROM lab

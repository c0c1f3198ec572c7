-- Reference result of the supplier part components job, for DuckDB over the tables as views.
WITH RECURSIVE e AS (SELECT DISTINCT 'supplier:' || l_suppkey::VARCHAR AS src, 'part:' || l_partkey::VARCHAR AS dst FROM lineitem
      WHERE l_suppkey IS NOT NULL AND l_partkey IS NOT NULL
        AND l_shipdate >= TIMESTAMP '1997-01-01' AND l_shipdate < TIMESTAMP '1997-01-15'), vx AS (SELECT src AS id FROM e UNION SELECT dst FROM e),
adj AS (SELECT DISTINCT src AS u, dst AS v FROM e UNION SELECT DISTINCT dst, src FROM e UNION SELECT id, id FROM vx),
lab(vertex, component) USING KEY (vertex) AS (
  SELECT id, id FROM vx
  UNION
  SELECT adj.u, min(l.component) FROM lab l JOIN adj ON adj.v = l.vertex
  JOIN recurring.lab AS cur ON cur.vertex = adj.u
  GROUP BY adj.u, cur.component HAVING min(l.component) < cur.component)
SELECT vertex, component FROM lab

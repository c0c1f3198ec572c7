-- Reference result of the supplier part degrees job, for DuckDB over the tables as views.
WITH e AS (SELECT 'supplier:' || l_suppkey::VARCHAR AS src, 'part:' || l_partkey::VARCHAR AS dst, l_quantity FROM lineitem
      WHERE l_suppkey IS NOT NULL AND l_partkey IS NOT NULL),
ends AS (SELECT src AS vertex, dst AS other, l_quantity FROM e UNION ALL SELECT dst, src, l_quantity FROM e)
SELECT vertex, count(*) AS degree, count(DISTINCT other) AS partners, coalesce(sum((l_quantity)::DECIMAL(38,9))::DOUBLE, 0.0) AS quantity FROM ends GROUP BY vertex

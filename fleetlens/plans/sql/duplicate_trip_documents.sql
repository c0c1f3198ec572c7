-- Reference result of the duplicate trip documents job, for DuckDB over the tables as views.
SELECT id, count(*) AS rows, count(DISTINCT loaded_at) AS versions,
       count(*) - count(DISTINCT loaded_at) AS exact_repeats
FROM trip_docs GROUP BY id HAVING count(*) > 1

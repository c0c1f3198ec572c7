-- Reference result of the service interval by type job, for DuckDB over the tables as views.
WITH cv AS (SELECT id AS vehicle_id, list_filter(['Легковой', 'Грузовой фургон', 'Микроавтобус', 'Тягач', 'Самосвал', 'Рефрижератор'], lambda x: lower(x) = lower(trim(regexp_replace(body.vehicle_type, '\s+', ' ', 'g'))))[1] AS vehicle_type, body FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY loaded_at DESC) AS rn FROM vehicle_docs) WHERE rn = 1),
d AS (SELECT DISTINCT id, body.service_date AS served FROM vehicle_docs WHERE body.service_date IS NOT NULL),
i AS (SELECT id, (served - lag(served) OVER (PARTITION BY id ORDER BY served))::INTEGER AS days FROM d)
SELECT vehicle_type, count(DISTINCT id) AS vehicles, count(*) AS intervals, min(days) AS min_days, max(days) AS max_days,
       avg(days) AS mean_days, median(days)::DOUBLE AS median_days
FROM i JOIN cv ON cv.vehicle_id = i.id WHERE days IS NOT NULL GROUP BY vehicle_type

-- Reference result of the vehicle use since service job, for DuckDB over the tables as views.
WITH cv AS (SELECT id AS vehicle_id, list_filter(['Легковой', 'Грузовой фургон', 'Микроавтобус', 'Тягач', 'Самосвал', 'Рефрижератор'], lambda x: lower(x) = lower(trim(regexp_replace(body.vehicle_type, '\s+', ' ', 'g'))))[1] AS vehicle_type, body FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY loaded_at DESC) AS rn FROM vehicle_docs) WHERE rn = 1),
ct AS (SELECT body FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY loaded_at DESC) AS rn FROM trip_docs) WHERE rn = 1)
SELECT v.vehicle_id, v.body.service_date AS service_date,
       CASE WHEN v.body.service_date IS NOT NULL THEN count(t.body) END AS trips,
       CASE WHEN v.body.service_date IS NOT NULL THEN coalesce(sum(t.body.duration::DECIMAL(38,9))::DOUBLE, 0) END AS hours,
       max(t.body.trip_date) AS last_trip_date,
       contains(lower(regexp_replace(v.body.inspection_report, '\s+', ' ', 'g')), 'замена масла') AS oil_change
FROM cv v LEFT JOIN ct t ON t.body.vehicle_id = v.vehicle_id AND t.body.trip_date > v.body.service_date
GROUP BY v.vehicle_id, v.body

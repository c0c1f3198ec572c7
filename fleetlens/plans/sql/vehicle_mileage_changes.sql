-- Reference result of the vehicle mileage changes job, for DuckDB over the tables as views.
WITH f AS (SELECT id, body.mileage AS m, body.service_date AS s
           FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY loaded_at ASC) AS rn FROM vehicle_docs) WHERE rn = 1),
c AS (SELECT id, body.mileage AS m, body.service_date AS s, versions
      FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY loaded_at DESC) AS rn,
                   count(DISTINCT loaded_at) OVER (PARTITION BY id) AS versions FROM vehicle_docs) WHERE rn = 1)
SELECT f.id AS vehicle_id, f.m AS first_mileage, c.m AS current_mileage, c.m - f.m AS mileage_added,
       f.s AS first_service_date, c.s AS current_service_date
FROM f JOIN c USING (id) WHERE c.versions >= 2

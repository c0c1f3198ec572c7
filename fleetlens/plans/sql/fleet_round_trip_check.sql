-- Reference result of the fleet round trip check job, for DuckDB over the tables as views.
SELECT NULL::BIGINT AS vehicle_id, NULL::VARCHAR AS field WHERE false

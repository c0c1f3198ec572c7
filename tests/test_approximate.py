"""Approximate aggregations stay within their stated error bounds, checked against exact DuckDB answers."""

from __future__ import annotations

import bisect

from fleetlens.plans import reports
from tests.helpers import duckdb_over

CURRENT = """
WITH cv AS (SELECT id AS vehicle_id, body.vehicle_type AS t FROM (
              SELECT *, row_number() OVER (PARTITION BY id ORDER BY loaded_at DESC) AS rn FROM vehicle_docs) WHERE rn = 1),
ct AS (SELECT body.vehicle_id AS vehicle_id, body.driver_id AS driver_id, body.duration AS duration FROM (
              SELECT *, row_number() OVER (PARTITION BY id ORDER BY loaded_at DESC) AS rn FROM trip_docs) WHERE rn = 1),
typed AS (SELECT vehicle_id, CASE lower(trim(regexp_replace(t, '\\s+', ' ', 'g')))
    WHEN 'легковой' THEN 'Легковой' WHEN 'грузовой фургон' THEN 'Грузовой фургон' WHEN 'микроавтобус' THEN 'Микроавтобус'
    WHEN 'тягач' THEN 'Тягач' WHEN 'самосвал' THEN 'Самосвал' WHEN 'рефрижератор' THEN 'Рефрижератор' END AS vehicle_type FROM cv)
"""


def test_distinct_drivers_within_five_percent(spark, sf001):
    exact = dict(duckdb_over(sf001).execute(CURRENT + """
        SELECT typed.vehicle_type, count(DISTINCT ct.driver_id) FROM ct JOIN typed USING (vehicle_id) GROUP BY 1""").fetchall())
    got = {r.vehicle_type: r.drivers for r in reports.approx_distinct_drivers_per_type(spark, sf001).collect()}
    assert set(got) == set(exact)
    for t, n in exact.items():
        assert abs(got[t] - n) <= 0.05 * n


def test_duration_quantiles_within_one_percent_of_rank(spark, sf001):
    rows = duckdb_over(sf001).execute(CURRENT + """
        SELECT typed.vehicle_type, list(ct.duration ORDER BY ct.duration) FROM ct JOIN typed USING (vehicle_id)
        WHERE ct.duration IS NOT NULL GROUP BY 1""").fetchall()
    values = dict(rows)
    got = {r.vehicle_type: r for r in reports.approx_duration_quantiles(spark, sf001).collect()}
    assert set(got) == set(values)
    for t, vals in values.items():
        n = len(vals)
        assert got[t].trips == n
        for q, v in ((0.5, got[t].p50), (0.9, got[t].p90), (0.99, got[t].p99)):
            assert v in vals
            assert abs(bisect.bisect_right(vals, v) - q * n) <= 0.01 * n + 1

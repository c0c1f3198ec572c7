"""A hand-written fleet of four vehicles and four trips, written as the library's input tables.

The documents are made up for the tests.  Extra rows exercise re-loads without changing the
current state: an older version of vehicle 1 and an exact repeat of trip 2.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import SparkSession

VEHICLE_BODY = ("vehicle_id BIGINT, plate STRING, vehicle_type STRING, service_date DATE, fuel_per_100km DOUBLE, "
                "mileage BIGINT, inspection_report STRING")
TRIP_BODY = ("driver_id BIGINT, driver_name STRING, trip_date DATE, vehicle_id BIGINT, waybill STRING, "
             "trip_address STRING, duration DOUBLE")
ENVELOPE = "id BIGINT, index STRING, doc_type STRING, loaded_at TIMESTAMP_NTZ, body STRUCT<{}>"

D = dt.date
T = dt.datetime

VEHICLES = [
    (1, "А123ВС 77", "Тягач", D(2025, 3, 14), 26.4, 210500,
     "Тормозная система в норме. Требуется замена масла. Кузов без повреждений. Пройден плановый техосмотр 3.27.2025."),
    (2, "М456ОР 199", "Легковой", D(2024, 2, 29), 6.5, 5000,
     "Тормозная система в норме. Двигатель работает ровно. Требуется покраска заднего бампера. Пройден плановый техосмотр 3.7.2024."),
    (3, "Х999ТУ 10", "Тягач", D(2025, 11, 2), 28.0, 350000,
     "Тормозная система в норме. Обнаружена незначительная вибрация двигателя. Имеются мелкие царапины на левом борту. "
     "Пройден плановый техосмотр 12.1.2026."),
    (4, "К100ЕН 50", "Самосвал", D(2024, 8, 19), 19.3, 88000,
     "Тормозная система в норме. Требуется замена масла. Требуется покраска заднего бампера. Пройден плановый техосмотр 1.28.2024."),
]
TRIPS = [
    (1, "Иванов Пётр Сергеевич", D(2025, 9, 3), 1,
     "Маршрут: Тула, Садовая д.5 → Казань, Лесная д.12. Груз: мебель. Вес: 1200 кг. Особые отметки: без происшествий.",
     "Омск, Мира, д.7", 9.5),
    (2, "Смирнова Анна Олеговна", D(2025, 9, 21), 1,
     "Маршрут: Нижний Новгород, 8 Марта д.100 → Москва, Полевая д.1. Груз: продукты питания. Вес: 5000 кг. "
     "Особые отметки: пробка на МКАД.", "Пермь, Речная, д.31", 14.0),
    (3, "Орлов Мария Ильич", D(2025, 11, 10), 2,
     "Маршрут: Ростов-на-Дону, М.Горького д.3 → Тверь, Новая д.44. Груз: медикаменты. Вес: 200 кг. "
     "Особые отметки: погрузка задержана.", "Тула, Школьная, д.18", 0.3),
    (4, "Волков Олег Павлович", D(2025, 12, 30), 3,
     "Маршрут: Москва, Заводская д.9 → Тула, Садовая д.60. Груз: мебель. Вес: 750 кг. Особые отметки: пробка на МКАД.",
     "Казань, Южная, д.2", 4.2),
]


def write_fleet(spark: SparkSession, folder: str) -> str:
    """Write vehicle_docs and trip_docs for the fixture into ``folder`` and return it."""
    loaded = T(2026, 1, 2, 8, 0, 0)
    vrows = [(v[0], "cars", "_doc", loaded, v) for v in VEHICLES]
    old = VEHICLES[0]
    # an older load of vehicle 1 with another report; the current version is the later one
    vrows.append((1, "cars", "_doc", T(2025, 6, 1), (1, old[1], old[2], D(2024, 1, 1), old[4], 100000,
                                                        "Тормозная система в норме. Двигатель работает ровно.")))
    trows = [(t[0], "drivers", "_doc", loaded, (t[0],) + t[1:]) for t in TRIPS]
    trows.append(trows[1])
    spark.createDataFrame(vrows, ENVELOPE.format(VEHICLE_BODY)).write.mode("overwrite").parquet(os.path.join(folder, "vehicle_docs.parquet"))
    spark.createDataFrame(trows, ENVELOPE.format(TRIP_BODY)).write.mode("overwrite").parquet(os.path.join(folder, "trip_docs.parquet"))
    return folder

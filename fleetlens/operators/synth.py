"""Repeatable synthetic fleet data of any size, generated in parallel from a table of keys.

Every value is a pure function of (seed, slot, key): ``h`` is the first 13 hex digits of
md5('<seed>:<slot>:<key>') read as a 52-bit integer and ``u = h / 2^52``.  No random-number
state is involved, so the same seed gives the same rows under any partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.functions.text import PLATE_LETTERS, VEHICLE_TYPES

TWO_52 = float(2**52)

# Report findings and waybill vocabularies of the fleet documents.
ENGINE_FINDINGS = ["Двигатель работает ровно", "Обнаружена незначительная вибрация двигателя", "Требуется замена масла"]
BODYWORK_FINDINGS = ["Кузов без повреждений", "Имеются мелкие царапины на левом борту", "Требуется покраска заднего бампера"]
CARGO = ["продукты питания", "строительные материалы", "бытовая техника", "мебель", "медикаменты"]
REMARKS = ["без происшествий", "пробка на МКАД", "погрузка задержана"]
# Report template: brakes, engine finding, bodywork finding, inspection date (month.day.year, unpadded).
REPORT_TEMPLATE = "Тормозная система в норме. %s. %s. Пройден плановый техосмотр %d.%d.%d."
# Waybill template: route, cargo, weight in kg and remark.
WAYBILL_TEMPLATE = "Маршрут: %s, %s д.%d → %s, %s д.%d. Груз: %s. Вес: %d кг. Особые отметки: %s."
# Trip address template: city, street, house.
ADDRESS_TEMPLATE = "%s, %s, д.%d"

# Our own short word lists for names and places (invented; any such lists will do).
SURNAMES = ["Иванов", "Смирнов", "Кузнецов", "Попов", "Васильев", "Петров", "Соколов", "Михайлов", "Новиков",
            "Фёдоров", "Морозов", "Волков", "Алексеев", "Лебедев", "Семёнов", "Егоров", "Павлов", "Козлов"]
GIVEN_NAMES = ["Александр", "Дмитрий", "Максим", "Сергей", "Андрей", "Алексей", "Артём", "Илья", "Кирилл",
               "Михаил", "Анна", "Мария", "Елена", "Ольга", "Татьяна", "Наталья", "Ирина", "Светлана"]
PATRONYMICS = ["Александрович", "Дмитриевич", "Сергеевич", "Андреевич", "Алексеевич", "Михайлович", "Игоревич",
               "Петрович", "Ивановна", "Сергеевна", "Андреевна", "Павловна", "Олеговна", "Викторовна"]
CITIES = ["Тула", "Казань", "Омск", "Пермь", "Тверь", "Самара", "Рязань", "Калуга", "Ярославль", "Владимир",
          "Нижний Новгород", "Ростов-на-Дону", "Великие Луки", "Набережные Челны", "Старый Оскол"]
STREETS = ["Садовая", "Лесная", "Мира", "Школьная", "Речная", "Полевая", "Заводская", "Новая", "Южная",
           "Советская", "Набережная", "8 Марта", "1-я Парковая", "Ленинский проспект", "Луговой проезд"]


def draw(seed: int | str, slot: str, key: Column | str) -> Column:
    """The 52-bit integer draw h for (seed, slot, key)."""
    k = F.col(key) if isinstance(key, str) else key
    text = F.concat_ws(":", F.lit(str(seed)), F.lit(slot), k.cast("string"))
    return F.conv(F.substring(F.md5(text), 1, 13), 16, 10).cast("bigint")


def uniform(seed: int | str, slot: str, key: Column | str) -> Column:
    """u = h / 2^52 in [0, 1)."""
    return draw(seed, slot, key).cast("double") / F.lit(TWO_52)


def synth_numbers(df: DataFrame, out: str, key: str, seed: int, lo: float, hi: float, decimals: int | None = None) -> DataFrame:
    """Uniform integers in [lo, hi], or uniform reals rounded half-up to ``decimals`` places."""
    if decimals is None:
        value = (F.lit(int(lo)) + F.pmod(draw(seed, out, key), F.lit(int(hi) - int(lo) + 1))).cast("bigint")
    else:
        scale = 10 ** decimals
        raw = F.lit(lo) + uniform(seed, out, key) * F.lit(hi - lo)
        value = F.floor(raw * scale + 0.5) / F.lit(float(scale))
    return df.withColumn(out, value)


def _choice_expr(seed: int, slot: str, key: str, values: Sequence[str]) -> Column:
    idx = (F.pmod(draw(seed, slot, key), F.lit(len(values))) + 1).cast("int")
    return F.element_at(F.array(*[F.lit(v) for v in values]), idx)


def _int_expr(seed: int, slot: str, key: str, lo: int, hi: int) -> Column:
    return (F.lit(lo) + F.pmod(draw(seed, slot, key), F.lit(hi - lo + 1))).cast("int")


def synth_categories(df: DataFrame, out: str, key: str, seed: int, values: Sequence[str]) -> DataFrame:
    """Uniform choice from ``values`` with replacement."""
    return df.withColumn(out, _choice_expr(seed, out, key, values))


def synth_dates(df: DataFrame, out: str, key: str, seed: int, start: str | Column, end: str | Column) -> DataFrame:
    """Uniform dates in [start, end]."""
    s = F.lit(start).cast("date") if isinstance(start, str) else start
    e = F.lit(end).cast("date") if isinstance(end, str) else end
    span = F.datediff(e, s) + 1
    return df.withColumn(out, F.date_add(s, F.pmod(draw(seed, out, key), span).cast("int")))


def synth_codes(df: DataFrame, out: str, key: str, seed: int, parts: Sequence[tuple[str, object]]) -> DataFrame:
    """Patterned identifiers: parts are ('letter', alphabet), ('number', (lo, hi)) or ('text', literal)."""
    pieces = []
    for i, (kind, spec) in enumerate(parts):
        slot = f"{out}.{i}"
        if kind == "letter":
            pieces.append(F.substring(F.lit(spec), (F.pmod(draw(seed, slot, key), F.lit(len(spec))) + 1).cast("int"), 1))
        elif kind == "number":
            lo, hi = spec
            pieces.append(_int_expr(seed, slot, key, lo, hi).cast("string"))
        else:
            pieces.append(F.lit(spec))
    return df.withColumn(out, F.concat(*pieces))


# Registration plate: letter, 100..999, two letters, space, 10..199.
PLATE_PARTS = [("letter", PLATE_LETTERS), ("number", (100, 999)), ("letter", PLATE_LETTERS), ("letter", PLATE_LETTERS),
               ("text", " "), ("number", (10, 199))]


def synth_names(df: DataFrame, out: str, key: str, seed: int,
                lexicon: tuple[Sequence[str], Sequence[str], Sequence[str]] = (SURNAMES, GIVEN_NAMES, PATRONYMICS)) -> DataFrame:
    """Three-part personal names, each part an independent draw."""
    parts = [_choice_expr(seed, f"{out}.{i}", key, words) for i, words in enumerate(lexicon)]
    return df.withColumn(out, F.concat_ws(" ", *parts))


def synth_addresses(df: DataFrame, out: str, key: str, seed: int, cities: Sequence[str] = CITIES,
                    streets: Sequence[str] = STREETS) -> DataFrame:
    """'{city}, {street}, д.{1..100}' with independent draws."""
    return df.withColumn(out, F.format_string(
        ADDRESS_TEMPLATE, _choice_expr(seed, f"{out}.city", key, cities), _choice_expr(seed, f"{out}.street", key, streets),
        _int_expr(seed, f"{out}.house", key, 1, 100),
    ))


def synth_text(df: DataFrame, out: str, key: str, seed: int, template: str, slots: Sequence[tuple[str, object]]) -> DataFrame:
    """Fill a printf template; each slot is ('choice', values) or ('int', (lo, hi)), drawn independently."""
    args = []
    for i, (kind, spec) in enumerate(slots):
        slot = f"{out}.{i}"
        args.append(_choice_expr(seed, slot, key, spec) if kind == "choice" else _int_expr(seed, slot, key, *spec))
    return df.withColumn(out, F.format_string(template, *args))


def key_ordinals(parents: DataFrame, key: str, buckets: int = 1024) -> tuple[DataFrame, int]:
    """Number distinct parent keys 0..n-1 without a single-task global sort: (key, ordinal), n.

    Keys are numbered within hash buckets; the bucket sizes (at most ``buckets`` numbers) are read
    back once and turned into offsets, which are broadcast to the numbered keys.
    """
    spark = parents.sparkSession
    distinct = parents.select(key).distinct().withColumn("_b", F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int"))
    sizes = sorted((r["_b"], r["n"]) for r in distinct.groupBy("_b").agg(F.count(F.lit(1)).alias("n")).collect())
    offsets, total = [], 0
    for b, n in sizes:
        offsets.append((b, total))
        total += n
    if total == 0:
        return spark.createDataFrame([], f"{key} bigint, ordinal bigint"), 0
    numbered = distinct.withColumn("_r", F.row_number().over(Window.partitionBy("_b").orderBy(key)) - 1)
    table = spark.createDataFrame(offsets, "_b int, _off bigint")
    out = numbered.join(F.broadcast(table), "_b").select(key, (F.col("_off") + F.col("_r")).alias("ordinal"))
    return out, total


def synth_foreign_keys(df: DataFrame, out: str, key: str, seed: int, parents: DataFrame, parent_key: str) -> DataFrame:
    """Link every row to a uniformly drawn parent key (an equi-join on the parent ordinal)."""
    ordinals, n = key_ordinals(parents, parent_key)
    if n == 0:
        return df.withColumn(out, F.lit(None).cast("bigint"))
    picked = df.withColumn("_ord", F.pmod(draw(seed, out, key), F.lit(n)))
    return picked.join(ordinals.select(F.col("ordinal").alias("_ord"), F.col(parent_key).alias(out)), "_ord").drop("_ord")


def synth_vehicles(keys: DataFrame, key: str, seed: int, as_of: str) -> DataFrame:
    """One vehicle per key: plate, type, service date, fuel use, mileage and inspection report."""
    df = keys.select(F.col(key).cast("bigint").alias("vehicle_id"))
    k = "vehicle_id"
    df = synth_codes(df, "plate", k, seed, PLATE_PARTS)
    df = synth_categories(df, "vehicle_type", k, seed, VEHICLE_TYPES)
    df = synth_dates(df, "service_date", k, seed, F.add_months(F.lit(as_of).cast("date"), -24), as_of)
    df = synth_numbers(df, "fuel_per_100km", k, seed, 6.5, 28.0, 1)
    df = synth_numbers(df, "mileage", k, seed, 5000, 350000)
    df = synth_text(df, "inspection_report", k, seed, REPORT_TEMPLATE, [
        ("choice", ENGINE_FINDINGS), ("choice", BODYWORK_FINDINGS), ("int", (1, 12)), ("int", (1, 28)), ("int", (2024, 2026)),
    ])
    return df


def synth_trips(keys: DataFrame, key: str, vehicles: DataFrame, vehicle_key: str, seed: int,
                first_day: str, last_day: str, drivers: DataFrame | None = None, driver_key: str = "driver_id") -> DataFrame:
    """One trip per key: driver, name, date, vehicle, waybill, address and duration.

    Each trip has its own driver (driver = key), or one drawn from ``drivers``, who then has the same name on every trip.
    """
    df = keys.select(F.col(key).cast("bigint").alias("trip_id"))
    k = "trip_id"
    if drivers is None:
        df = df.withColumn("driver_id", F.col(k))
    else:
        df = synth_foreign_keys(df, "driver_id", k, seed, drivers, driver_key)
    df = synth_names(df, "driver_name", "driver_id", seed)
    df = synth_dates(df, "trip_date", k, seed, first_day, last_day)
    df = synth_foreign_keys(df, "vehicle_id", k, seed, vehicles, vehicle_key)
    df = synth_text(df, "waybill", k, seed, WAYBILL_TEMPLATE, [
        ("choice", CITIES), ("choice", STREETS), ("int", (1, 100)), ("choice", CITIES), ("choice", STREETS), ("int", (1, 100)),
        ("choice", CARGO), ("int", (200, 5000)), ("choice", REMARKS),
    ])
    df = synth_addresses(df, "trip_address", k, seed)
    df = synth_numbers(df, "duration", k, seed, 0.3, 14.0, 1)
    return df.select("trip_id", "driver_id", "driver_name", "trip_date", "vehicle_id", "waybill", "trip_address", "duration")

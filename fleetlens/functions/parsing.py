"""Field extraction from the free-text waybills and inspection reports.

Labels match without regard to case and every run of white space counts as one space.
Each extractor yields null when its part is absent or does not fit the template.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetlens.functions.text import _col, squeeze_spaces

# Waybill template: 'Маршрут: {city}, {street} д.{n} → {city}, {street} д.{n}. Груз: {cargo}.
# Вес: {kg} кг. Особые отметки: {remark}.' – the arrow may also be written '->'.
_END = r"([^,]*), (.*?) д\.([0-9]+)"
ROUTE_PATTERN = r"(?iu)маршрут: ?" + _END + r" ?(?:→|->) ?" + _END + r"\."
ORIGIN_CITY_PATTERN = r"(?iu)маршрут:([^,]*),"
CARGO_PATTERN = r"(?iu)груз: ?([^.]*)\."
WEIGHT_PATTERN = r"(?iu)вес: ?([0-9]+) ?кг"
REMARK_PATTERN = r"(?iu)особые отметки:([^.]*)"

# Report findings in their canonical spelling.
ENGINE_FINDINGS = ["Двигатель работает ровно", "Обнаружена незначительная вибрация двигателя", "Требуется замена масла"]
BODYWORK_FINDINGS = ["Кузов без повреждений", "Имеются мелкие царапины на левом борту", "Требуется покраска заднего бампера"]
INSPECTION_DATE_PATTERN = r"(?iu)техосмотр ([0-9]{1,2})\.([0-9]{1,2})\.([0-9]{4})"


def _group(text: Column, pattern: str, idx: int) -> Column:
    return F.get(F.regexp_extract_all(text, F.lit(pattern), F.lit(idx)), F.lit(0))


def _spaced(text: Column | str) -> Column:
    return F.regexp_replace(_col(text), r"\s+", " ")


def waybill_ends(waybill: Column | str) -> Column:
    """Origin and destination city, street and house as one struct; cities and streets keep their case.

    The struct is null when the waybill states no route.
    """
    names = ["origin_city", "origin_street", "origin_house", "dest_city", "dest_street", "dest_house"]
    whole = F.regexp_extract_all(_spaced(waybill), F.lit(ROUTE_PATTERN), F.lit(0))
    groups = F.transform(whole, lambda route: F.split(F.regexp_replace(route, ROUTE_PATTERN, "\u0001".join(f"${i}" for i in range(1, 7))), "\u0001"))

    def fields(parts: Column) -> Column:
        raw = {name: F.element_at(parts, i) for i, name in enumerate(names, start=1)}
        return F.struct(*[(x.try_cast("int") if name.endswith("house") else F.trim(x)).alias(name) for name, x in raw.items()])

    return F.get(F.transform(groups, fields), F.lit(0))


def waybill_route(waybill: Column | str) -> dict[str, Column]:
    """The fields of ``waybill_ends`` by name, each null when the waybill states no route."""
    ends = waybill_ends(waybill)
    return {f"{end}_{part}": ends[f"{end}_{part}"] for end in ("origin", "dest") for part in ("city", "street", "house")}


def origin_city(waybill: Column | str) -> Column:
    """Text between the route label and the first comma, trimmed, collapsed and lower-cased."""
    return F.lower(squeeze_spaces(_group(_spaced(waybill), ORIGIN_CITY_PATTERN, 1)))


def waybill_cargo(waybill: Column | str) -> Column:
    return F.lower(squeeze_spaces(_group(_spaced(waybill), CARGO_PATTERN, 1)))


def waybill_weight(waybill: Column | str) -> Column:
    return _group(_spaced(waybill), WEIGHT_PATTERN, 1).try_cast("bigint")


def waybill_remark(waybill: Column | str) -> Column:
    return F.lower(squeeze_spaces(_group(_spaced(waybill), REMARK_PATTERN, 1)))


def _finding(report: Column | str, choices: list[str]) -> Column:
    text = F.lower(_spaced(report))
    expr = None
    for name in choices:
        cond = F.contains(text, F.lit(name.lower()))
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr


def report_engine(report: Column | str) -> Column:
    return _finding(report, ENGINE_FINDINGS)


def report_bodywork(report: Column | str) -> Column:
    return _finding(report, BODYWORK_FINDINGS)


def report_inspection_date(report: Column | str) -> Column:
    """The 'техосмотр M.D.YYYY' date (month first, unpadded); null when absent or impossible."""
    text = _spaced(report)
    m = _group(text, INSPECTION_DATE_PATTERN, 1)
    d = _group(text, INSPECTION_DATE_PATTERN, 2)
    y = _group(text, INSPECTION_DATE_PATTERN, 3)
    return F.try_to_date(F.concat_ws("-", y, m, d), "yyyy-M-d")


def report_oil_change(report: Column | str) -> Column:
    """True when the report says 'замена масла'; null for a null report."""
    return F.contains(F.lower(_spaced(report)), F.lit("замена масла"))

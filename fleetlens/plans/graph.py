"""Relationship analysis: the driver–vehicle graph, the supplier–part shipping graph and city routes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.functions.numeric import exact_mean, exact_sum
from fleetlens.functions.parsing import waybill_ends, waybill_route
from fleetlens.functions.text import canonical_vehicle_type, squeeze_spaces
from fleetlens.operators.communities import merged_communities
from fleetlens.operators.graph import (
    EdgeSpec,
    Step,
    VertexSpec,
    bfs_distances,
    build_graph,
    cheapest_chains,
    connected_components,
    graph_degrees,
    graph_match,
    link_importance,
    shared_neighbors,
    undirected_pairs,
    vertex_id,
)
from fleetlens.operators.search import phrase_occurrences
from fleetlens.operators.sequences import with_successor
from fleetlens.plans.fleet import current_trip_frame, current_vehicle_frame, vehicle_ids
from fleetlens.session import scratch_path
from fleetlens.sources.tables import read_table, write_table


def driver_vehicle_graph(spark: SparkSession, data_dir: str, with_types: bool = True) -> tuple[DataFrame, DataFrame]:
    """The driver–vehicle property graph.

    Edges: one 'driver:<id>' → 'vehicle:<id>' edge ('drove') per current trip naming both, with
    trip_id, hours (the duration) and trip_date.  Vertices: the edge ends plus 'vehicle:<id>' for
    every vehicle document, with label and (``with_types``), for current vehicles, the type as
    written.  Structural analyses pass ``with_types=False`` and skip the vehicle versions.
    """
    trips = current_trip_frame(spark, data_dir, ["driver_id", "vehicle_id", "duration", "trip_date"]).withColumnRenamed(
        "duration", "hours"
    )
    docs = vehicle_ids(spark, data_dir)
    props: tuple[str, ...] = ()
    if with_types:
        docs = docs.join(current_vehicle_frame(spark, data_dir, ["vehicle_type"]), "vehicle_id", "left")
        props = ("vehicle_type",)
    return build_graph(
        [VertexSpec(docs, "vehicle", "vehicle_id", props)],
        [EdgeSpec(trips, "driver", "driver_id", "vehicle", "vehicle_id", "drove", ("hours", "trip_date"))],
        edge_id="trip_id",
    )


def driver_vehicle_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """(trip_id, src, dst, hours) of the driver–vehicle graph."""
    _, edges = driver_vehicle_graph(spark, data_dir, with_types=False)
    return edges.select("trip_id", "src", "dst", "hours")


def build_driver_vehicle_graph(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the driver–vehicle property graph (vertices and edges); returns the edges."""
    root = out_dir or scratch_path(spark, "driver_vehicle_graph")
    vertices, edges = driver_vehicle_graph(spark, data_dir)
    written = write_table(edges, f"{root}/edges")
    write_table(vertices, f"{root}/vertices")
    return written.select("trip_id", "src", "dst", "hours")


def _drove_in(vertices: DataFrame, edges: DataFrame, first: str, last: str, vehicle_filter) -> DataFrame:
    """Pattern driver -[drove, trip_date in [first, last]]-> vehicle, counted per driver."""
    in_month = F.col("trip_date").between(F.lit(first).cast("date"), F.lit(last).cast("date"))
    paths = graph_match(
        vertices, edges, F.col("label") == "driver",
        [Step(edge=in_month, vertex=(F.col("label") == "vehicle") & vehicle_filter)], edge_id="trip_id",
    )
    driver = F.regexp_extract("v0", "^driver:(.*)$", 1).cast("bigint")
    return paths.groupBy(driver.alias("driver_id")).agg(F.count(F.lit(1)).alias("trips"), F.count_distinct("v1").alias("vehicles"))


def tipper_drivers_in_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drivers who drove a tipper (Самосвал) in October 2025, with their trips and tippers."""
    vertices, edges = driver_vehicle_graph(spark, data_dir)
    vertices = vertices.withColumn("vehicle_type", canonical_vehicle_type("vehicle_type"))
    return _drove_in(vertices, edges, "2025-10-01", "2025-10-31", F.col("vehicle_type") == "Самосвал")


def oil_change_drivers_december(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drivers who in December 2025 drove a vehicle whose report asks for an oil change."""
    vertices, edges = driver_vehicle_graph(spark, data_dir, with_types=False)
    reports = current_vehicle_frame(spark, data_dir, ["inspection_report"]).select(
        vertex_id("vehicle", "vehicle_id").alias("id"), (phrase_occurrences("inspection_report", "замена масла") > 0).alias("oil_change")
    )
    vertices = vertices.join(reports, "id", "left")
    return _drove_in(vertices, edges, "2025-12-01", "2025-12-31", F.coalesce("oil_change", F.lit(False)))


def vehicle_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """In-, out- and hour-weighted degree of every vertex of the driver–vehicle graph."""
    vertices, edges = driver_vehicle_graph(spark, data_dir, with_types=False)
    return graph_degrees(vertices.select("id"), edges, "hours")


def drivers_shared_vehicle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of drivers who drove at least two of the same vehicles."""
    trips = current_trip_frame(spark, data_dir, ["driver_id", "vehicle_id"]).where(
        F.col("driver_id").isNotNull() & F.col("vehicle_id").isNotNull()
    )
    pairs = shared_neighbors(trips.select(F.col("driver_id").alias("src"), F.col("vehicle_id").alias("dst")), min_shared=2)
    return pairs.select(F.col("a").alias("driver_a"), F.col("b").alias("driver_b"), F.col("shared").alias("shared_vehicles"))


def hops_from_hot_vehicle(spark: SparkSession, data_dir: str, source: str = "vehicle:1") -> DataFrame:
    """Fewest hops from vehicle 1 to every driver and vehicle reachable from it."""
    vertices, edges = driver_vehicle_graph(spark, data_dir, with_types=False)
    return bfs_distances(vertices.select("id"), edges, source)


def driver_vehicle_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Connected groups of drivers and vehicles, each named by its smallest vertex id."""
    vertices, edges = driver_vehicle_graph(spark, data_dir, with_types=False)
    return connected_components(vertices.select("id"), edges)


def _supplier_part_edges(lines: DataFrame) -> DataFrame:
    return lines.where(F.col("l_suppkey").isNotNull() & F.col("l_partkey").isNotNull()).select(
        vertex_id("supplier", "l_suppkey").alias("src"), vertex_id("part", "l_partkey").alias("dst"), "l_quantity"
    )


def supplier_part_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Connected components of the supplier–part graph of lines shipped 1 to 14 January 1997."""
    lines = read_table(spark, data_dir, "lineitem").where(
        (F.col("l_shipdate") >= F.lit("1997-01-01").cast("timestamp_ntz"))
        & (F.col("l_shipdate") < F.lit("1997-01-15").cast("timestamp_ntz"))
    )
    edges = _supplier_part_edges(lines)
    pairs = undirected_pairs(edges)
    vertices = pairs.select(F.col("a").alias("id")).unionByName(pairs.select(F.col("b").alias("id"))).distinct()
    return connected_components(vertices, edges)


def supplier_part_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per vertex of the whole supplier–part graph: lines touching it, distinct partners and quantity."""
    edges = _supplier_part_edges(read_table(spark, data_dir, "lineitem"))
    ends = edges.select(F.col("src").alias("vertex"), F.col("dst").alias("other"), "l_quantity").unionByName(
        edges.select(F.col("dst").alias("vertex"), F.col("src").alias("other"), "l_quantity")
    )
    return ends.groupBy("vertex").agg(
        F.count(F.lit(1)).alias("degree"), F.count_distinct("other").alias("partners"), exact_sum("l_quantity").alias("quantity")
    )


def city_route_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips leaving and entering each city, and its number of distinct partner cities."""
    trips = current_trip_frame(spark, data_dir, ["waybill"])
    route = waybill_route("waybill")
    legs = trips.select(
        F.lower(squeeze_spaces(route["origin_city"])).alias("src"), F.lower(squeeze_spaces(route["dest_city"])).alias("dst")
    ).where(F.col("src").isNotNull() & F.col("dst").isNotNull())
    ends = legs.select(F.col("src").alias("city"), F.col("dst").alias("other"), F.lit(1).alias("_out"), F.lit(0).alias("_in")).unionByName(
        legs.select(F.col("dst").alias("city"), F.col("src").alias("other"), F.lit(0).alias("_out"), F.lit(1).alias("_in"))
    )
    return ends.groupBy("city").agg(
        F.sum("_out").cast("bigint").alias("outbound"), F.sum("_in").cast("bigint").alias("inbound"),
        F.count_distinct(F.when(F.col("other") != F.col("city"), F.col("other"))).alias("partners"),
    )


def stop_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current trips between two readable, different stops: (src, dst, duration), a stop being a lower-cased (city, street)."""
    # As a row of its own, a waybill's route is read once, however often its parts are used below.
    trips = current_trip_frame(spark, data_dir, ["waybill", "duration"]).select(F.explode(F.array(waybill_ends("waybill"))).alias("route"), "duration")
    ends = [F.struct(F.lower(f"route.{end}_city").alias("city"), F.lower(f"route.{end}_street").alias("street")).alias(name) for end, name in (("origin", "src"), ("dest", "dst"))]
    return trips.where("route IS NOT NULL").select(*ends, "duration").where("src != dst")


def fastest_chains_from_depot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least driving time from the busiest departure street to every street that a chain of recorded trips reaches."""
    trips = stop_trips(spark, data_dir).where(F.col("duration").between(0.3, 14.0))
    legs = trips.groupBy("src", "dst").agg(exact_mean("duration").alias("cost"), F.count(F.lit(1)).alias("trips"))
    legs = write_table(legs, scratch_path(spark, "street_legs"))
    busiest = legs.groupBy("src").agg(F.sum("trips").alias("trips")).orderBy(F.col("trips").desc(), "src.city", "src.street").limit(1)
    depot = write_table(busiest.select(F.col("src").alias("vertex")), scratch_path(spark, "depot"))
    direct = legs.join(F.broadcast(depot), F.col("src") == F.col("vertex")).select("dst", F.col("cost").alias("direct_hours"))
    chains = cheapest_chains(legs.select("src", "dst", "cost"), depot).join(F.broadcast(depot), "vertex", "left_anti")
    return chains.join(direct, F.col("vertex") == F.col("dst"), "left").select("vertex.city", "vertex.street", F.col("cost").alias("hours"), "direct_hours")


def street_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much every street matters to the road network: its share of importance by PageRank, and the trips that arrive there."""
    legs = stop_trips(spark, data_dir).groupBy("src", "dst").agg(F.count(F.lit(1)).alias("weight"))
    legs = write_table(legs, scratch_path(spark, "street_trips"))
    arrivals = legs.groupBy(F.col("dst").alias("vertex")).agg(F.sum("weight").alias("arrivals"))
    found = link_importance(legs).join(arrivals, "vertex", "left")
    return found.select("vertex.city", "vertex.street", F.coalesce("arrivals", F.lit(0)).cast("bigint").alias("arrivals"), "importance")


def empty_runs_between_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often vehicles end a trip in one city and start the next in another, and how many days lie between on average."""
    route = waybill_route("waybill")
    trips = current_trip_frame(spark, data_dir, ["vehicle_id", "trip_date", "waybill"]).select(
        "trip_id", "vehicle_id", "trip_date", F.lower(route["origin_city"]).alias("origin"), F.lower(route["dest_city"]).alias("from_city")
    )
    runs = with_successor(trips, "vehicle_id", "trip_date", "trip_id", ["origin"]).withColumn("to_city", F.col("successor.origin"))
    days = F.datediff("successor.trip_date", "trip_date")
    return runs.where("from_city != to_city").groupBy("from_city", "to_city").agg(
        F.count(F.lit(1)).alias("runs"), F.count_distinct("vehicle_id").alias("vehicles"), F.avg(days).alias("mean_days")
    )


def driver_vehicle_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Working groups of drivers and vehicles.  Every vehicle starts with the driver who drove it most often; groups then merge."""
    vertices, edges = driver_vehicle_graph(spark, data_dir, with_types=False)
    trips = edges.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("weight"))
    trips = write_table(trips, scratch_path(spark, "driver_vehicle_trips"))
    driver = F.regexp_extract("src", "^driver:(.*)$", 1).cast("bigint")
    most = trips.groupBy(F.col("dst").alias("id")).agg(F.max(F.struct("weight", -driver, "src")).alias("most"))
    members = vertices.select("id").join(most, "id", "left").select(F.col("id").alias("vertex"), F.coalesce("most.src", "id").alias("community"))
    return merged_communities(members, trips)

"""Clustering of nearby reports into dumping hotspots and incidents.

Both are connected components of a proximity graph. To avoid enumerating all nearby pairs, records
guaranteed to be mutually close are collapsed into one node, and each node emits at most four edges.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from curbstar.functions.dates import SECONDS_PER_HOUR, wall_clock_seconds
from curbstar.functions.keys import geo_key
from curbstar.models.measures import REQUESTS
from curbstar.operators.components import connected_components
from curbstar.operators.filtering import filter_derived
from curbstar.operators.lookup import lookup
from curbstar.sources.scratch import checkpoint, stage

# Edges are partitioned into square tiles this many cells wide, so most clusters fall in one task.
_TILE_CELLS = 64


def find_hotspot_clusters(
    facts: DataFrame, min_reports: int = 3, radius_ticks: int = 3
) -> DataFrame:
    """Return one row per hotspot, with its cluster of transitively connected hotspots.

    A hotspot is a pair of coordinate ticks with at least ``min_reports`` reports. Hotspots are
    connected when both ticks differ by at most ``radius_ticks``. A cluster is identified by its
    minimum ``geo_key``.
    """
    spots = facts.groupBy("lat_tick", "lon_tick").agg(REQUESTS.total())
    is_hotspot = F.col("lat_tick").isNotNull() & (F.col("requests") >= min_reports)
    cell_size = radius_ticks + 1
    cells = checkpoint(
        filter_derived(spots, is_hotspot)
        .withColumn("geo_key", geo_key(F.col("lat_tick"), F.col("lon_tick")))
        .groupBy(
            F.floor(F.col("lat_tick") / cell_size).alias("y"),
            F.floor(F.col("lon_tick") / cell_size).alias("x"),
        )
        .agg(
            F.collect_list(
                F.struct("lat_tick", "lon_tick", "geo_key", "requests")
            ).alias("spots")
        )
        .withColumn("node", F.monotonically_increasing_id())
    )
    members = _with_component(cells, _build_cell_edges(cells, radius_ticks)).select(
        "component", F.inline("spots")
    )
    clusters = members.groupBy("component").agg(
        F.min("geo_key").alias("cluster_key"),
        F.count("*").alias("cluster_spots"),
        F.sum("requests").alias("cluster_requests"),
    )
    spots = members.select("component", "geo_key", "requests")
    return lookup(spots, stage(clusters), ["component"]).drop("component")


def group_incidents(facts: DataFrame, gap_hours: int = 72) -> DataFrame:
    """Return one row per report, with its incident: a group of transitively connected reports.

    Reports are connected when they have the same material, each tick differs by at most one and
    they are at most ``gap_hours`` apart. An incident is identified by its minimum ``row_no``.
    """
    gap_seconds = gap_hours * SECONDS_PER_HOUR
    created_seconds = wall_clock_seconds(F.col("created_ts"))
    burst_keys = ["dump_type", "lat_tick", "lon_tick", "slot"]
    reports = stage(
        facts.withColumn("second", created_seconds)
        .withColumn("slot", F.floor(F.col("second") / gap_seconds))
        .select("row_no", "second", *burst_keys)
    )
    bursts = checkpoint(
        reports.dropna(subset=burst_keys)
        .groupBy(burst_keys)
        .agg(
            F.min("row_no").alias("node"),
            F.count("*").alias("reports"),
            F.min(F.struct("second", "row_no")).alias("earliest"),
            F.max("second").alias("last_second"),
        )
    )
    members = _with_component(bursts, _build_burst_edges(bursts, gap_seconds))
    # Most reports are singletons and need no row in the lookup tables that are joined back.
    members = checkpoint(members.filter(F.col("is_linked") | (F.col("reports") > 1)))
    incidents = members.groupBy("component").agg(
        F.min("node").alias("incident_id"),
        F.sum("reports").alias("incident_reports"),
        F.min("earliest")["row_no"].alias("first_row"),
    )
    by_burst = lookup(
        members.select("component", *burst_keys), stage(incidents), ["component"]
    )
    return lookup(reports, stage(by_burst), burst_keys).select(
        "row_no",
        F.coalesce("incident_id", "row_no").alias("incident_id"),
        F.coalesce("incident_reports", F.lit(1)).alias("incident_reports"),
        (F.coalesce("first_row", "row_no") == F.col("row_no")).alias("is_first"),
    )


def _with_component(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label ``nodes`` by connected component. ``edges`` must have cell coordinates ``y``, ``x``."""
    tiles = [F.floor(F.col(axis) / _TILE_CELLS) for axis in ("y", "x")]
    labels = connected_components(edges.repartition(*tiles))
    return nodes.join(labels, "node", "left").withColumns(
        {
            "is_linked": F.col("component").isNotNull(),
            "component": F.coalesce("component", "node"),
        }
    )


def _build_cell_edges(cells: DataFrame, radius_ticks: int) -> DataFrame:
    """Connect each cell to any of its four forward neighbours with a hotspot within the radius."""

    def is_near(spot: Column, other: Column) -> Column:
        distances = (
            F.abs(spot[tick] - other[tick]) for tick in ("lat_tick", "lon_tick")
        )
        return F.greatest(*distances) <= radius_ticks

    neighbours = [
        F.struct((F.col("y") + dy).alias("y"), (F.col("x") + dx).alias("x"))
        for dy, dx in ((0, 1), (1, -1), (1, 0), (1, 1))
    ]
    probes = cells.select(
        F.col("node").alias("a"),
        F.col("spots").alias("own"),
        F.inline(F.array(*neighbours)),
    )
    return (
        probes.join(cells, ["y", "x"])
        .filter(
            F.exists(
                "own",
                lambda spot: F.exists("spots", lambda other: is_near(spot, other)),
            )
        )
        .select("a", F.col("node").alias("b"), "y", "x")
    )


def _build_burst_edges(bursts: DataFrame, gap_seconds: int) -> DataFrame:
    """Connect consecutive bursts within each 2 x 2 square of ticks, up to ``gap_seconds`` apart.

    Two locations are neighbours if and only if they share such a square, so within a square only
    time matters. A square has at most four bursts per time slot, regardless of report volume.
    """
    window = Window.partitionBy("dump_type", "y", "x").orderBy("earliest")
    prior_end = F.max("last_second").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    prior_node = F.when(
        F.col("earliest.second") - prior_end <= gap_seconds, F.lag("node").over(window)
    )
    return (
        bursts.withColumn("y", F.explode(F.array("lat_tick", F.col("lat_tick") - 1)))
        .withColumn("x", F.explode(F.array("lon_tick", F.col("lon_tick") - 1)))
        .select(prior_node.alias("a"), F.col("node").alias("b"), "y", "x")
        .filter(F.col("a").isNotNull())
    )

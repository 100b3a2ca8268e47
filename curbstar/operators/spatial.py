"""Point-in-polygon as an equi-join on grid cells, using only built-in expressions.

Uses ray casting: a point is inside a ring if an eastward ray crosses the ring an odd number of
times. Only edges at the point's latitude can be crossed, so the grid has narrow rows, and each
cell stores the overlapping polygons with only their edges in that row. Each point then needs one
join and a few edge tests, regardless of polygon complexity.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbstar.operators.filtering import filter_derived
from curbstar.operators.lookup import BROADCAST_LIMIT_BYTES, is_stored_within, lookup
from curbstar.sources.scratch import stage

_CELL = ["_cell_row", "_cell_column"]
_EDGES_PER_TASK = 5_000


@dataclass(frozen=True)
class ZoneIndex:
    """A grid index over one polygon layer for point-in-polygon lookups. Geometry is planar."""

    cells: DataFrame
    cell_height: float
    cell_width: float

    @classmethod
    def build(cls, polygons: DataFrame) -> "ZoneIndex":
        """Index rows of ``boundary_id``, ``zone_id`` and closed ``rings`` (exterior ring first).

        Cell height is the average edge height, and cell width is half the average polygon width.
        This keeps the index size a small multiple of the edge count, regardless of units or extent.
        """
        edges = _non_horizontal_edges(polygons)
        edge_height = F.abs(F.col("edge.y2") - F.col("edge.y1"))
        span = F.col("east") - F.col("west")
        num_edges, height, width = edges.select(
            F.count("*"),
            F.avg(edge_height),
            F.greatest(
                F.avg(span), F.try_divide(F.sum(edge_height * span), F.sum(edge_height))
            ),
        ).first()
        height, width = height or 1.0, (width or 1.0) / 2
        cells = _build_grid_index(
            edges, height, width, tasks=1 + num_edges // _EDGES_PER_TASK
        )
        return cls(stage(cells), height, width)

    def locate(
        self,
        points: DataFrame,
        name: str,
        wanted: Column | None = None,
        broadcast_limit: int = BROADCAST_LIMIT_BYTES,
    ) -> DataFrame:
        """Add an array column ``name`` of the zones containing each row's latitude and longitude.

        Each input row appears exactly once. The array is empty for points outside all polygons,
        rows without coordinates, and rows that fail ``wanted``, which skip the geometry tests.
        """
        x, y = F.col("longitude"), F.col("latitude")
        cell_row = _cell(y, self.cell_height)
        binned = points.withColumns(
            {
                "_cell_row": cell_row if wanted is None else F.when(wanted, cell_row),
                "_cell_column": _cell(x, self.cell_width),
            }
        )
        matches = F.filter(
            "_polygons", lambda polygon: _contains(polygon["rings"], x, y)
        )
        if is_stored_within(self.cells, broadcast_limit):
            joined = lookup(binned, self.cells, _CELL, broadcast_limit)
        else:
            # An index too large to broadcast needs a shuffle join, which most rows can skip.
            has_cell = F.isnotnull("_cell_row")
            joined = lookup(
                filter_derived(binned, has_cell), self.cells, _CELL, broadcast_limit
            )
            joined = joined.unionByName(
                filter_derived(binned, ~has_cell), allowMissingColumns=True
            )
        zones = F.coalesce(matches["zone_id"], F.array())
        return joined.withColumn(name, zones).drop("_polygons", *_CELL)


def _cell(coordinate: Column, size: float) -> Column:
    return F.floor(coordinate / size)


def _cells_between(low: Column, high: Column, size: float) -> Column:
    return F.explode(F.sequence(_cell(low, size), _cell(high, size)))


def _non_horizontal_edges(polygons: DataFrame) -> DataFrame:
    """Return one row per non-horizontal edge, oriented from its lower to its upper endpoint.

    The consistent orientation ensures adjacent polygons compute the same crossing on a shared edge.
    """
    exterior_lons = F.get("rings", 0)["lon"]
    rings = polygons.select(
        "boundary_id",
        "zone_id",
        F.array_min(exterior_lons).alias("west"),
        F.array_max(exterior_lons).alias("east"),
        F.posexplode("rings").alias("ring_no", "ring"),
    )

    def orient_upward(a: Column, b: Column) -> Column:
        return F.when(a["lat"] < b["lat"], _edge(a, b)).when(
            a["lat"] > b["lat"], _edge(b, a)
        )

    edges = F.zip_with("ring", F.slice("ring", 2, F.size("ring")), orient_upward)
    return rings.withColumn("edge", F.explode(F.array_compact(edges))).drop("ring")


def _edge(start: Column, end: Column) -> Column:
    return F.struct(
        start["lon"].alias("x1"),
        start["lat"].alias("y1"),
        end["lon"].alias("x2"),
        end["lat"].alias("y2"),
    )


def _build_grid_index(
    edges: DataFrame, height: float, width: float, tasks: int
) -> DataFrame:
    """Return each cell's ``_polygons``: overlapping zones and their ring edges in that grid row."""

    def prune_edges(ring: Column) -> Column:
        """Drop the ring's edges west of the cell, which an eastward ray cannot cross."""
        candidate_edges = F.filter(
            ring["edges"],
            lambda edge: _cell(F.greatest(edge["x1"], edge["x2"]), width)
            >= F.col("_cell_column"),
        )
        return ring.withField("edges", candidate_edges)

    ring = F.struct((F.col("ring_no") == 0).alias("is_outline"), "edges")
    return (
        edges.withColumn(
            "_cell_row", _cells_between(F.col("edge.y1"), F.col("edge.y2"), height)
        )
        .repartition(tasks, "_cell_row")
        .groupBy("_cell_row", "boundary_id", "zone_id", "ring_no")
        .agg(
            F.collect_list("edge").alias("edges"),
            F.min(F.least("edge.x1", "edge.x2")).alias("west"),
            F.max(F.greatest("edge.x1", "edge.x2")).alias("east"),
        )
        .groupBy("_cell_row", "boundary_id", "zone_id")
        .agg(
            F.collect_list(ring).alias("rings"),
            F.min(F.when(F.col("ring_no") == 0, F.col("west"))).alias("west"),
            F.max(F.when(F.col("ring_no") == 0, F.col("east"))).alias("east"),
        )
        .withColumn("_cell_column", _cells_between(F.col("west"), F.col("east"), width))
        .withColumn("rings", F.transform("rings", prune_edges))
        .groupBy(_CELL)
        .agg(F.collect_list(F.struct("zone_id", "rings")).alias("_polygons"))
    )


def _contains(rings: Column, x: Column, y: Column) -> Column:
    """Test whether a point is inside the exterior ring and outside every hole.

    Points on southern and western edges count as inside.
    """

    def intersects_ray(edge: Column) -> Column:
        x1 = edge["x1"]
        y1 = edge["y1"]
        x2 = edge["x2"]
        y2 = edge["y2"]
        return (y1 <= y) & (y < y2) & ((x - x1) * (y2 - y1) < (x2 - x1) * (y - y1))

    def is_inside(ring: Column) -> Column:
        return F.size(F.filter(ring["edges"], intersects_ray)) % 2 == 1

    return F.forall(rings, lambda ring: is_inside(ring) == ring["is_outline"])

"""Select drop-off locations near bulk item dumping reports using weighted k-means.

Lloyd's algorithm needs dozens of iterations and several restarts. These run on points aggregated
to a fixed grid, whose size does not depend on the data. Only the final refinement iterations,
usually one, scan the full set of points.
"""

import math

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from curbstar.models.measures import BULK_REQUESTS, REQUESTS
from curbstar.models.slicers import passes
from curbstar.operators.filtering import filter_derived
from curbstar.settings import ServiceArea
from curbstar.sources.scratch import checkpoint
from curbstar.sources.tables import create_small_df

_SUMMARY_CELLS_PER_SIDE = 120
_RANDOM_STARTS = 3
_MAX_ITERATIONS = 200


def find_bulk_dropoff_centres(
    facts: DataFrame,
    k: int = 20,
    area: ServiceArea = ServiceArea(),
    tolerance: float = 0.001,
) -> DataFrame:
    """Return ``k`` cluster centres, numbered from south to north.

    With fewer than ``k`` distinct points, return one centre per point. Each centre has at least one
    report assigned to it and lies within ``tolerance`` degrees of the mean of its reports.
    """
    in_area = F.col("latitude").between(*area.latitudes) & F.col("longitude").between(
        *area.longitudes
    )
    points = checkpoint(
        filter_derived(facts, passes(BULK_REQUESTS.filters) & in_area)
        .groupBy("latitude", "longitude")
        .agg(REQUESTS.total())
    )
    scale = np.array([1.0, area.longitude_scale])
    centres = _initialize_centres(points, k, area, scale)
    for _ in range(_MAX_ITERATIONS):
        centres = sorted(centres)
        clusters = (
            _summarize_clusters(points, centres, area.longitude_scale)
            if centres
            else []
        )
        means = [
            (cluster.mean_latitude, cluster.mean_longitude) for cluster in clusters
        ]
        # Reseed missing centres at the farthest points of the clusters with the highest cost.
        splittable = sorted(
            (c for c in clusters if c.points > 1), key=lambda c: -c.squared_distance
        )
        reseeded = [
            tuple(cluster.outermost) for cluster in splittable[: k - len(clusters)]
        ]
        if (
            not reseeded
            and len(means) == len(centres)
            and _has_converged(means, centres, scale, tolerance)
        ):
            rows = [
                (cluster.centre_no, *centre, cluster.requests, cluster.squared_distance)
                for centre, cluster in zip(centres, clusters)
            ]
            return create_small_df(
                facts.sparkSession,
                rows,
                "centre_no int, latitude double, longitude double, requests bigint,"
                " squared_distance double",
            )
        centres = means + reseeded
    raise RuntimeError(f"the centres did not settle in {_MAX_ITERATIONS} passes")


def _has_converged(
    means: list[tuple], centres: list[tuple], scale: np.ndarray, tolerance: float
) -> bool:
    return all(
        math.dist(a * scale, b * scale) <= tolerance for a, b in zip(means, centres)
    )


def _weighted_means() -> list[Column]:
    return [
        (F.sum(F.col(axis) * F.col("requests")) / F.sum("requests")).alias(
            f"mean_{axis}"
        )
        for axis in ("latitude", "longitude")
    ]


def _summarize_clusters(
    points: DataFrame, centres: list[tuple], longitude_scale: float
) -> list[Row]:
    """Assign points to their nearest centre and aggregate each non-empty cluster in one pass."""
    offsets = [
        (
            F.col("latitude") - latitude,
            (F.col("longitude") - longitude) * longitude_scale,
        )
        for latitude, longitude in centres
    ]
    position = F.struct("latitude", "longitude")
    clusters = (
        points.withColumn(
            "distances", F.array(*(dy * dy + dx * dx for dy, dx in offsets))
        )
        .withColumn("nearest", F.array_min("distances"))
        .groupBy(F.array_position("distances", F.col("nearest")).alias("centre_no"))
        .agg(
            F.count("*").alias("points"),
            F.sum("requests").alias("requests"),
            F.sum(F.col("nearest") * F.col("requests")).alias("squared_distance"),
            F.max_by(position, F.struct("nearest", position)).alias("outermost"),
            *_weighted_means(),
        )
    )
    return sorted(clusters.collect())


def _initialize_centres(
    points: DataFrame, k: int, area: ServiceArea, scale: np.ndarray
) -> list[tuple]:
    """Cluster the grid summary from evenly spaced and random starts and return the best centres."""
    bounds = {"latitude": area.latitudes, "longitude": area.longitudes}
    cell_keys = [
        F.width_bucket(axis, *map(F.lit, bounds[axis]), _SUMMARY_CELLS_PER_SIDE)
        for axis in bounds
    ]
    cells = sorted(
        points.groupBy(cell_keys).agg(*_weighted_means(), F.sum("requests")).collect()
    )
    if not cells:
        return []
    summary = np.array(cells)
    positions = summary[:, 2:4] * scale
    weights = summary[:, 4]

    rng = np.random.default_rng(0)
    size = min(k, len(cells))
    probs = weights / weights.sum()
    starts = [_grid_centres(k, area) * scale]
    starts += [
        rng.choice(positions, size, replace=False, p=probs)
        for _ in range(_RANDOM_STARTS)
    ]
    _, best = min(
        (_run_lloyd(positions, weights, start) for start in starts),
        key=lambda fit: fit[0],
    )
    return [tuple(centre) for centre in (best / scale).tolist()]


def _grid_centres(k: int, area: ServiceArea) -> np.ndarray:
    """Return the cell midpoints of the most nearly square ``k``-cell grid over the area."""
    num_columns = max(n for n in range(1, math.isqrt(k) + 1) if k % n == 0)
    latitudes = np.linspace(*area.latitudes, 2 * (k // num_columns) + 1)[1::2]
    longitudes = np.linspace(*area.longitudes, 2 * num_columns + 1)[1::2]
    return np.array(
        [(latitude, longitude) for latitude in latitudes for longitude in longitudes]
    )


def _run_lloyd(
    positions: np.ndarray, weights: np.ndarray, centres: np.ndarray
) -> tuple[float, np.ndarray]:
    """Run Lloyd's algorithm to a local optimum and return its cost and centres.

    Empty clusters are reseeded at the points with the highest cost.
    """
    for _ in range(_MAX_ITERATIONS):
        distances = sum(
            np.subtract.outer(positions[:, i], centres[:, i]) ** 2 for i in (0, 1)
        )
        nearest = distances.argmin(axis=1)
        costs = weights * distances[np.arange(len(nearest)), nearest]
        cluster_weights = np.bincount(nearest, weights)
        sums = np.column_stack(
            [np.bincount(nearest, weights * positions[:, i]) for i in (0, 1)]
        )
        new_centres = (
            sums[cluster_weights > 0] / cluster_weights[cluster_weights > 0, None]
        )
        num_empty = min(len(centres), len(positions)) - len(new_centres)
        if num_empty:
            new_centres = np.vstack(
                [new_centres, positions[np.argsort(-costs)[:num_empty]]]
            )
        if np.array_equal(new_centres, centres):
            break
        centres = new_centres
    return costs.sum(), centres

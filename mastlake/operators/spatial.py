"""Exact nearest-neighbour search and distance clustering of `longitude`, `latitude` rows.

Both traverse a hierarchical 3D grid. At each level, cells that cannot contain a point's nearest
target are pruned, so each point joins to a few dozen rows per level, regardless of how dense or
distant the targets are.
"""

import math
from collections.abc import Sequence
from itertools import pairwise, product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, struct

from mastlake.functions.geo import EARTH_RADIUS_KM, cartesian_km, great_circle_km
from mastlake.operators.graphs import connected_components
from mastlake.operators.joins import broadcast_if_small
from mastlake.sources.scratch import materialize

_POSITION = ["longitude", "latitude"]
# Grid cell edge lengths in km; at the first level, one cell contains the whole earth.
_GRID_SIZES_KM = (16384.0, 1024.0, 128.0, 16.0, 2.0, 0.25)
# Prevents floating-point error from pruning a cell whose target ties for nearest.
_TOLERANCE_KM = 1e-6


def _with_cartesian_coords(df: DataFrame) -> DataFrame:
    return df.withColumns(cartesian_km(col("longitude"), col("latitude")))


def _grid_cell(size_km: float) -> Column:
    axes = ", ".join(
        f"floor(({axis} + {EARTH_RADIUS_KM}D) / {size_km}D) AS {axis}" for axis in "xyz"
    )
    return expr(f"struct({axes})")


def _euclidean_norm(axis_template: str) -> Column:
    return expr(
        "sqrt("
        + " + ".join(f"pow({axis_template.format(axis)}, 2)" for axis in "xyz")
        + ")"
    )


def _find_nearest_candidates(
    queries: DataFrame,
    keys: Sequence[str],
    targets: DataFrame,
    grid_sizes_km: Sequence[float],
) -> DataFrame:
    """Join each query point to its nearest-neighbour candidates among the targets in its `cube`.

    Query points are identified by `keys`. Each grid size is a power-of-two fraction of the previous
    one, so that cells nest exactly. The result includes the `target` struct and `distance_km`.
    """
    bound_exprs = [f"min({axis}) AS low_{axis}" for axis in "xyz"]
    bound_exprs += [f"max({axis}) AS high_{axis}" for axis in "xyz"]
    min_distance = _euclidean_norm("greatest(low_{0} - {0}, {0} - high_{0}, 0D)")
    max_distance = _euclidean_norm("greatest({0} - low_{0}, high_{0} - {0})")
    columns = [name for name in queries.columns if name != "cube"]
    for outer_km, inner_km in pairwise(grid_sizes_km):
        targets_by_cell = targets.groupBy(
            _grid_cell(outer_km).alias("cube"), _grid_cell(inner_km).alias("inner_cube")
        )
        queries = (
            queries.join(
                broadcast_if_small(targets_by_cell.agg(*map(expr, bound_exprs))), "cube"
            )
            .withColumn("bound", F.min(max_distance).over(Window.partitionBy(*keys)))
            .filter(min_distance <= col("bound") + _TOLERANCE_KM)
            .select(*columns, col("inner_cube").alias("cube"))
        )
    leaves = targets.select(
        _grid_cell(grid_sizes_km[-1]).alias("cube"),
        struct(*targets.columns).alias("target"),
    )
    distance = great_circle_km(
        *map(col, [*_POSITION, "target.longitude", "target.latitude"])
    )
    return queries.join(broadcast_if_small(leaves), "cube").withColumn(
        "distance_km", distance
    )


def with_nearest(
    points: DataFrame, targets: DataFrame, target_id_col: str
) -> DataFrame:
    """Add `nearest`, the id of the closest target at any distance, and `distance_km` to each point.

    Ties are broken by the smallest id. Both columns are null if there are no targets.
    """
    points = materialize(points)
    locations = materialize(
        _with_cartesian_coords(
            targets.groupBy(*_POSITION).agg(F.min(target_id_col).alias("id"))
        )
    )
    queries = _with_cartesian_coords(points.select(*_POSITION).distinct()).withColumn(
        "cube", _grid_cell(_GRID_SIZES_KM[0])
    )
    nearest = (
        _find_nearest_candidates(queries, _POSITION, locations, _GRID_SIZES_KM)
        .groupBy(*_POSITION)
        .agg(
            F.min(struct("distance_km", col("target.id").alias("nearest"))).alias(
                "best"
            )
        )
        .select(*_POSITION, "best.*")
    )
    return points.join(broadcast_if_small(materialize(nearest)), _POSITION, "left")


def with_cluster(points: DataFrame, radius_km: float) -> DataFrame:
    """Add a single-linkage `cluster` label, shared by points connected by hops of at most `radius_km`.

    Grid cells are sized so that all points in a cell are within `radius_km`, so cells serve as graph nodes.
    Two cells share an edge if a point in one is within `radius_km` of its nearest point in the other.
    """
    chord = 2 * EARTH_RADIUS_KM * math.sin(radius_km / (2 * EARTH_RADIUS_KM))
    size_km = (chord - _TOLERANCE_KM) / math.sqrt(3)
    points = materialize(
        _with_cartesian_coords(points).withColumn("home", _grid_cell(size_km))
    )
    locations = materialize(points.select(*_POSITION, *"xyz", "home").distinct())

    # A hop spans at most two cells on each axis. Edges are undirected, so only half the offsets are needed.
    offsets = [
        offset for offset in product(range(-2, 3), repeat=3) if offset > (0, 0, 0)
    ]
    offset = expr(
        "inline(array(" + ", ".join(f"struct{offset}" for offset in offsets) + "))"
    )
    neighbour = expr("struct(home.x + dx AS x, home.y + dy AS y, home.z + dz AS z)")
    queries = (
        locations.select("*", offset.alias("dx", "dy", "dz"))
        .select(
            *locations.columns, neighbour.alias("neighbour"), neighbour.alias("cube")
        )
        .join(
            broadcast_if_small(locations.select(col("home").alias("cube")).distinct()),
            "cube",
        )
    )
    edges = (
        _find_nearest_candidates(
            queries,
            [*_POSITION, "neighbour"],
            locations,
            (size_km, size_km / 8, size_km / 64),
        )
        .filter(col("distance_km") <= radius_km)
        .selectExpr("string(home) AS source", "string(neighbour) AS target")
    )
    return (
        points.withColumn("node", col("home").cast("string"))
        .join(broadcast_if_small(connected_components(edges)), "node", "left")
        .withColumn("cluster", coalesce("component", "node"))
        .drop(*"xyz", "home", "node", "component")
    )

"""Spherical geometry in Earth-centred Cartesian coordinates, measured in metres.

Points are stored in the columns ``x``, ``y`` and ``z``, and grid cells are cubes in that space.
Chord length increases monotonically with great-circle distance, and the poles and the antimeridian
need no special handling.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_M = 6_371_000
AXES = ("x", "y", "z")
# Three cell indexes fit in one 64-bit id as long as cells are at least eight metres wide.
_CELLS_PER_AXIS = 2**21


def to_cartesian() -> dict[str, Column]:
    """Convert the ``latitude`` and ``longitude`` columns to Cartesian coordinates."""
    xy_radius_sql = f"{EARTH_RADIUS_M} * cos(radians(latitude))"
    return {
        "x": F.expr(f"{xy_radius_sql} * cos(radians(longitude))"),
        "y": F.expr(f"{xy_radius_sql} * sin(radians(longitude))"),
        "z": F.expr(f"{EARTH_RADIUS_M} * sin(radians(latitude))"),
    }


def max_chord_length(distance_m: int) -> float:
    """Return the chord length below which the great-circle distance rounds to at most ``distance_m``."""
    return 2 * EARTH_RADIUS_M * math.sin((distance_m + 0.5) / (2 * EARTH_RADIUS_M))


def chord_to_metres(chord: Column) -> Column:
    """Convert a chord length to a great-circle distance, rounded to whole metres."""
    return F.round(2 * EARTH_RADIUS_M * F.asin(chord / (2 * EARTH_RADIUS_M))).cast(
        "int"
    )


def grid_cell_id(cell_size: float) -> Column:
    """Return the id of the grid cell that contains the point."""
    return F.expr(_cell_id_sql(*[f"floor({axis} / {cell_size}D)" for axis in AXES]))


def neighbor_cell_ids(cell_size: float, radius: float) -> Column:
    """Return the ids of all grid cells that may contain a location within ``radius`` of the point."""
    xs, ys, zs = (
        f"sequence(floor(({axis} - {radius}D) / {cell_size}D), floor(({axis} + {radius}D) / {cell_size}D))"
        for axis in AXES
    )
    ids_sql = f"transform({xs}, i -> transform({ys}, j -> transform({zs}, k -> {_cell_id_sql(*'ijk')})))"
    return F.expr(f"flatten(flatten({ids_sql}))")


def bounding_box() -> list[Column]:
    """Return aggregate expressions for the axis-aligned bounding box of a group of points."""
    return [
        F.expr(f"{bound}({axis}) AS {bound}_{axis}")
        for axis in AXES
        for bound in ("min", "max")
    ]


def point_bounding_box() -> list[Column]:
    """Return the bounding box columns for a single point."""
    return [
        F.col(axis).alias(f"{bound}_{axis}")
        for axis in AXES
        for bound in ("min", "max")
    ]


def min_distance_to_box() -> Column:
    """Return the minimum Euclidean distance from the point to the bounding box."""
    return _euclidean_norm(
        [f"greatest(min_{axis} - {axis}, {axis} - max_{axis}, 0D)" for axis in AXES]
    )


def max_distance_to_box() -> Column:
    """Return the Euclidean distance from the point to the farthest corner of the bounding box."""
    return _euclidean_norm(
        [f"greatest({axis} - min_{axis}, max_{axis} - {axis})" for axis in AXES]
    )


def _euclidean_norm(components: list[str]) -> Column:
    return F.expr(
        f"sqrt({' + '.join(f'{component} * {component}' for component in components)})"
    )


def _cell_id_sql(i: str, j: str, k: str) -> str:
    return f"({i} * {_CELLS_PER_AXIS} + {j}) * {_CELLS_PER_AXIS} + {k}"

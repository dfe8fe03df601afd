"""Spatial grids: latitude/longitude cells for reporting and 3D cubes for proximity search.

Cubes partition Earth-centred Cartesian space rather than the surface, so they are uniform in size
and need no special handling at the poles or the antimeridian. A chord is never longer than its arc,
so the cubes within a Euclidean radius contain every point within that great-circle distance.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wayfold.functions.columns import ColumnOrName, as_column
from wayfold.functions.geo import (
    EARTH_RADIUS_M,
    CURRENT_POSITION,
    Position,
    to_unit_vector,
)

AXES = ("x", "y", "z")

# Added to every search radius so floating-point error cannot drop a match on the boundary.
TOLERANCE_M = 0.001


def cell(
    cells_per_degree: int, coords: Position = CURRENT_POSITION, prefix: str = "cell_"
) -> list[Column]:
    """Return the ``<prefix>row`` and ``<prefix>col`` of the grid cell containing a position."""
    latitude, longitude = map(as_column, coords)
    return [
        F.floor(latitude * cells_per_degree).alias(f"{prefix}row"),
        F.floor(longitude * cells_per_degree).alias(f"{prefix}col"),
    ]


def encode_cell_id(
    cells_per_degree: int, coords: Position = CURRENT_POSITION
) -> Column:
    """Encode a position as a row-major cell ID, starting from the grid's south-west corner."""
    row, col = cell(cells_per_degree, coords)
    cells_per_row = 360 * cells_per_degree + 1
    return (row + 90 * cells_per_degree) * cells_per_row + col + 180 * cells_per_degree


def decode_cell_id(cells_per_degree: int, cell_id: Column) -> list[Column]:
    """Decode an ID from :func:`encode_cell_id` into ``cell_row`` and ``cell_col``."""
    cells_per_row = 360 * cells_per_degree + 1
    return [
        (F.floor(cell_id / cells_per_row) - 90 * cells_per_degree).alias("cell_row"),
        (cell_id % cells_per_row - 180 * cells_per_degree).alias("cell_col"),
    ]


def encode_z_order_cell_id(
    cells_per_degree: int, coords: Position = CURRENT_POSITION
) -> Column:
    """Encode a position as a Z-order (Morton) cell ID, so nearby IDs cluster in square tiles."""
    row, col = cell(cells_per_degree, coords)
    row_bits, col_bits = row + 90 * cells_per_degree, col + 180 * cells_per_degree
    # Parsing binary digits as base 4 spreads them over every other bit, ready for interleaving.
    row_bits, col_bits = (
        F.conv(F.bin(index), 4, 10).cast("bigint") for index in (row_bits, col_bits)
    )
    return 2 * row_bits + col_bits


def decode_z_order_cell_id(cells_per_degree: int, cell_id: Column) -> list[Column]:
    """Decode an ID from :func:`encode_z_order_cell_id` into ``cell_row`` and ``cell_col``."""
    digits = F.conv(cell_id, 10, 4)
    row_offset, col_offset = (
        F.conv(F.translate(digits, "0123", bits), 2, 10).cast("bigint")
        for bits in ("0011", "0101")
    )
    return [
        (row_offset - 90 * cells_per_degree).alias("cell_row"),
        (col_offset - 180 * cells_per_degree).alias("cell_col"),
    ]


def to_cartesian(coords: Position = CURRENT_POSITION) -> Column:
    """Convert a position to a struct of Earth-centred ``x``, ``y`` and ``z`` in metres."""
    vector = to_unit_vector(coords)
    return F.struct(*((vector[axis] * EARTH_RADIUS_M).alias(axis) for axis in AXES))


def euclidean_distance_m(point_a: ColumnOrName, point_b: ColumnOrName) -> Column:
    """Return the Euclidean distance in metres between two Cartesian points."""
    dx, dy, dz = (as_column(point_a)[axis] - as_column(point_b)[axis] for axis in AXES)
    return F.sqrt(dx * dx + dy * dy + dz * dz)


def may_be_within_distance(
    point_a: ColumnOrName, point_b: ColumnOrName, radius_m: Column | float
) -> Column:
    """Cheaply prefilter pairs of Cartesian points by Euclidean distance.

    Every pair within a great-circle distance of ``radius_m`` passes.
    """
    return euclidean_distance_m(point_a, point_b) <= radius_m + TOLERANCE_M


def cube(point: ColumnOrName, side_m: Column | float) -> Column:
    """Return the cube containing a Cartesian point, as a struct of its three grid indexes."""
    return F.struct(
        *(F.floor(as_column(point)[axis] / side_m).alias(axis) for axis in AXES)
    )


def cube_centre(indexes: ColumnOrName, side_m: float) -> Column:
    """Return the Cartesian coordinates of a cube's centre."""
    return F.struct(
        *(((as_column(indexes)[axis] + 0.5) * side_m).alias(axis) for axis in AXES)
    )


def height_m(point: ColumnOrName) -> Column:
    """Return the height in metres of a Cartesian point above the Earth's surface."""
    x, y, z = (as_column(point)[axis] for axis in AXES)
    return F.sqrt(x * x + y * y + z * z) - EARTH_RADIUS_M


def explode_nearby_cubes(
    df: DataFrame, point: ColumnOrName, side_m: Column | float, radius_m: Column | float
) -> DataFrame:
    """Explode to one row per ``cube`` overlapping the bounding box ``point`` +/- ``radius_m``."""
    radius_m = radius_m + TOLERANCE_M
    for axis in AXES:
        coord_m = as_column(point)[axis]
        min_index = F.floor((coord_m - radius_m) / side_m)
        max_index = F.floor((coord_m + radius_m) / side_m)
        df = df.withColumn(f"_{axis}", F.explode(F.sequence(min_index, max_index)))
    cube_key = F.struct(*(F.col(f"_{axis}").alias(axis) for axis in AXES))
    return df.withColumn("cube", cube_key).drop(*(f"_{axis}" for axis in AXES))

"""Expressions over positions (`x`, `y`, `z`) and axis-aligned boxes (`x_min` to `z_max`)."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import array, col, expr

AXES = ("x", "y", "z")
LOWER = ("x_min", "y_min", "z_min")
UPPER = ("x_max", "y_max", "z_max")
BOUNDS = LOWER + UPPER


def all_finite(columns: Sequence[str]) -> Column:
    """Check that none of the columns is null, NaN or infinite. The result is never null."""
    # Spark orders NaN above infinity, so one comparison excludes both.
    return expr(
        " AND ".join(f"{c} IS NOT NULL AND abs({c}) < double('inf')" for c in columns)
    )


def has_position() -> Column:
    return all_finite(AXES)


def has_bounds() -> Column:
    return all_finite(BOUNDS)


def has_volume() -> Column:
    """Check that a box has finite bounds and a positive extent on every axis."""
    return has_bounds() & expr(" AND ".join(f"{a}_min < {a}_max" for a in AXES))


def is_inside() -> Column:
    """Check that a row's position is inside its box. Upper bounds are exclusive."""
    return expr(" AND ".join(f"{a}_min <= {a} AND {a} < {a}_max" for a in AXES))


def snap_bounds_to_voxels(voxel_nm: Sequence[float]) -> dict[str, Column]:
    """Truncate box bounds toward zero to multiples of the voxel size, keeping them in nm."""
    return {
        bound: expr(f"{bound} - {bound} % {float(size)}D")
        for bound, size in zip(BOUNDS, [*voxel_nm, *voxel_nm])
    }


def to_voxel_coords(corner: Sequence[str], voxel_nm: Sequence[float]) -> Column:
    """Convert a corner to an array of voxel coordinates, truncated toward zero."""
    return array(
        *[(col(c) / size).try_cast("bigint") for c, size in zip(corner, voxel_nm)]
    )


def corner_columns() -> list[Column]:
    """Return the box bounds as the array columns `corner_min` and `corner_max`."""
    return [array(*LOWER).alias("corner_min"), array(*UPPER).alias("corner_max")]


def bounding_box_diagonal() -> Column:
    """Aggregate a group's positions into the diagonal length of their bounding box."""
    return expr(f"sqrt({' + '.join(f'pow(max({a}) - min({a}), 2)' for a in AXES)})")

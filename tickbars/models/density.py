"""A bounded-size 2D histogram of points, used to fit small models on the driver."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import asinh, avg, count, floor

from tickbars.functions.numbers import clamp

# Cell width near the origin; cells get wider further out. There are at most 301 cells per axis.
_CELL_WIDTH = 0.05
_MAX_CELL_INDEX = 150


def build_density_grid(points: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Return the centroid and point count of every non-empty cell. Expects ``x`` and ``y`` at roughly unit scale."""
    cell_keys = [
        clamp(
            floor(asinh(axis) / _CELL_WIDTH), -_MAX_CELL_INDEX, _MAX_CELL_INDEX
        ).alias(f"cell_{axis}")
        for axis in "xy"
    ]
    summary = points.groupBy(*cell_keys).agg(
        avg("x").alias("x"), avg("y").alias("y"), count("*").alias("weight")
    )
    cells = summary.toArrow().sort_by(
        [("cell_x", "ascending"), ("cell_y", "ascending")]
    )
    return np.column_stack([cells[axis].to_numpy() for axis in "xy"]), cells[
        "weight"
    ].to_numpy().astype(float)

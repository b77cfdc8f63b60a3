"""Nearest-neighbor spatial join of points to places."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, floor, sequence, when

from tamis.functions.geo import to_cartesian_km, distance_km, is_valid_coordinate
from tamis.operators.joins import skew_aware_join
from tamis.operators.ranking import keep_first_per_key

_GRID_CELL_COLUMNS = ["_x", "_y", "_z"]


def with_nearest_place(
    points: DataFrame,
    key_col: str,
    places: DataFrame,
    value_col: str,
    output_col: str,
    within_km: float,
) -> DataFrame:
    """Add `output_col` with the `value_col` of the nearest place within `within_km`, or null.

    Both inputs have numeric `lat` and `lon` columns. `key_col` uniquely identifies a point, and
    ties are broken by the lowest `place_id`. The join uses a 3D Cartesian grid, which needs no
    special handling at the poles or the antimeridian. Each place is indexed in the few cells
    within the search radius, so a point only has to probe its own cell.
    """
    lat, lon = col("lat"), col("lon")
    cell_size = 2 * within_km
    place_cells = keep_first_per_key(
        places.filter(is_valid_coordinate(lat, lon)), ["lat", "lon"], ["place_id"]
    )
    point_cells = points
    for cell_col, coord in zip(_GRID_CELL_COLUMNS, to_cartesian_km(lat, lon)):
        cell_range = sequence(
            floor((coord - within_km) / cell_size),
            floor((coord + within_km) / cell_size),
        )
        place_cells = place_cells.withColumn(cell_col, explode(cell_range))
        point_cells = point_cells.withColumn(
            cell_col, when(is_valid_coordinate(lat, lon), floor(coord / cell_size))
        )
    place_cells = place_cells.select(
        *_GRID_CELL_COLUMNS, "lat", "lon", "place_id", value_col
    )
    place_cells = place_cells.toDF(
        *_GRID_CELL_COLUMNS, "_lat", "_lon", "_place_id", output_col
    )

    distance = distance_km(lat, lon, col("_lat"), col("_lon"))
    candidates = skew_aware_join(
        point_cells, place_cells, _GRID_CELL_COLUMNS, "left", distance <= within_km
    ).withColumn("_km", distance)
    return keep_first_per_key(candidates, [key_col], ["_km", "_place_id"]).select(
        *points.columns, output_col
    )

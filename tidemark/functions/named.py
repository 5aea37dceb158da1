"""Time and map functions that SQL statements call by name.

They are SQL functions, so Spark puts their expressions into the query that calls them.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from tidemark.functions.geo import CityBox, GeoGrid


def register_functions(spark: SparkSession, box: CityBox = CityBox(), grid: GeoGrid = GeoGrid()) -> None:
    """Add the functions to this session, in place of any temporary ones of the same names.

    ``time_diff_ms(later, earlier)`` is in milliseconds, ``in_city_box(lon, lat)`` says whether a point
    lies in ``box``, and ``cell_id``, ``area_id``, ``cell_center_lon`` and ``cell_center_lat`` belong to ``grid``.
    """
    cell = (
        f"CAST(floor((lon - ({grid.west}D)) / {grid.dx}D) + floor((({grid.north}D) - lat) / {grid.dy}D) * {grid.columns} AS INT)"
    )
    bodies = {
        "time_diff_ms(later TIMESTAMP, earlier TIMESTAMP) RETURNS BIGINT": "unix_millis(later) - unix_millis(earlier)",
        "in_city_box(lon DOUBLE, lat DOUBLE) RETURNS BOOLEAN": (
            f"coalesce(lon BETWEEN {box.west}D AND {box.east}D AND lat BETWEEN {box.south}D AND {box.north}D, false)"
        ),
        "cell_id(lon DOUBLE, lat DOUBLE) RETURNS INT": cell,
        "area_id(lon DOUBLE, lat DOUBLE) RETURNS INT": cell,
        "cell_center_lon(cell INT) RETURNS DOUBLE": f"{grid.west}D + {grid.dx}D * pmod(cell, {grid.columns}) + {grid.dx}D / 2",
        "cell_center_lat(cell INT) RETURNS DOUBLE": f"{grid.north}D - {grid.dy}D * floor(cell / {grid.columns}) - {grid.dy}D / 2",
    }
    for head, body in bodies.items():
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {head} RETURN {body}")

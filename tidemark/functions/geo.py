"""Bounding-box tests and grid cells for longitude/latitude points.

A grid starts at the north-west corner ``(west, north)``; cell ids run east
along a row of ``columns`` cells, then south row by row:
``cell = floor((lon - west) / dx) + floor((north - lat) / dy) * columns``.
Points exactly on an edge go to the cell to the east or south.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class CityBox:
    west: float = -74.05
    east: float = -73.7
    south: float = 40.5
    north: float = 41.0

    def contains(self, lon: Column, lat: Column) -> Column:
        """Inclusive bounds; null coordinates never pass."""
        inside = lon.between(self.west, self.east) & lat.between(self.south, self.north)
        return F.coalesce(inside, F.lit(False))


@dataclass(frozen=True)
class GeoGrid:
    west: float = -74.05
    north: float = 41.0
    dx: float = 0.0014
    dy: float = 0.00125
    columns: int = 250

    def cell_id(self, lon: Column, lat: Column) -> Column:
        col = F.floor((lon - F.lit(self.west)) / F.lit(self.dx))
        row = F.floor((F.lit(self.north) - lat) / F.lit(self.dy))
        return (col + row * F.lit(self.columns)).cast("int")

    # The area id is the same binning under a second name.
    area_id = cell_id

    def center_lon(self, cell: Column) -> Column:
        return F.lit(self.west) + F.lit(self.dx) * F.pmod(cell, F.lit(self.columns)) + F.lit(self.dx) / F.lit(2.0)

    def center_lat(self, cell: Column) -> Column:
        row = F.floor(cell / F.lit(self.columns))
        return F.lit(self.north) - F.lit(self.dy) * row - F.lit(self.dy) / F.lit(2.0)

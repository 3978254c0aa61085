"""Latitude/longitude boxes: validation on the driver, membership as a Spark predicate."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class BoundingBox:
    """A box in WGS84 degrees, all four edges inclusive.

    A box must have finite bounds, ``north > south`` and ``east > west``; flat boxes, inverted
    boxes and boxes across the antimeridian are rejected with ``ValueError``.
    """

    north: float
    south: float
    west: float
    east: float

    def __post_init__(self) -> None:
        bounds = (self.north, self.south, self.west, self.east)
        if any(b is None for b in bounds):
            raise ValueError("a box needs four bounds")
        if not all(math.isfinite(float(b)) for b in bounds):
            raise ValueError(f"box bounds must be finite numbers: {bounds}")
        if not self.north > self.south:
            raise ValueError(f"north ({self.north}) must be above south ({self.south})")
        if not self.east > self.west:
            raise ValueError(f"east ({self.east}) must be above west ({self.west})")

    def contains(self, latitude: Column | str = "latitude", longitude: Column | str = "longitude") -> Column:
        """True when both coordinates are non-null and inside the box, edges included.

        NaN is never inside: Spark orders NaN above every number, so ``NaN <= north`` is false.
        """
        lat = F.col(latitude) if isinstance(latitude, str) else latitude
        lon = F.col(longitude) if isinstance(longitude, str) else longitude
        return (lat.isNotNull() & lon.isNotNull()
                & lat.between(F.lit(float(self.south)), F.lit(float(self.north)))
                & lon.between(F.lit(float(self.west)), F.lit(float(self.east))))


# The London box of the usage report: north-west corner (51.6919, -0.5104), south-east corner
# (51.2868, 0.3340), in degrees.
LONDON = BoundingBox(north=51.6919, south=51.2868, west=-0.5104, east=0.3340)


def inside_box_columns(latitude: Column, longitude: Column, north: Column, south: Column,
                       west: Column, east: Column) -> Column:
    """Membership of a point in a box whose bounds are columns (edges inclusive)."""
    return (latitude.isNotNull() & longitude.isNotNull()
            & (latitude >= south) & (latitude <= north)
            & (longitude >= west) & (longitude <= east))


def _not_finite(c: Column) -> Column:
    return F.isnan(c) | (F.abs(c) == F.lit(float("inf")))


def area_problem(north: str = "north", south: str = "south", west: str = "west",
                 east: str = "east") -> Column:
    """The first rule a box row breaks, or null for a usable box.

    Rules in order: 'null bound', 'nan bound' (NaN or infinite), 'north not above south',
    'east not above west'.
    """
    n, s, w, e = F.col(north), F.col(south), F.col(west), F.col(east)
    return (F.when(n.isNull() | s.isNull() | w.isNull() | e.isNull(), F.lit("null bound"))
            .when(_not_finite(n) | _not_finite(s) | _not_finite(w) | _not_finite(e), F.lit("nan bound"))
            .when(n <= s, F.lit("north not above south"))
            .when(e <= w, F.lit("east not above west")))

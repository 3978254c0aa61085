"""Conversion through a datum shift grid, finer than one shift for the whole country.

The grid gives, at regular nodes, the metres to add to an easting and a northing. Between nodes the
shift is interpolated bilinearly. The shifted coordinate lies on a modern datum, whose latitude and
longitude are taken as WGS84.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.bng import NATIONAL_GRID, is_finite, reproject
from ..storage import fingerprint
from .joins import join_checked

#: The National Grid's projection on the GRS80 ellipsoid, for coordinates already shifted.
SHIFTED_GRID = replace(NATIONAL_GRID, semi_major=6378137.0, semi_minor=6356752.3141, to_wgs84=None)

#: A square's corners, as steps east and north from its south-west node.
CORNERS = [(0, 0), (1, 0), (0, 1), (1, 1)]


class DatumGridConverter:
    """Converts National Grid coordinates by the shifts of ``shifts``.

    ``shifts`` has nodes ``easting, northing`` at multiples of ``spacing`` metres, with ``shift_east``
    and ``shift_north``; repeated nodes are copies. Coordinates beyond ``east`` or ``north`` metres fail
    as ``outside grid``. Where a node that counts is absent or lacks a finite shift, they fail as ``no shift``.
    """

    def __init__(self, shifts: DataFrame, spacing: int = 10_000, east: int = 700_000, north: int = 1_300_000) -> None:
        self.shifts, self.spacing, self.east, self.north = shifts, spacing, east, north
        self.identity = f"datum-grid:{spacing}:{east}:{north}:{fingerprint(shifts)}"

    def squares(self) -> DataFrame:
        """One row per square of the grid, with the shifts of its corners in the order of CORNERS (null where unusable)."""
        usable = self.shifts.where(is_finite(F.col("shift_east")) & is_finite(F.col("shift_north")))
        corner = F.explode(F.array(*[F.struct(F.lit(k).alias("corner"), F.lit(i).alias("i"), F.lit(j).alias("j")) for k, (i, j) in enumerate(CORNERS)]))
        placed = usable.select("easting", "northing", F.struct("shift_east", "shift_north").alias("shift"), corner.alias("c"))
        return (placed.groupBy((F.expr(f"easting div {self.spacing}") - F.col("c.i")).alias("__column"),
                               (F.expr(f"northing div {self.spacing}") - F.col("c.j")).alias("__row"))
                .agg(*[F.max(F.when(F.col("c.corner") == k, F.col("shift"))).alias(f"__shift{k}") for k in range(len(CORNERS))]))

    def convert(self, keys: DataFrame) -> DataFrame:
        inside = F.col("easting").between(0, self.east) & F.col("northing").between(0, self.north)
        wanted = keys.select("easting", "northing", F.when(inside, F.expr(f"easting div {self.spacing}")).alias("__column"),
                             F.when(inside, F.expr(f"northing div {self.spacing}")).alias("__row"))
        joined = join_checked(wanted, self.squares(), ["__column", "__row"], "left")
        x = F.col("easting") / self.spacing - F.col("__column")
        y = F.col("northing") / self.spacing - F.col("__row")
        weights = [(x if i else 1 - x) * (y if j else 1 - y) for i, j in CORNERS]

        def shift(part: str) -> Column:
            """Null unless every corner that counts has a shift."""
            return sum(F.when(w == 0, 0.0).otherwise(w * F.col(f"__shift{k}.{part}")) for k, w in enumerate(weights))

        moved = joined.select("easting", "northing", F.col("__column").isNull().alias("__outside"),
                              (F.col("easting") + shift("shift_east")).alias("__east"), (F.col("northing") + shift("shift_north")).alias("__north"))
        error = F.when(F.col("__outside"), F.lit("outside grid")).when(F.col("__east").isNull(), F.lit("no shift"))
        return reproject(moved, "__east", "__north", system=SHIFTED_GRID).select("easting", "northing", "latitude", "longitude", error.alias("error"))

"""Conversion of coordinates recorded in several projected systems.

The systems are rows of a table, so a further one needs no code: each coordinate is joined with the
constants of its own system, and one expression converts them all.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.bng import NATIONAL_GRID, finish
from ..functions.transverse_mercator import GridSystem, constants, with_geographic, with_shift

SYSTEMS_SCHEMA = ("epsg int, semi_major double, semi_minor double, scale double, origin_latitude double, "
                  "origin_longitude double, false_easting double, false_northing double, to_wgs84 array<double>")
#: A catalogue of systems is read whole; all registered projected systems are some thousand.
MAX_SYSTEMS = 20_000

WGS84_MINOR = 6378137 * (1 - 1 / 298.257223563)
GRS80_MINOR = 6378137 * (1 - 1 / 298.257222101)
#: Grids used in and around Britain and Ireland: National Grid, UTM zone 30N, Irish Transverse Mercator.
BRITISH_ISLES = [
    NATIONAL_GRID,
    GridSystem(32630, 6378137, WGS84_MINOR, 0.9996, 0, -3, 500_000, 0),
    GridSystem(2157, 6378137, GRS80_MINOR, 0.99982, 53.5, -8, 600_000, 750_000),
]


def systems_table(spark: SparkSession, systems: list[GridSystem]) -> DataFrame:
    """The systems as a table, to be stored and added to."""
    rows = [(s.epsg, *map(float, (s.semi_major, s.semi_minor, s.scale, s.origin_latitude, s.origin_longitude, s.false_easting, s.false_northing)),
             s.to_wgs84 and [float(x) for x in s.to_wgs84]) for s in systems]
    return spark.createDataFrame(rows, SYSTEMS_SCHEMA)


class GridSystemsConverter:
    """Converts ``(epsg, easting, northing)``, each by the definition of its system in ``systems``.

    ``systems`` has the columns of ``SYSTEMS_SCHEMA``. The system is part of the coordinate: the same
    numbers in two systems are two coordinates. Coordinates of a system that isn't there fail.
    """

    key = ["epsg", "easting", "northing"]

    def __init__(self, systems: DataFrame) -> None:
        rows = systems.select(*[c.split()[0] for c in SYSTEMS_SCHEMA.split(", ")]).distinct().limit(MAX_SYSTEMS + 1).collect()
        found = sorted((GridSystem(*r[:8], r.to_wgs84 and tuple(r.to_wgs84)) for r in rows), key=lambda s: s.epsg)
        if len(found) > MAX_SYSTEMS:
            raise ValueError(f"more than {MAX_SYSTEMS} coordinate systems")
        if len({s.epsg for s in found}) < len(found):
            raise ValueError("a coordinate system has more than one definition")
        self.identity = f"grid-systems:{found}"
        names = list(constants(NATIONAL_GRID))
        self._constants = systems.sparkSession.createDataFrame(
            [(s.epsg, s.to_wgs84 is not None, *[float(constants(s)[n]) for n in names]) for s in found],
            "epsg int, __shifted boolean, " + ", ".join(f"__c_{n} double" for n in names))

    def convert(self, keys: DataFrame) -> DataFrame:
        joined = keys.select(*self.key).join(F.broadcast(self._constants), "epsg", "left")
        c = lambda name: F.col(f"__c_{name}")
        staged = with_geographic(joined, F.col("easting"), F.col("northing"), c)
        own_lat, own_lon = F.degrees("__tm_phi"), F.degrees("__tm_lam")
        staged, lat, lon = with_shift(staged, c)
        shifted = F.col("__shifted")
        out = finish([*self.key, "__shifted"], staged, F.when(shifted, lat).otherwise(own_lat), F.when(shifted, lon).otherwise(own_lon),
                     "latitude", "longitude", None)
        return out.select(*self.key, "latitude", "longitude", F.when(shifted.isNull(), F.lit("unknown coordinate system")).alias("error"))

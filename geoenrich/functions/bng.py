"""British National Grid (EPSG:27700) to WGS84 (EPSG:4326), as built-in Spark expressions.

The steps are those of :mod:`.transverse_mercator`, with the grid's constants as literals. The result
ends in a generator (``inline`` of a one-element array) that the optimizer cannot push filters
through: without it a filter on the output gets the whole expression tree substituted into it once
per use, which grows exponentially with the number of stages.

A Helmert shift is good to a few metres; grid-based shifts are finer (see ``operators.datum_grid``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .transverse_mercator import GridSystem, literal_constants, with_geographic, with_shift

#: The National Grid on the Airy 1830 ellipsoid, with the published shift from OSGB36 to WGS84.
NATIONAL_GRID = GridSystem(
    epsg=27700, semi_major=6377563.396, semi_minor=6356256.909, scale=0.9996012717,
    origin_latitude=49.0, origin_longitude=-2.0, false_easting=400000.0, false_northing=-100000.0,
    to_wgs84=(446.448, -125.157, 542.060, 0.150, 0.247, 0.842, -20.489))


def reproject(df: DataFrame, easting: str = "easting", northing: str = "northing",
              latitude: str = "latitude", longitude: str = "longitude",
              finite: str | None = None, datum: str = "WGS84", system: GridSystem = NATIONAL_GRID) -> DataFrame:
    """Add WGS84 ``latitude``/``longitude`` columns converted from grid ``easting``/``northing``.

    Null coordinates give null positions; absurd ones give NaN (there is no range check). With
    ``finite`` set, also add a boolean that is true when both results are finite numbers, and
    null the positions that are not. Existing ``latitude``/``longitude`` columns are replaced.
    ``datum="OSGB36"`` stops before the datum shift and returns OSGB36 latitude and longitude.
    Another transverse Mercator ``system`` may take the National Grid's place.
    """
    if datum not in ("WGS84", "OSGB36"):
        raise ValueError(f"datum must be WGS84 or OSGB36, not {datum!r}")
    c = literal_constants(system)
    staged = with_geographic(df, F.col(easting), F.col(northing), c)
    lat, lon = F.degrees(F.col("__tm_phi")), F.degrees(F.col("__tm_lam"))
    if datum == "WGS84" and system.to_wgs84:
        staged, lat, lon = with_shift(staged, c)
    return finish(df.columns, staged, lat, lon, latitude, longitude, finite)


def finish(columns: list[str], staged: DataFrame, lat: Column, lon: Column, latitude: str, longitude: str,
           finite: str | None) -> DataFrame:
    """Project the results through the generator barrier and drop the working columns."""
    keep = [F.col(f"`{name}`") for name in columns if name not in (latitude, longitude)]
    fields = [lat.alias(latitude), lon.alias(longitude)]
    out = staged.select(*keep, F.inline(F.array(F.struct(*fields))))
    if finite is None:
        return out
    ok = is_finite(F.col(latitude)) & is_finite(F.col(longitude))
    return out.withColumns({
        finite: F.coalesce(ok, F.lit(False)),
        latitude: F.when(ok, F.col(latitude)),
        longitude: F.when(ok, F.col(longitude)),
    })


def is_finite(c: Column) -> Column:
    """True for a finite number, false for NaN or an infinity, null for null."""
    return ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))

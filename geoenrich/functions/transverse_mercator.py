"""Inverse transverse Mercator and datum shift as built-in Spark expressions, for any such grid.

A grid is defined by a :class:`GridSystem`. Its constants enter the expressions as columns: literals
for a single grid, or columns joined from a table when rows lie in different grids. Everything runs
inside the JVM (whole-stage code generation, no Python worker):

1. inverse transverse Mercator by the Krueger series to third order in n (Karney 2011), giving
   latitude and longitude on the grid's own ellipsoid;
2. where the grid's datum needs it, geodetic to Cartesian at height 0, a position-vector Helmert
   shift, and Cartesian to geodetic on the WGS84 ellipsoid by Bowring's closed form.

Each step is one ``withColumns`` stage so no sub-expression is repeated.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# WGS84 ellipsoid: semi-major axis (m) and inverse flattening.
WGS84_A = 6378137.0
WGS84_INV_F = 298.257223563

#: Prefix of the working columns.
PREFIX = "__tm_"


@dataclass(frozen=True)
class GridSystem:
    """A transverse Mercator grid: ellipsoid axes and false origin in metres, true origin in degrees.

    ``to_wgs84`` holds a position-vector shift: translations (m), rotations (arc-seconds), scale
    change (parts per million). Without it the grid's latitudes and longitudes are taken as WGS84.
    """

    epsg: int
    semi_major: float
    semi_minor: float
    scale: float
    origin_latitude: float
    origin_longitude: float
    false_easting: float
    false_northing: float
    to_wgs84: tuple[float, float, float, float, float, float, float] | None = None


def constants(s: GridSystem) -> dict[str, float]:
    """What the expressions need of a grid, by name."""
    a, b = s.semi_major, s.semi_minor
    n = (a - b) / (a + b)
    n2, n3, n4 = n * n, n ** 3, n ** 4
    phi0 = math.radians(s.origin_latitude)
    mu0 = (phi0 - (1.5 * n - 9.0 * n3 / 16.0) * math.sin(2 * phi0)
           + (15.0 * n2 / 16.0) * math.sin(4 * phi0)
           - (35.0 * n3 / 48.0) * math.sin(6 * phi0))
    tx, ty, tz, rx, ry, rz, ppm = s.to_wgs84 or (0.0,) * 7
    arcsec = math.pi / (180.0 * 3600.0)
    return {
        "fe": s.false_easting, "fn": s.false_northing,
        "k0A": s.scale * a / (1.0 + n) * (1.0 + n2 / 4.0 + n4 / 64.0), "mu0": mu0, "lam0": math.radians(s.origin_longitude),
        "b1": n / 2.0 - 2.0 * n2 / 3.0 + 37.0 * n3 / 96.0,
        "b2": n2 / 48.0 + n3 / 15.0,
        "b3": 17.0 * n3 / 480.0,
        "d1": 2.0 * n - 2.0 * n2 / 3.0 - 2.0 * n3,
        "d2": 7.0 * n2 / 3.0 - 8.0 * n3 / 5.0,
        "d3": 56.0 * n3 / 15.0,
        "a": a, "e2": 1.0 - (b * b) / (a * a),
        "tx": tx, "ty": ty, "tz": tz, "rx": rx * arcsec, "ry": ry * arcsec, "rz": rz * arcsec, "m": 1.0 + ppm * 1e-6,
    }


def literal_constants(s: GridSystem) -> Callable[[str], Column]:
    """The constants of one grid, as literals."""
    values = constants(s)
    return lambda name: F.lit(float(values[name]))


def _col(name: str) -> Column:
    return F.col(PREFIX + name)


def with_geographic(df: DataFrame, easting: Column, northing: Column, c: Callable[[str], Column]) -> DataFrame:
    """Adds ``__tm_phi`` and ``__tm_lam``: latitude and longitude in radians on the grid's ellipsoid."""
    staged = df.withColumns({
        PREFIX + "xi": (northing.cast("double") - c("fn")) / c("k0A") + c("mu0"),
        PREFIX + "eta": (easting.cast("double") - c("fe")) / c("k0A"),
    })
    xi, eta = _col("xi"), _col("eta")
    staged = staged.withColumns({
        PREFIX + "xi1": xi
        - c("b1") * F.sin(2 * xi) * F.cosh(2 * eta)
        - c("b2") * F.sin(4 * xi) * F.cosh(4 * eta)
        - c("b3") * F.sin(6 * xi) * F.cosh(6 * eta),
        PREFIX + "eta1": eta
        - c("b1") * F.cos(2 * xi) * F.sinh(2 * eta)
        - c("b2") * F.cos(4 * xi) * F.sinh(4 * eta)
        - c("b3") * F.cos(6 * xi) * F.sinh(6 * eta),
    })
    xi1, eta1 = _col("xi1"), _col("eta1")
    staged = staged.withColumns({
        PREFIX + "chi": F.asin(F.sin(xi1) / F.cosh(eta1)),
        PREFIX + "lam": c("lam0") + F.atan2(F.sinh(eta1), F.cos(xi1)),
    })
    chi = _col("chi")
    return staged.withColumn(
        PREFIX + "phi", chi + c("d1") * F.sin(2 * chi) + c("d2") * F.sin(4 * chi) + c("d3") * F.sin(6 * chi))


def with_shift(staged: DataFrame, c: Callable[[str], Column]) -> tuple[DataFrame, Column, Column]:
    """Shifts the result of :func:`with_geographic` to WGS84; returns its latitude and longitude in degrees."""
    phi, lam = _col("phi"), _col("lam")
    staged = staged.withColumn(PREFIX + "nu", c("a") / F.sqrt(1 - c("e2") * F.pow(F.sin(phi), 2)))
    nu = _col("nu")
    staged = staged.withColumns({
        PREFIX + "x": nu * F.cos(phi) * F.cos(lam),
        PREFIX + "y": nu * F.cos(phi) * F.sin(lam),
        PREFIX + "z": nu * (1 - c("e2")) * F.sin(phi),
    })
    x, y, z = _col("x"), _col("y"), _col("z")
    # Spark's column names ignore case, so the shifted ones need names of their own.
    staged = staged.withColumns({
        PREFIX + "x84": c("tx") + c("m") * (x - c("rz") * y + c("ry") * z),
        PREFIX + "y84": c("ty") + c("m") * (c("rz") * x + y - c("rx") * z),
        PREFIX + "z84": c("tz") + c("m") * (z - c("ry") * x + c("rx") * y),
    })
    x, y, z = _col("x84"), _col("y84"), _col("z84")
    f = 1.0 / WGS84_INV_F
    a, b, e2 = WGS84_A, WGS84_A * (1.0 - f), f * (2.0 - f)
    staged = staged.withColumn(PREFIX + "p", F.sqrt(x * x + y * y))
    p = _col("p")
    staged = staged.withColumn(PREFIX + "th", F.atan2(z * F.lit(a), p * F.lit(b)))
    th = _col("th")
    latitude = F.degrees(F.atan2(z + F.lit(e2 / (1.0 - e2) * b) * F.pow(F.sin(th), 3), p - F.lit(e2 * a) * F.pow(F.cos(th), 3)))
    return staged, latitude, F.degrees(F.atan2(y, x))

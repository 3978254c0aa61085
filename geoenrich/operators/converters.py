"""Converters: turn distinct grid coordinates into WGS84 positions.

A converter is a ``DataFrame -> DataFrame`` step. It receives distinct, non-null
``(easting bigint, northing bigint)`` keys and returns exactly one row per key with
``latitude double, longitude double, error string`` added: a null ``error`` means success.
Enrichment rejects any success whose values are null, NaN or infinite, so converters need not
check that themselves.

* :class:`GridConverter` is the default; it runs in the JVM (see ``functions.bng``).
* :class:`PythonConverter` plugs in any per-coordinate Python object, such as a projection
  library with grid-based datum shifts. It is built once per task, never per row, and each
  coordinate's failure is caught and recorded so one bad key never stops the run.
* :class:`ArithmeticConverter` is a deterministic stand-in (``easting / 1e6``,
  ``northing / 1e6``) that fails on chosen keys, for testing the update and failure rules.

A converter that looks coordinates up in a table may have ``narrowed(part)``: the same converter with only
the table's rows for which the condition holds. Enrichment calls it for each batch of coordinates.
A converter whose coordinates have further parts names them in ``key`` (see ``grid_systems``).
Every converter has an ``identity`` string; enrichment checkpoints record it so progress made
with one converter is never reused with another.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from typing import Any, Protocol

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.bng import reproject

CONVERTED_SCHEMA = "easting bigint, northing bigint, latitude double, longitude double, error string"


#: The columns that make a coordinate, unless a converter names others.
COORDINATE_KEY = ["easting", "northing"]


class Converter(Protocol):
    identity: str

    def convert(self, keys: DataFrame) -> DataFrame:
        ...


class GridConverter:
    """British National Grid to WGS84 with built-in Spark expressions (Helmert datum shift)."""

    identity = "bng-helmert-v1"

    def convert(self, keys: DataFrame) -> DataFrame:
        return self.convert_rows(keys.select("easting", "northing"))

    def convert_rows(self, rows: DataFrame) -> DataFrame:
        """As :meth:`convert`, keeping the rows' other columns, so that none has to be joined again."""
        return reproject(rows, finite="__finite").select(
            *rows.columns, "latitude", "longitude",
            F.when(~F.col("__finite"), F.lit("not finite")).alias("error"),
        )


class PointConverter(Protocol):
    def convert(self, easting: int, northing: int) -> tuple[float, float]:
        ...


class PythonConverter:
    """Adapt a per-coordinate Python converter to a distributed converter.

    ``factory`` builds the Python object; it is pickled to the executors and called once per
    task. The object's ``convert(easting, northing)`` returns ``(latitude, longitude)`` or
    raises; a raise is recorded as that key's error. ``repartition`` sets how many tasks share
    the keys, which bounds the concurrency against a rate-limited backend.
    """

    def __init__(self, factory: Callable[[], PointConverter], identity: str,
                 repartition: int | None = None) -> None:
        self.factory = factory
        self.identity = identity
        self.repartition = repartition

    def convert(self, keys: DataFrame) -> DataFrame:
        factory = self.factory

        def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            converter = factory()
            for pdf in batches:
                lats, lons, errors = [], [], []
                for e, n in zip(pdf["easting"].tolist(), pdf["northing"].tolist()):
                    try:
                        lat, lon = converter.convert(int(e), int(n))
                        lats.append(float(lat))
                        lons.append(float(lon))
                        errors.append(None)
                    except Exception as exc:  # every failure is isolated to its key
                        lats.append(None)
                        lons.append(None)
                        errors.append(f"{type(exc).__name__}: {exc}")
                yield pd.DataFrame({
                    "easting": pdf["easting"].astype("int64"),
                    "northing": pdf["northing"].astype("int64"),
                    "latitude": pd.Series(lats, dtype="float64"),
                    "longitude": pd.Series(lons, dtype="float64"),
                    "error": pd.Series(errors, dtype="object"),
                })

        src = keys.select("easting", "northing")
        if self.repartition:
            src = src.repartition(self.repartition)
        return src.mapInPandas(run, CONVERTED_SCHEMA)


class ArithmeticPoint:
    """``latitude = easting / 1e6``, ``longitude = northing / 1e6``; fails where
    ``(easting + northing)`` is divisible by ``modulus`` (negative sums included)."""

    def __init__(self, modulus: int = 11) -> None:
        self.modulus = modulus

    def convert(self, easting: int, northing: int) -> tuple[float, float]:
        if (easting + northing) % self.modulus == 0:
            raise ValueError(f"refusing ({easting}, {northing})")
        return easting / 1e6, northing / 1e6


class ArithmeticConverter(PythonConverter):
    """The arithmetic stand-in converter, run through the plug-in path."""

    def __init__(self, modulus: int = 11) -> None:
        super().__init__(lambda: ArithmeticPoint(modulus), identity=f"arithmetic-mod{modulus}")


def _http(**options: Any) -> Converter:
    from .remote_lookup import HttpLookupConverter  # which builds on this module

    return HttpLookupConverter(**options)


def _datum_grid(**options: Any) -> Converter:
    from .datum_grid import DatumGridConverter

    return DatumGridConverter(**options)


def _grid_systems(**options: Any) -> Converter:
    from .grid_systems import GridSystemsConverter

    return GridSystemsConverter(**options)


_REGISTRY: dict[str, Callable[..., Any]] = {
    "bng": GridConverter,
    "arithmetic": ArithmeticConverter,
    "http": _http,
    "datum-grid": _datum_grid,
    "grid-systems": _grid_systems,
}


def register_converter(name: str, builder: Callable[..., Any]) -> None:
    """Make a converter available to :func:`build_converter` under ``name``."""
    _REGISTRY[name] = builder


def build_converter(name: str, **kwargs: Any):
    """Build a named converter once. An unknown name is an error, raised before any data is read."""
    try:
        builder = _REGISTRY[name]
    except KeyError:
        raise ValueError(f"unknown converter {name!r}; known: {', '.join(sorted(_REGISTRY))}") from None
    return builder(**kwargs)


def finite_or_error(converted: DataFrame) -> DataFrame:
    """Turn null, NaN or infinite results of a 'successful' conversion into failures."""
    lat, lon = F.col("latitude"), F.col("longitude")
    bad = (lat.isNull() | lon.isNull() | F.isnan(lat) | F.isnan(lon)
           | (F.abs(lat) == F.lit(math.inf)) | (F.abs(lon) == F.lit(math.inf)))
    error = F.when(F.col("error").isNotNull(), F.col("error")).when(bad, F.lit("not finite"))
    return converted.select(
        *[c for c in converted.columns if c not in ("latitude", "longitude", "error")],
        F.when(error.isNull(), lat).alias("latitude"),
        F.when(error.isNull(), lon).alias("longitude"),
        error.alias("error"),
    )


class FunctionConverter:
    """A converter from any user function over key DataFrames (``DataFrame -> DataFrame``)."""

    def __init__(self, fn: Callable[[DataFrame], DataFrame], identity: str) -> None:
        self.fn = fn
        self.identity = identity

    def convert(self, keys: DataFrame) -> DataFrame:
        return self.fn(keys)

"""Captures stored in the order of their positions, so that a box is read from few files.

Rows follow a space-filling curve (Z-order) through latitude and longitude: captures that lie close
together are mostly stored together, and each Parquet file spans a small area. Its statistics then tell
Spark to skip it when a box lies elsewhere.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.bng import is_finite

#: Rows of one file, about 100 MB of captures.
FILE_ROWS = 4_000_000
#: Steps into which the curve cuts each axis: a few centimetres.
CELLS = 1 << 30
# Each step moves the upper half of every group of bits away from the lower half, until one free bit
# follows every bit.
SPREAD = [(16, 0x0000FFFF0000FFFF), (8, 0x00FF00FF00FF00FF), (4, 0x0F0F0F0F0F0F0F0F), (2, 0x3333333333333333), (1, 0x5555555555555555)]


def _spread(degrees: str, low: float, high: float) -> Column:
    share = F.greatest(F.lit(0.0), F.least(F.lit(1.0), (F.col(degrees) - low) / (high - low)))
    cell = F.when(is_finite(F.col(degrees)), F.floor(share * (CELLS - 1)).cast("bigint"))
    return reduce(lambda x, step: x.bitwiseOR(F.shiftleft(x, step[0])).bitwiseAND(F.lit(step[1])), SPREAD, cell)


def curve_place(latitude: str = "latitude", longitude: str = "longitude") -> Column:
    """Where a position lies on the curve; null without a whole, finite position."""
    return F.shiftleft(_spread(latitude, -90.0, 90.0), 1).bitwiseOR(_spread(longitude, -180.0, 180.0))


def write_by_position(captures: DataFrame, path: str, file_rows: int = FILE_ROWS) -> None:
    """Writes captures to a new folder in the order of the curve, about ``file_rows`` to a file.

    Captures at one place are split by id, so a position read over and over can fill several files.
    Those without a position come first.
    """
    if file_rows < 1:
        raise ValueError("file_rows must be at least 1")
    files = max(1, -(-captures.count() // file_rows))
    (captures.withColumn("__place", curve_place()).repartitionByRange(files, "__place", "id")
     .sortWithinPartitions("__place", "id").drop("__place").write.parquet(path))

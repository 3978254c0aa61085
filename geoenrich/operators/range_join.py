"""Points-in-boxes join without comparing every point with every box.

Both sides are mapped onto grids of squares, each grid four times as coarse as the one before. A
box is laid on the finest grid whose squares are at least as wide as the box, where it touches a
few squares however large it is. A point falls in one square of each grid that a box uses. The
equi-join on grid and square then meets only nearby pairs, and the exact edge-inclusive test runs
on those. Square numbers come from one monotonic function of the clamped coordinate, so a point
inside a box always lands in one of the box's squares.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.bbox import inside_box_columns
from .joins import join_checked


def _cell(c: Column, lo: float, hi: float, size: Column) -> Column:
    clamped = F.greatest(F.least(c, F.lit(hi) + size), F.lit(lo) - size)
    return F.floor(clamped / size).cast("bigint")


def points_in_boxes(points: DataFrame, boxes: DataFrame, *, latitude: str = "latitude",
                    longitude: str = "longitude", north: str = "north", south: str = "south",
                    west: str = "west", east: str = "east", cell: float = 0.1) -> DataFrame:
    """Every (point row, box row) pair with the point inside the box, edges inclusive.

    ``cell`` is the width in degrees of the finest grid's squares. The boxes' squares are stored and
    counted, and only then broadcast. ``boxes`` must be valid (finite bounds, north > south, east > west). Column names of the
    two sides must not clash apart from the bound and position names given.
    """
    size = F.lit(float(cell)) * F.pow(F.lit(4.0), F.col("__grid"))
    coarsest = 0
    while cell * 4 ** coarsest < 360:
        coarsest += 1
    width = F.greatest(F.col(north) - F.col(south), F.col(east) - F.col(west))
    grid = F.ceil(F.log(4.0, width / F.lit(float(cell))))
    squares = (boxes
               .withColumn("__grid", F.greatest(F.lit(0), F.least(F.lit(coarsest), grid)).cast("int"))
               .withColumn("__cy", F.explode(F.sequence(_cell(F.col(south), -90.0, 90.0, size),
                                                        _cell(F.col(north), -90.0, 90.0, size))))
               .withColumn("__cx", F.explode(F.sequence(_cell(F.col(west), -180.0, 180.0, size),
                                                        _cell(F.col(east), -180.0, 180.0, size))))
               .checkpoint(eager=True))
    grids = [r[0] for r in squares.select("__grid").distinct().collect()]  # a handful: each is four times as coarse
    pts = (points.where(F.col(latitude).isNotNull() & F.col(longitude).isNotNull())
           .withColumn("__grid", F.explode(F.array(*[F.lit(g) for g in grids]).cast("array<int>")))
           .withColumns({"__cy": _cell(F.col(latitude), -90.0, 90.0, size),
                         "__cx": _cell(F.col(longitude), -180.0, 180.0, size)}))
    joined = join_checked(pts, squares, ["__grid", "__cy", "__cx"])
    inside = inside_box_columns(F.col(latitude), F.col(longitude), F.col(north), F.col(south),
                                F.col(west), F.col(east))
    return joined.where(inside).drop("__grid", "__cy", "__cx")

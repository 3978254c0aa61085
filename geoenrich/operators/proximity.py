"""Chains of points: places linked by steps of at most a given length.

Points are put into square cells whose diagonal is the longest step, so all points of a cell belong
together however many there are. Only neighbouring cells must be compared, and of each cell only the
outermost points of every row or column can decide: a cell of the longest step's size has a bounded
number of these. Links between cells then join up through connected components.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .components import connected_components

#: Steps from a cell to those around it that may hold points within reach, one of each opposite pair.
AHEAD = [(0, 1), (0, 2), *[(i, j) for i in (1, 2) for j in range(-2, 3)]]


def cell_side(reach: float) -> float:
    """The side of a cell whose points are all within ``reach`` of each other, for whole-metre points."""
    if not (reach >= 0 and math.isfinite(reach)):
        raise ValueError(f"reach must be a finite number of metres, not {reach!r}")
    return max(reach / math.sqrt(2) * (1 - 1e-9), 0.5)


def with_cell(points: DataFrame, side: float) -> DataFrame:
    """Adds the ``column`` and ``row`` of the cell that holds each point."""
    return points.withColumns({"column": F.floor(F.col("easting") / side), "row": F.floor(F.col("northing") / side)})


def _edge(points: DataFrame, cell: list[str], along: str, across: str) -> DataFrame:
    """Per cell, its outermost points in every line of equal ``along``."""
    lines = points.groupBy(*cell, along).agg(F.min(across).alias("low"), F.max(across).alias("high"))
    return lines.groupBy(*cell).agg(F.collect_list(F.struct(F.col(along).alias("at"), "low", "high")).alias(f"by_{along}"))


def _within(first: str, second: str, reach: float) -> Column:
    """Whether two cells' edges, the first one's cell being left of or below the other, hold points within ``reach``."""
    def near(a: Column, b: Column) -> Column:
        across, along = (b["low"] - a["high"]).cast("double"), (b["at"] - a["at"]).cast("double")
        return across * across + along * along <= float(reach) ** 2
    return F.exists(first, lambda a: F.exists(second, lambda b: near(a, b)))


def chained(points: DataFrame, within: list[str], reach: float) -> DataFrame:
    """Adds ``chain`` to ``points``: the smallest ``first_id`` that steps of at most ``reach`` metres lead to.

    ``points`` has one row per place: the columns ``within``, whose values are never mixed, whole-metre
    ``easting`` and ``northing``, and ``first_id``, a number of its own. None of them is null.
    """
    cell = [*within, "column", "row"]
    placed = with_cell(points, cell_side(reach)).repartition(*cell).checkpoint(eager=True)
    cells = placed.groupBy(*cell).agg(F.min("first_id").alias("cell")).checkpoint(eager=True)
    steps = F.explode(F.array(*[F.struct(F.lit(i).alias("right"), F.lit(j).alias("up")) for i, j in AHEAD]))
    ahead = cells.select(*within, F.col("cell").alias("a"), "column", "row", steps.alias("s")).select(
        *within, "a", (F.col("column") + F.col("s.right")).alias("column"), (F.col("row") + F.col("s.up")).alias("row"), "s.right")
    pairs = ahead.join(cells.withColumnRenamed("cell", "b"), cell).select("a", "b", "right").checkpoint(eager=True)
    edges = _edge(placed, cell, "northing", "easting").join(_edge(placed, cell, "easting", "northing"), cell).join(cells, cell)
    beside = F.when(F.col("right") == 0, F.col("by_easting")).otherwise(F.col("by_northing"))
    links = (pairs.join(edges.withColumnRenamed("cell", "a"), "a").select("a", "b", "right", beside.alias("edge_a"))
             .join(edges.withColumnRenamed("cell", "b"), "b").select("a", "b", "edge_a", beside.alias("edge_b"))
             .where(_within("edge_a", "edge_b", reach)).select("a", "b"))
    joined = cells.join(connected_components(links).withColumnRenamed("node", "cell"), "cell", "left")
    return placed.join(joined.select(*cell, F.coalesce("component", "cell").alias("chain")), cell).drop("column", "row")

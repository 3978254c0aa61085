"""Outlines of point sets: convex hulls, computed per group of rows.

Only the two outermost points of every row of equal northing can be corners, so each group is first
reduced to these. What is left grows with a group's height in metres, not with its points.
"""

from __future__ import annotations

from itertools import groupby

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def hull(points: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The corners of the points' convex hull, counterclockwise from the smallest one; whole numbers stay exact."""
    def half(ordered: list[tuple[int, int]]) -> list[tuple[int, int]]:
        kept: list[tuple[int, int]] = []
        for x, y in ordered:
            while len(kept) > 1:
                (ax, ay), (bx, by) = kept[-2:]
                if (bx - ax) * (y - ay) - (by - ay) * (x - ax) > 0:
                    break
                kept.pop()
            kept.append((x, y))
        return kept[:-1]

    ordered = [p for p, _ in groupby(sorted(points))]
    return ordered if len(ordered) < 2 else half(ordered) + half(ordered[::-1])


def described(corners: list[tuple[int, int]]) -> tuple[str, float]:
    """Corners as well-known text, and the area inside them."""
    text = [f"{x} {y}" for x, y in corners]
    if len(corners) < 3:
        return f"{'POINT' if len(corners) == 1 else 'LINESTRING'}({','.join(text)})", 0.0
    twice = sum(ax * by - bx * ay for (ax, ay), (bx, by) in zip(corners, corners[1:] + corners[:1]))
    return f"POLYGON(({','.join(text + text[:1])}))", twice / 2


def outlines(points: DataFrame, key: str) -> DataFrame:
    """``(key, outline, area_m2)`` of the points (whole-metre ``easting, northing``) of every value of ``key``."""
    rows = points.groupBy(key, "northing").agg(F.min("easting").alias("low"), F.max("easting").alias("high"))

    def of_group(ends: pd.DataFrame) -> pd.DataFrame:
        at = ends["northing"].tolist()
        outline, area = described(hull([*zip(ends["low"].tolist(), at), *zip(ends["high"].tolist(), at)]))
        return pd.DataFrame({key: [ends[key].iloc[0]], "outline": [outline], "area_m2": [area]})

    return rows.groupBy(key).applyInPandas(of_group, f"{key} {points.schema[key].dataType.simpleString()}, outline string, area_m2 double")

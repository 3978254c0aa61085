"""Captures stored by position. All captures are made up for the tests."""

from __future__ import annotations

import os
import random

import pytest

from geoenrich.functions.bbox import LONDON
from geoenrich.plans.position_layout import curve_place, write_by_position

CAPTURES = "id bigint, device_id bigint, easting bigint, northing bigint, latitude double, longitude double"


def rows_scanned(df):
    """Runs a query without shuffles; how many rows its scan handed on."""
    df.collect()
    return df._jdf.queryExecution().executedPlan().collectLeaves().head().metrics().apply("numOutputRows").value()


def test_a_box_is_read_from_few_files_and_no_capture_is_lost(spark, scratch):
    rng = random.Random(4)
    rows = [(i, i % 7, 1, 1, rng.uniform(50, 58), rng.uniform(-6, 1.7)) for i in range(20_000)]
    rows += [(20_000 + i, 1, 1, 1, 51.5, -0.1) for i in range(900)]  # one place, read over and over
    rows += [(30_000, 1, 1, 1, None, None), (30_001, 1, 1, 1, 51.5, None), (30_002, 1, 1, 1, float("nan"), 0.0), (30_003, 1, 1, 1, 1e300, float("-inf")),
             (30_004, 1, 1, 1, 51.6919, 0.334), (30_005, 1, 1, 1, -91.0, 200.0)]
    rng.shuffle(rows)
    captures = spark.createDataFrame(rows, CAPTURES)
    path = os.path.join(scratch, "by-position")
    write_by_position(captures, path, file_rows=300)
    stored = spark.read.schema(CAPTURES).parquet(path)
    assert sorted(map(str, stored.collect())) == sorted(map(str, captures.collect()))
    inside = stored.where(LONDON.contains())
    assert sorted(inside.collect()) == sorted(captures.where(LONDON.contains()).collect())
    assert inside.count() <= rows_scanned(inside) < len(rows) / 5


def test_the_curve_interleaves_the_bits_of_both_axes(spark):
    rng = random.Random(5)
    points = [(rng.uniform(-90, 90), rng.uniform(-180, 180)) for _ in range(50)] + [(90.0, 180.0), (-90.0, -180.0)]
    for r in spark.createDataFrame(points, "latitude double, longitude double").withColumn("place", curve_place()).collect():
        y, x = int((r.latitude + 90) / 180 * (2 ** 30 - 1)), int((r.longitude + 180) / 360 * (2 ** 30 - 1))
        assert r.place == sum((y >> b & 1) << 2 * b + 1 | (x >> b & 1) << 2 * b for b in range(30))


def test_files_hold_at_least_one_row(spark, scratch):
    with pytest.raises(ValueError):
        write_by_position(spark.createDataFrame([], CAPTURES), os.path.join(scratch, "none"), file_rows=0)

"""Stays of devices, against a walk over each device's readings. All readings are made up for the tests."""

from __future__ import annotations

import itertools
import random
from datetime import datetime, timedelta

import pytest

from geoenrich.functions.bng import reproject
from geoenrich.plans.timeline import control_point_timeline

FEED = "capture_id bigint, device_id bigint, easting bigint, northing bigint, captured_at timestamp, received_at timestamp"
START = datetime(2025, 3, 1, 22)


def walked(rows, reach):
    """[(device, stay, first time, last time, readings, mean easting, mean northing)], reading by reading."""
    first = {}
    for row in sorted(rows, key=lambda r: r[5]):
        first.setdefault(row[0], row)
    usable = [r for r in first.values() if None not in r[1:4] and r[2:4] != (0, 0)]
    out = []
    for device, readings in itertools.groupby(sorted(usable, key=lambda r: (r[1], r[4], r[0])), key=lambda r: r[1]):
        stays, before = [], None
        for r in readings:
            if before is None or (r[2] - before[2]) ** 2 + (r[3] - before[3]) ** 2 > reach ** 2:
                stays.append([])
            stays[-1].append(r)
            before = r
        out += [(device, i, s[0][4], s[-1][4], len(s), sum(r[2] for r in s) / len(s), sum(r[3] for r in s) / len(s))
                for i, s in enumerate(stays, 1)]
    return out


@pytest.mark.parametrize("reach", [0, 10])
def test_stays_equal_a_walk_over_the_readings(spark, reach):
    rng = random.Random(reach)
    rows, number = [], itertools.count(1)
    for device in (1, 2, 3, 4):
        at, e, n = START, 530_000, 180_000
        for _ in range(150):
            # Steps of hours cross midnight, some with the device in place, some after days of silence.
            at += timedelta(hours=rng.choice([0, 1, 5, 70]))
            if rng.random() < 0.3:
                e, n = e + rng.choice([6, -6, 500]), n + rng.choice([8, -8, 0])
            rows.append((next(number), device, e, n, at, at + timedelta(minutes=rng.randrange(5000))))
    rows += [(5, 1, 1, 1, START, START + timedelta(days=900)), rows[8], (9001, None, 5, 5, START, START), (9002, 2, None, 5, START, START),
             (9003, 2, 0, 0, START, START), (9004, 7, 0, 5, START, START)]
    rng.shuffle(rows)
    devices = spark.createDataFrame([(1, 11), (2, None), (3, 11), (8, 11)], "id bigint, group_id bigint")
    found = control_point_timeline(spark.createDataFrame(rows, FEED), devices, reach)
    got = found.collect()
    assert sorted((r.device_id, r.stay, r.started_at, r.ended_at, r.captures, r.easting, r.northing) for r in got) == walked(rows, reach)
    assert {(r.device_id, r.group_id) for r in got} == {(1, 11), (2, None), (3, 11), (4, None), (7, None)}
    afresh = reproject(found.select("easting", "northing")).collect()
    assert {(r.latitude, r.longitude) for r in got} == {(r.latitude, r.longitude) for r in afresh}


def test_an_empty_feed_has_no_stays_and_a_reach_must_be_a_length(spark):
    feed, devices = spark.createDataFrame([], FEED), spark.createDataFrame([], "id bigint, group_id bigint")
    assert control_point_timeline(feed, devices).isEmpty()
    for reach in (-1, float("nan"), float("inf")):
        with pytest.raises(ValueError):
            control_point_timeline(feed, devices, reach)

"""Places made of nearby captures, against brute force over every pair. All rows are made up for the tests."""

from __future__ import annotations

import collections
import math
import os
import random

import pytest

from geoenrich import jobs
from geoenrich.operators import outline, proximity
from geoenrich.sources.tables import TableSet


def chains(points, reach):
    """{number: smallest number that steps of at most `reach` lead to} of (key, x, y, number) rows, pair by pair."""
    group = {p[3]: p[3] for p in points}
    by_key = collections.defaultdict(list)
    for p in points:
        by_key[p[0]].append(p)
    for near in by_key.values():
        for at, a in enumerate(near):
            for b in near[:at]:
                if math.hypot(a[1] - b[1], a[2] - b[2]) <= reach and group[a[3]] != group[b[3]]:
                    low, high = sorted((group[a[3]], group[b[3]]))
                    for p in near:
                        group[p[3]] = low if group[p[3]] == high else group[p[3]]
    return group


@pytest.mark.parametrize("reach", [0, 1, 2.5, 10, 60])
def test_chains_equal_brute_force(spark, reach):
    rng = random.Random(reach)
    places = {(k, rng.randrange(-40, 130), rng.randrange(-40, 130)) for k in (1, 2) for _ in range(260)}
    places |= {(3, 7 * k, 24 * k) for k in range(40)} | {(4, 10 * k, 0) for k in range(50)} | {(5, 3_000_000_000, 5), (5, -9, 5)}
    points = [(*p, 7 * i + 3) for i, p in enumerate(sorted(places, key=lambda p: rng.random()))]
    found = proximity.chained(spark.createDataFrame(points, "key bigint, easting bigint, northing bigint, first_id bigint"), ["key"], reach)
    assert {r.first_id: r.chain for r in found.collect()} == chains(points, reach)


def test_a_reach_must_be_a_length():
    for reach in (-1, math.nan, math.inf):
        with pytest.raises(ValueError):
            proximity.cell_side(reach)


def control_points(captures, groups_of, reach):
    """{first capture: (device, group, captures, mean easting, mean northing, scatter)}"""
    usable = [(c.device_id, c.easting, c.northing, c.id) for c in captures if None not in (c.device_id, c.easting, c.northing)]
    places = collections.defaultdict(list)
    chain = chains(usable, reach)
    for p in usable:
        places[chain[p[3]]].append(p)
    out = {}
    for first, ps in places.items():
        e, n = (math.fsum(p[k] for p in ps) / len(ps) for k in (1, 2))
        out[first] = (ps[0][0], groups_of.get(ps[0][0]), len(ps), e, n, math.sqrt(math.fsum((p[1] - e) ** 2 + (p[2] - n) ** 2 for p in ps) / len(ps)))
    return out


@pytest.mark.parametrize("points, expected", [
    ([(5, 5)], ("POINT(5 5)", 0)),
    ([(5, 5), (0, 0), (2, 2), (0, 0)], ("LINESTRING(0 0,5 5)", 0)),
    ([(0, 5), (0, 0), (0, 2)], ("LINESTRING(0 0,0 5)", 0)),
    ([(0, 0), (5, 5), (5, 0), (3, 1), (2, 2), (4, 0)], ("POLYGON((0 0,5 0,5 5,0 0))", 12.5)),
    ([(0, 4), (0, 0), (4, 4), (4, 0), (0, 2), (2, 4)], ("POLYGON((0 0,4 0,4 4,0 4,0 0))", 16)),
])
def test_outlines(points, expected):
    assert outline.described(outline.hull(points)) == expected


def test_survey_sites_equal_brute_force(spark, data_root):
    t = TableSet(spark, os.path.join(data_root, "odd"))
    named = {g.id for g in t.groups.collect()}
    group_of = {d.id: d.group_id for d in t.devices.collect() if d.group_id in named and d.group_id % 4 == 0}
    usable = [c for c in t.captures.collect() if c.device_id in group_of and None not in (c.easting, c.northing) and (c.easting, c.northing) != (0, 0)]
    first = {}
    for c in sorted(usable, key=lambda c: c.id):
        first.setdefault((group_of[c.device_id], c.easting, c.northing), c.id)
    chain = chains([(*k, i) for k, i in first.items()], 1000)
    sites = collections.defaultdict(list)
    for c in usable:
        sites[chain[first[group_of[c.device_id], c.easting, c.northing]]].append(c)
    found = {r.first_capture_id: (r.group_id, r.devices, r.captures) for r in jobs.survey_site_export(spark, t.folder).collect() if r.group_id % 4 == 0}
    assert found == {s: (group_of[cs[0].device_id], len({c.device_id for c in cs}), len(cs)) for s, cs in sites.items()}

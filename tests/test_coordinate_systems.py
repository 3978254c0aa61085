"""Conversion by table-defined grids and by a datum shift grid. Shifts and coordinates are made up for the tests."""

from __future__ import annotations

import math
import os

import pytest

from geoenrich.operators.converters import GridConverter, build_converter
from geoenrich.operators.datum_grid import SHIFTED_GRID
from geoenrich.operators.grid_systems import BRITISH_ISLES, SYSTEMS_SCHEMA, systems_table
from geoenrich.functions.transverse_mercator import GridSystem
from geoenrich.plans.enrichment import rejected_coordinates, run_enrichment


def forward(s: GridSystem, latitude: float, longitude: float) -> tuple[float, float]:
    """Easting and northing by integrating the meridian arc and Redfearn's series: another way than the library's."""
    a, b, k = s.semi_major, s.semi_minor, s.scale
    phi, phi0, dl = math.radians(latitude), math.radians(s.origin_latitude), math.radians(longitude - s.origin_longitude)
    e2 = 1 - b * b / (a * a)
    steps = 2000
    arc = lambda p: a * (1 - e2) / (1 - e2 * math.sin(p) ** 2) ** 1.5
    h = (phi - phi0) / steps
    m = h / 3 * sum((1 if i in (0, steps) else 4 if i % 2 else 2) * arc(phi0 + i * h) for i in range(steps + 1))
    nu = a / math.sqrt(1 - e2 * math.sin(phi) ** 2)
    rho, t = arc(phi), math.tan(phi)
    psi, c = nu / rho, dl * math.cos(phi)
    north = m + nu * t * c * c / 2 + nu * t * c ** 4 / 24 * (4 * psi ** 2 + psi - t * t) + nu * t * c ** 6 / 720 * (
        8 * psi ** 4 * (11 - 24 * t ** 2) - 28 * psi ** 3 * (1 - 6 * t ** 2) + psi ** 2 * (1 - 32 * t ** 2) - 2 * psi * t ** 2 + t ** 4)
    east = nu * c + nu * c ** 3 / 6 * (psi - t * t) + nu * c ** 5 / 120 * (4 * psi ** 3 * (1 - 6 * t ** 2) + psi ** 2 * (1 + 8 * t ** 2) - 2 * psi * t ** 2 + t ** 4)
    return s.false_easting + k * east, s.false_northing + k * north


def test_each_system_converts_by_its_own_definition(spark):
    mine = GridSystem(99001, 6378388.0, 6356911.946, 0.9999, 40.0, 5.0, 1_000_000, 200_000)  # a fourth system is one more row
    systems = systems_table(spark, BRITISH_ISLES).union(systems_table(spark, [mine]))
    converter = build_converter("grid-systems", systems=systems)
    rows = [(s.epsg, int(s.false_easting) + dx, int(s.false_northing) + dy) for s in [*BRITISH_ISLES, mine] for dx, dy in [(0, 5), (90_000, 400_000), (-120_000, 250_001)]]
    keys = spark.createDataFrame(rows + [(4326, 1, 1)], "epsg int, easting bigint, northing bigint")
    found = {(r.epsg, r.easting, r.northing): r for r in converter.convert(keys).collect()}
    assert len(found) == 13 and found[4326, 1, 1].error == "unknown coordinate system"
    plain = {(r.easting, r.northing): r for r in GridConverter().convert(keys.select("easting", "northing")).collect()}
    for s in [*BRITISH_ISLES, mine]:
        for key in (r for r in rows if r[0] == s.epsg):
            r = found[key]
            assert r.error is None
            if s.to_wgs84:
                assert (r.latitude, r.longitude) == pytest.approx((plain[key[1:]].latitude, plain[key[1:]].longitude), abs=1e-12)
            else:
                assert forward(s, r.latitude, r.longitude) == pytest.approx(key[1:], abs=0.002)


def test_a_system_defined_twice_is_refused(spark):
    other = [(27700, *[1.0] * 7, None)]
    with pytest.raises(ValueError):
        build_converter("grid-systems", systems=systems_table(spark, BRITISH_ISLES).union(spark.createDataFrame(other, SYSTEMS_SCHEMA)))
    twice = systems_table(spark, BRITISH_ISLES)
    assert build_converter("grid-systems", systems=twice.union(twice)).identity == build_converter("grid-systems", systems=twice).identity


def test_enrichment_keeps_equal_numbers_of_two_systems_apart(spark, scratch):
    rows = [(1, 27700, 530000, 180000, None, None), (2, 32630, 530000, 180000, 1.0, 2.0), (3, 27700, 530000, 180000, 9.0, 9.0),
            (4, 5, 530000, 180000, None, None), (5, None, 530000, 180000, None, 3.0)]
    table = spark.createDataFrame(rows, "id bigint, epsg int, easting bigint, northing bigint, latitude double, longitude double")
    converter = build_converter("grid-systems", systems=systems_table(spark, BRITISH_ISLES))
    result = run_enrichment(table, converter, os.path.join(scratch, "out"), os.path.join(scratch, "work"))
    assert (result.coords_processed, result.captures_updated, result.coords_failed) == (1, 2, 2)
    out = {r.id: (r.latitude, r.longitude) for r in spark.read.parquet(result.output_path).collect()}
    assert out[1] == out[3] and 51 < out[1][0] < 52 and out[2] == (1.0, 2.0) and out[4] == (None, None) and out[5] == (None, 3.0)
    rejects = spark.read.parquet(result.rejects_path).collect()
    assert {(r.epsg, r.reason) for r in rejects} == {(5, "unknown coordinate system"), (None, "null coordinate")}
    assert rejected_coordinates(table, converter).count() == 2


NODES = [(e, n, e / 1e5 - 80, 40 + n / 1e5 + e * n / 1e11) for e in range(0, 60_000, 10_000) for n in range(0, 60_000, 10_000)]


def shifts(spark, rows):
    return spark.createDataFrame(rows, "easting bigint, northing bigint, shift_east double, shift_north double")


def test_shifts_are_interpolated_between_four_nodes(spark):
    converter = build_converter("datum-grid", shifts=shifts(spark, NODES + NODES[:3]))
    places = [(0, 0), (12_345, 23_456), (50_000, 50_000), (50_000, 41), (9_999, 10_000)]
    for r in converter.convert(spark.createDataFrame(places, "easting bigint, northing bigint")).collect():
        # The made-up shifts are bilinear themselves, so interpolation gives them exactly.
        moved = (r.easting + r.easting / 1e5 - 80, r.northing + 40 + r.northing / 1e5 + r.easting * r.northing / 1e11)
        assert r.error is None and forward(SHIFTED_GRID, r.latitude, r.longitude) == pytest.approx(moved, abs=0.02)


def test_coordinates_without_a_shift_fail_for_the_first_reason(spark, scratch):
    gone = [(e, n, None if (e, n) == (20_000, 20_000) else float("nan") if (e, n) == (40_000, 0) else de, dn) for e, n, de, dn in NODES if (e, n) != (0, 30_000)]
    cases = {(15_000, 15_000): "no shift", (10_000, 15_000): None, (20_000, 20_000): "no shift", (20_000, 15_000): "no shift", (5_000, 25_000): "no shift",
             (10_000, 25_000): None, (45_000, 5_000): "no shift", (45_000, 10_000): None, (55_000, 10_000): "no shift", (699_999, 5): "no shift",
             (-1, 5): "outside grid", (5, 1_300_001): "outside grid", (700_001, 5): "outside grid", (None, -5): "null coordinate"}
    rows = [(k, 1, *place, None, None) for k, place in enumerate(cases)]
    table = spark.createDataFrame(rows, "id bigint, device_id bigint, easting bigint, northing bigint, latitude double, longitude double")
    result = run_enrichment(table, build_converter("datum-grid", shifts=shifts(spark, gone)), os.path.join(scratch, "out"), os.path.join(scratch, "work"))
    rejects = {(r.easting, r.northing): r.reason for r in spark.read.parquet(result.rejects_path).collect()}
    assert rejects == {k: v for k, v in cases.items() if v}

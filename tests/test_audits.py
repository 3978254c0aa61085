"""Audit and feed jobs on small tables whose results are worked out by hand."""

from __future__ import annotations

from datetime import datetime

from geoenrich.functions.bng import reproject
from geoenrich.operators.converters import ArithmeticConverter
from geoenrich.plans import audits, enrichment, feed, lookup, reconversion, usage

from . import fixture_tables as fx

EARLY, LATER = datetime(2025, 3, 1, 10), datetime(2025, 3, 1, 11)


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_merge_conflicts_name_what_differs_per_delivery(spark):
    uploads = spark.createDataFrame([
        (101, 64, 541210, 179050, EARLY, EARLY),   # as stored
        (104, 61, 541395, 179480, EARLY, EARLY),   # another device
        (104, 61, 541395, 179480, EARLY, EARLY),   # the same delivery again
        (104, 64, 541395, None, EARLY, LATER),      # a later one without its northing
        (106, 65, 411871, 587341, EARLY, EARLY),   # everything differs
        (999, 61, 1, 1, EARLY, EARLY),             # not stored
    ], "capture_id bigint, device_id bigint, easting bigint, northing bigint, captured_at timestamp, received_at timestamp")
    assert _rows(feed.merge_conflicts(fx.captures(spark), uploads)) == [
        (104, EARLY, "device_id"), (104, LATER, "northing"), (106, EARLY, "device_id,easting,northing")]


def test_orphan_captures_name_the_first_broken_link(spark):
    devices = fx.devices(spark, [(61, 21), (62, None), (63, 77)])
    captures = fx.captures(spark, [(1, 61, 5, 5, None, None), (2, 62, 5, 5, None, None), (3, 63, 5, 5, None, None),
                                   (4, 64, 5, 5, None, None), (5, None, 5, 5, None, None)])
    assert _rows(audits.orphan_captures(captures, devices, fx.groups(spark))) == [
        (2, 62, "group_null"), (3, 63, "group_unknown"), (4, 64, "device_unknown"), (5, None, "device_null")]


def test_hot_coordinates_rank_ties_by_place(spark):
    top = audits.hot_coordinates(fx.captures(spark), top=3).orderBy("rank")
    assert [tuple(r) for r in top.collect()] == [
        (1, 541210, 179050, 3, 3, 3), (2, 411870, 587340, 2, 2, 2), (3, 462730, 305910, 2, 1, 2)]


def test_position_drift_is_the_distance_to_a_fresh_conversion(spark):
    place = reproject(spark.createDataFrame([(541210, 179050)], "easting bigint, northing bigint")).first()
    lat, lon = place.latitude, place.longitude
    captures = fx.captures(spark, [(1, 61, 541210, 179050, lat, lon), (2, 61, 541210, 179050, lat + 0.001, lon),
                                   (3, 61, 541210, 179050, lat + 0.00005, lon), (4, 61, None, 179050, lat, lon)])
    (only,) = audits.stored_position_drift(captures).collect()
    assert only.capture_id == 2 and abs(only.distance_m - 111.2) < 0.2  # a thousandth of a degree north


def test_area_reports_count_each_area_alone(spark):
    areas = spark.createDataFrame([(1, "east", 51.55, 51.4, 0.0, 0.1), (2, "all", 90.0, -90.0, -180.0, 180.0), (3, "flat", 51.0, 51.0, 0.0, 1.0)],
                                  "area_id bigint, name string, north double, south double, west double, east double")
    report = usage.multi_area_usage_report(areas, fx.groups(spark), fx.devices(spark), fx.stub_positioned(spark))
    road, crane, bank, arches = (21, "Quarry haul road", 1, 1), (23, "tower crane bases", 1, 3), (25, "Flood bank", 2, 5), (28, "Riverside arches", 2, 3)
    assert _rows(report) == [(1, "east", *crane), (1, "east", *arches), (2, "all", *road), (2, "all", *crane), (2, "all", *bank), (2, "all", *arches)]


def test_reconversion_replaces_positions_and_shows_who_enters_or_leaves(spark, scratch):
    table = f"{scratch}/captures"
    fx.stub_positioned(spark).write.parquet(table)
    # The arithmetic converter puts every capture outside London and refuses some coordinates, which stay.
    stored = enrichment.read_enriched(spark, table)
    done = reconversion.reconvert(stored, ArithmeticConverter(), f"{scratch}/new", f"{scratch}/work")
    after = spark.read.schema(reconversion.RECONVERTED_SCHEMA).parquet(done.output_path)
    refused = {k for k in fx.STUB_POSITIONS if sum(k) % 11 == 0}
    assert done.coords_failed == len(refused) == 2 and done.coords_processed == 7
    for r in after.collect():
        key = (r.easting, r.northing)
        assert (r.previous_latitude, r.previous_longitude) == fx.STUB_POSITIONS[key]
        assert (r.latitude, r.longitude) == (fx.STUB_POSITIONS[key] if key in refused else (key[0] / 1e6, key[1] / 1e6))
    kept = {g: sum((e, n) in refused for _, d, e, n in fx.CAPTURES if dict(fx.DEVICES)[d] == g) for g in (23, 28)}
    changes = {r.group_id: (r.inside_before, r.repositioned) for r in reconversion.report_changes(fx.groups(spark), fx.devices(spark), after).collect()}
    assert changes == {23: (2, 3 - kept[23]), 28: (2, 3 - kept[28])}


def test_lookup_metrics_follow_each_coordinate_until_it_succeeds(spark):
    good = '{"status":"ok","latitude":51.5,"longitude":0.1}'
    captures = fx.captures(spark, [(k, 1, k, k, None, None) for k in (1, 2, 3, 4)] + [(9, 1, None, 1, None, None)])
    answers = spark.createDataFrame([
        (1, 1, 1, 1, 200, good), (2, 2, 2, 1, 503, "busy"), (3, 2, 2, 2, 200, good), (4, 3, 3, 1, 200, "<p>maintenance</p>"),
        (5, 3, 3, 2, 200, "{}"), (6, 3, 3, 3, 200, '{"status":"error"}'), (7, 8, 8, 1, 200, good),
    ], "response_id bigint, easting bigint, northing bigint, attempt int, http_status int, body string")
    metrics = lookup.lookup_retry_metrics(captures, answers).orderBy("attempt")
    assert metrics.columns == ["attempt", "requests", "succeeded", "timed_out", "http_errors", "unreadable", "refused", "wait_seconds"]
    assert [tuple(r) for r in metrics.collect()] == [(1, 4, 1, 1, 1, 1, 0, 0), (2, 3, 1, 1, 0, 0, 1, 3), (3, 2, 0, 1, 0, 0, 1, 4)]
    nothing = lookup.lookup_retry_metrics(captures.limit(0), answers)
    assert _rows(nothing) == [(k, 0, 0, 0, 0, 0, 0, 0) for k in (1, 2, 3)]

"""Jobs whose result SQL cannot state exactly, checked against exact or brute-force versions."""

from __future__ import annotations

import math
import os

import duckdb
import pytest
from pyspark.sql import functions as F

from geoenrich import jobs
from geoenrich.functions.lookup_response import judge_response


@pytest.fixture(scope="module")
def odd(data_root):
    return os.path.join(data_root, "odd")


def _duck(folder):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in ["gcp_groups", "gcp_devices", "gcp_captures", "capture_uploads", "lookup_responses"]:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def test_approx_pending_coordinate_count_within_five_percent(spark, odd):
    (row,) = jobs.approx_pending_coordinate_count(spark, odd).collect()
    exact = _duck(odd).sql("""
        SELECT count(*) FROM (SELECT DISTINCT easting, northing FROM gcp_captures
        WHERE (latitude IS NULL OR longitude IS NULL) AND easting IS NOT NULL AND northing IS NOT NULL)
    """).fetchall()[0][0]
    assert abs(row.estimate - exact) <= 0.05 * exact


def test_approx_distinct_coordinates_per_group_within_five_percent(spark, odd):
    got = {r.group_id: r.estimate for r in jobs.approx_distinct_coordinates_per_group(spark, odd).collect()}
    exact = dict(_duck(odd).sql("""
        SELECT g.id, count(DISTINCT (c.easting, c.northing))
        FROM gcp_captures c JOIN gcp_devices d ON c.device_id = d.id JOIN gcp_groups g ON d.group_id = g.id
        WHERE c.easting IS NOT NULL AND c.northing IS NOT NULL GROUP BY g.id
    """).fetchall())
    assert got.keys() == exact.keys()
    assert all(abs(got[g] - exact[g]) <= 0.05 * exact[g] for g in exact)


def test_upload_delay_quantiles_rank_bounds(spark, odd):
    rows = jobs.upload_delay_quantiles(spark, odd).collect()
    delays = {}
    for day, delay in _duck(odd).sql("""
        WITH r AS (SELECT *, row_number() OVER (PARTITION BY capture_id ORDER BY received_at) rn FROM capture_uploads)
        SELECT CAST(captured_at AT TIME ZONE 'UTC' AS DATE), (epoch_us(received_at) - epoch_us(captured_at)) / 1e6
        FROM r WHERE rn = 1
    """).fetchall():
        delays.setdefault(day, []).append(delay)
    assert {r.day for r in rows} == set(delays)
    for r in rows:
        values = sorted(delays[r.day])
        n = len(values)
        assert r.uploads == n
        for q, v in ((0.5, r.p50), (0.95, r.p95), (0.99, r.p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks, "each percentile is one of the day's delays"
            assert min(abs(k - target) for k in ranks) <= 0.01 * n + 1e-9


def _first_success_attempts(folder):
    """Brute force: per pending coordinate, the first recorded attempt that is a good answer."""
    con = _duck(folder)
    keys = set(con.sql("""SELECT DISTINCT easting, northing FROM gcp_captures
                          WHERE (latitude IS NULL OR longitude IS NULL) AND easting IS NOT NULL
                            AND northing IS NOT NULL""").fetchall())
    answers = {}
    for rid, e, n, attempt, status, body in con.sql(
            "SELECT response_id, easting, northing, attempt, http_status, body FROM lookup_responses "
            "ORDER BY response_id").fetchall():
        answers.setdefault((e, n, attempt), (status, body))
    first = {}
    for (e, n, attempt), (status, body) in answers.items():
        lat, lon, err = judge_response(status, body)
        if err is None and (e, n) in keys and ((e, n) not in first or attempt < first[(e, n)][0]):
            first[(e, n)] = (attempt, lat, lon)
    return keys, first


def test_lookup_retry_rounds_against_brute_force(spark, odd):
    keys, first = _first_success_attempts(odd)
    rounds = {}
    for k, (attempt, lat, lon) in first.items():
        rounds.setdefault((attempt + 2) // 3, []).append(k)
    last_round = 1
    while last_round in rounds:
        last_round += 1
    expected = {}
    for k in keys:
        if k in first and (first[k][0] + 2) // 3 < last_round:
            expected[k] = ((first[k][0] + 2) // 3, first[k][1], first[k][2])
        else:
            expected[k] = (None, None, None)
    got = {(r.easting, r.northing): (r.round, r.latitude, r.longitude)
           for r in jobs.enrich_lookup_retry_rounds(spark, odd).collect()}
    assert got == expected


def test_live_client_enriches_as_the_recorded_answers_do(spark, odd):
    assert sorted(jobs.remote_lookup_live(spark, odd).collect(), key=str) == sorted(
        jobs.enrich_via_lookup_service(spark, odd).collect(), key=str)


def test_streamed_hourly_counts_equal_the_batch_job(spark, odd):
    batch = {r.window_start: (r.captures, r.devices, r.groups) for r in jobs.hourly_box_activity(spark, odd).collect()}
    streamed = jobs.stream_hourly_box_activity(spark, odd).collect()
    assert {r.window_start: (r.captures, r.devices, r.groups) for r in streamed} == batch
    latest = max(r.window_start for r in streamed)
    assert all(not r.closed for r in streamed if r.window_start == latest)


def test_plugged_converter_takes_the_shift_grid_and_fills_its_gaps(spark, odd):
    """Every row is as the shift grid gives it, or where that has no shift, as the one shift for the country does."""
    rows = lambda df: {tuple(r) for r in df.collect()}
    fine, plain = rows(jobs.enrich_with_datum_grid(spark, odd)), rows(jobs.enrich_captures(spark, odd))
    plugged = rows(jobs.enrich_with_plugged_converter(spark, odd))
    assert plugged <= fine | plain and plugged - fine and plugged - plain
    pending = lambda found: {r[0] for r in found if None in r[4:6]}
    assert pending(plugged) == pending(plain) < pending(fine)


def test_quality_issues_are_one_row_per_problem(spark, odd):
    issues = jobs.capture_quality_issues(spark, odd)
    assert issues.groupBy("capture_id", "issue").count().where("count > 1").count() == 0
    assert set(r.issue for r in issues.select("issue").distinct().collect()) <= {
        "coordinate_null", "off_grid", "position_partial", "position_off_area"}


def test_gate_strict_mode_raises(spark, odd):
    from geoenrich.plans.usage import IncompleteCaptures

    with pytest.raises(IncompleteCaptures):
        jobs.completeness_gate(spark, odd, strict=True)


def test_box_report_rejects_bad_boxes_before_reading(spark):
    with pytest.raises(ValueError):
        jobs.area_usage_report_box(spark, "/nonexistent", north=1.0, south=2.0, west=0.0, east=1.0)
    with pytest.raises(ValueError):
        jobs.area_usage_report_box(spark, "/nonexistent", north=float("nan"), south=2.0, west=0.0, east=1.0)


def test_larger_box_keeps_every_london_row(spark, odd):
    london = {r.group_id: (r.devices, r.captures) for r in jobs.area_usage_report(spark, odd).collect()}
    wide = {r.group_id: (r.devices, r.captures) for r in
            jobs.area_usage_report_box(spark, odd, north=52.0, south=51.0, west=-1.0, east=1.0).collect()}
    assert set(london) <= set(wide) and all(wide[g] == london[g] for g in london)


def test_merge_is_idempotent(spark, odd, scratch):
    from geoenrich.plans.feed import merge_uploads
    from geoenrich.sources.tables import TableSet

    t = TableSet(spark, odd)
    once = merge_uploads(t.captures, t.uploads, os.path.join(scratch, "m1"))
    merged = spark.read.parquet(once.output_path)
    twice = merge_uploads(merged, t.uploads, os.path.join(scratch, "m2"))
    assert twice.rows_inserted == 0
    assert merged.count() == spark.read.parquet(twice.output_path).count()
    assert once.rows_inserted + once.deliveries_ignored == t.uploads.count()
    assert merged.groupBy("id").count().where(F.col("count") > 1).count() == 0


def test_lookup_rejects_carry_the_last_attempts_error(spark, odd):
    keys, first = _first_success_attempts(odd)
    answers = {}
    for rid, e, n, attempt, status, body in _duck(odd).sql(
            "SELECT response_id, easting, northing, attempt, http_status, body FROM lookup_responses "
            "ORDER BY response_id").fetchall():
        answers.setdefault((e, n, attempt), (status, body))
    expected = {}
    for k in keys:
        if k in first and first[k][0] <= 3:
            continue
        third = answers.get((*k, 3))
        expected[k] = judge_response(*third)[2] if third else "no answer (timed out)"
    got = {(r.easting, r.northing): r.last_error for r in jobs.lookup_rejects(spark, odd).collect()}
    assert got.keys() == expected.keys()
    assert all(got[k] == expected[k] for k in got)


def test_quarantine_holds_exactly_the_captures_with_issues(spark, odd, scratch):
    from geoenrich.plans.audits import capture_quality_issues, quality_issue_list, quarantine_captures
    from geoenrich.sources.tables import TableSet

    caps = TableSet(spark, odd).captures
    flagged = quarantine_captures(caps, os.path.join(scratch, "quarantine"))
    clean = caps.where(F.size(quality_issue_list(caps)) == 0)
    assert flagged.count() + clean.count() == caps.count()
    assert flagged.where(F.size("issues") == 0).count() == 0
    expected = {r.capture_id for r in capture_quality_issues(caps).select("capture_id").collect()}
    assert {r.id for r in flagged.select("id").collect()} == expected

"""Totals kept up to date refresh by refresh, against a full recount."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from geoenrich.operators.converters import GridConverter
from geoenrich.plans import enrichment, rolling_totals, usage
from geoenrich.sources.tables import TableSet

from . import fixture_tables as fx


def recount(devices, captures):
    per_group = usage.group_rollup(devices, captures).where("captures > 0")
    return sorted(tuple(r) for r in per_group.select("group_id", "captures", "inside").collect())


def totals(spark, ledger):
    return sorted(tuple(r) for r in rolling_totals.read_totals(spark, ledger).collect())


def test_a_feed_in_parts_and_twice_equals_a_full_recount(spark, data_root, scratch):
    t = TableSet(spark, os.path.join(data_root, "odd"))
    first = enrichment.run_enrichment(t.captures, GridConverter(), f"{scratch}/out", f"{scratch}/work")
    captures, ledger = enrichment.read_enriched(spark, first.output_path), f"{scratch}/ledger"
    rolling_totals.start(t.devices, captures, ledger)
    rolling_totals.start(t.devices, captures, ledger)
    assert totals(spark, ledger) == recount(t.devices, captures)
    middle = t.uploads.agg(F.percentile_approx(F.col("received_at").cast("double"), 0.5)).first()[0]
    parts = [t.uploads.where(F.col("received_at").cast("double") <= middle), t.uploads.where(F.col("received_at").cast("double") > middle)]
    assert all(rolling_totals.refresh(t.devices, captures, part, ledger).count() for part in parts)
    after = rolling_totals.current_captures(captures, ledger)
    assert totals(spark, ledger) == recount(t.devices, after)
    again = rolling_totals.refresh(t.devices, captures, t.uploads, ledger)
    assert again.isEmpty() and totals(spark, ledger) == recount(t.devices, after)


def test_a_capture_that_moves_out_of_the_box_is_withdrawn(spark, scratch):
    # Capture 1 was stored inside London, but its coordinate lies far north; a new capture there brings that to light.
    captures = fx.captures(spark, [(1, 64, 411870, 587340, 51.5, 0.1), (2, 61, 541210, 179050, 51.49, 0.03)])
    uploads = spark.createDataFrame([(9, 66, 411870, 587340)], "capture_id bigint, device_id bigint, easting bigint, northing bigint").withColumns(
        {c: F.timestamp_seconds(F.lit(5)) for c in ("captured_at", "received_at")})
    ledger = f"{scratch}/ledger"
    rolling_totals.start(fx.devices(spark), captures, ledger)
    rolling_totals.refresh(fx.devices(spark), captures, uploads, ledger)
    changes = rolling_totals.report_changes(fx.groups(spark), rolling_totals.read_totals(spark, ledger, 0), rolling_totals.read_totals(spark, ledger))
    assert sorted(tuple(r) for r in changes.collect()) == [(23, "tower crane bases", 1, 1, 1, 0, "leaves"), (28, "Riverside arches", 1, 1, 1, 1, "stays")]
    assert totals(spark, ledger) == [(23, 1, 0), (25, 1, 0), (28, 1, 1)]

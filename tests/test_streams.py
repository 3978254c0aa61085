"""The feed streams: any split into micro-batches, restarts and replays give the batch result."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest

from geoenrich.plans.feed import first_deliveries, new_captures
from geoenrich.sources.tables import TableSet
from geoenrich.streaming import feed_stream


def _split_feed(spark, folder, out_dir, parts):
    """Write the feed as ``parts`` files in arrival order, the way a landing folder fills up."""
    feed = pq.read_table(os.path.join(folder, "capture_uploads.parquet"))
    feed = feed.sort_by([("received_at", "ascending"), ("capture_id", "ascending")])
    size = -(-feed.num_rows // parts)
    paths = []
    for i in range(parts):
        path = os.path.join(out_dir, f"part-{i:03d}.parquet")
        pq.write_table(feed.slice(i * size, size), path)
        # Files land in order; the stream source orders new files by modification time.
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))
        paths.append(path)
    return paths


def test_merge_stream_over_many_batches_with_a_restart(spark, data_root, scratch):
    folder = os.path.join(data_root, "odd")
    t = TableSet(spark, folder)
    landing = os.path.join(scratch, "landing")
    staging = os.path.join(scratch, "staging")
    os.makedirs(landing)
    os.makedirs(staging)
    files = _split_feed(spark, folder, staging, 6)
    out, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    # First run sees half the feed, one file per micro-batch.
    for f in files[:3]:
        os.link(f, os.path.join(landing, os.path.basename(f)))
    feed_stream.stream_merge_uploads(spark, landing, t.captures, out, ckpt, max_files_per_trigger=1).awaitTermination()
    # The rest lands later; the restarted query goes on from its checkpoint.
    for f in files[3:]:
        os.link(f, os.path.join(landing, os.path.basename(f)))
    feed_stream.stream_merge_uploads(spark, landing, t.captures, out, ckpt, max_files_per_trigger=2).awaitTermination()
    assert os.listdir(os.path.join(ckpt, "state"))  # what was seen is kept here, not looked up in the output
    streamed = feed_stream.merged_captures(spark, t.captures, out)
    expected = t.captures.unionByName(new_captures(t.captures, t.uploads))
    assert sorted(streamed.collect()) == sorted(expected.collect())
    assert len(feed_stream.finished_batches(spark, os.path.join(out, "appended"))) == 5


def test_enrich_stream_matches_first_deliveries(spark, data_root, scratch):
    folder = os.path.join(data_root, "sf0.001")
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    _split_feed(spark, folder, landing, 4)
    out = os.path.join(scratch, "out")
    feed_stream.stream_enrich_uploads(spark, landing, out, os.path.join(scratch, "ckpt"),
                                      max_files_per_trigger=1).awaitTermination()
    got = feed_stream.enriched_uploads(spark, out)
    ids = [r.capture_id for r in got.select("capture_id").collect()]
    assert len(ids) == len(set(ids))
    assert set(ids) == {r.capture_id for r in first_deliveries(TableSet(spark, folder).uploads).collect()}
    rejects = feed_stream.read_batches(spark, os.path.join(out, "rejects"), feed_stream.ENRICHED_UPLOAD_SCHEMA)
    assert rejects.where("latitude IS NOT NULL").count() == 0


@pytest.mark.parametrize("max_broadcast_rows", [2_000_000, 0])
def test_hourly_stream_sets_late_readings_aside_and_counts_first_deliveries(spark, scratch, max_broadcast_rows):
    from datetime import datetime

    import pyarrow as pa

    # Made-up feed: two readings inside London, then one far too late for its hour. Capture 4 was first
    # outside London; its redelivery from inside doesn't count.
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    schema = pa.schema([("capture_id", pa.int64()), ("device_id", pa.int64()), ("easting", pa.int64()),
                        ("northing", pa.int64()), ("captured_at", pa.timestamp("us", tz="UTC")),
                        ("received_at", pa.timestamp("us", tz="UTC"))])
    rows = [
        [(1, 1, 541210, 179050, datetime(2025, 1, 1, 10, 5), datetime(2025, 1, 1, 10, 6)),
         (4, 1, 411870, 587340, datetime(2025, 1, 1, 10, 7), datetime(2025, 1, 1, 10, 8))],
        [(2, 1, 541210, 179050, datetime(2025, 1, 3, 10, 5), datetime(2025, 1, 3, 10, 6)),
         (4, 1, 541210, 179050, datetime(2025, 1, 3, 10, 7), datetime(2025, 1, 3, 10, 8))],
        [(3, 1, 541210, 179050, datetime(2025, 1, 1, 11, 5), datetime(2025, 1, 3, 10, 7))],
    ]
    for i, batch in enumerate(rows):
        cols = list(zip(*batch))
        path = os.path.join(landing, f"part-{i:03d}.parquet")
        pq.write_table(pa.table([pa.array(c, type=f.type) for c, f in zip(cols, schema)], schema=schema), path)
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))
    devices = spark.createDataFrame([(1, 1)], "id bigint, group_id bigint")
    groups = spark.createDataFrame([(1, "g")], "id bigint, name string")
    out = os.path.join(scratch, "out")
    feed_stream.stream_hourly_box_activity(spark, landing, devices, groups, out, os.path.join(scratch, "ckpt"),
                                           lateness_s=3600, max_files_per_trigger=1,
                                           max_broadcast_rows=max_broadcast_rows).awaitTermination()
    hours = {r.window_start.hour if r.window_start.day == 1 else 100 + r.window_start.hour: (r.captures, r.closed)
             for r in feed_stream.hourly_activity(spark, out, lateness_s=3600).collect()}
    assert hours == {10: (1, True), 110: (1, False)}
    progress = feed_stream.read_batches(spark, os.path.join(out, "progress"), feed_stream.PROGRESS_SCHEMA)
    assert sorted(r.late_readings for r in progress.collect()) == [0, 0, 1]
    assert [(r.capture_id, r.captured_at) for r in feed_stream.late_readings(spark, out).collect()] == [
        (3, datetime(2025, 1, 1, 11, 5))]

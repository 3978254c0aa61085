"""The upload feed as Structured Streaming queries.

The feed is read as a file stream, in arrival order, in micro-batches of any size. Each query
keeps two durable records under its folders:

* Spark's checkpoint: offsets, commits, and the state of every capture seen so far, keyed by
  capture. A restarted query goes on from the last committed micro-batch, and no micro-batch reads
  earlier output to find out which captures are new;
* its own output, one folder per micro-batch id, written through ``foreachBatch``. A batch whose
  folder is complete is not written again when Spark replays it after a failure, so a replay never
  adds a row twice.

Because the feed arrives in order of ``received_at``, the earliest-received delivery of a
capture is in the first micro-batch that holds the capture; inside a batch the earliest is
chosen with ``min_by``.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from .. import storage
from ..functions.bbox import LONDON, BoundingBox
from ..functions.bng import reproject
from ..operators.joins import DEFAULT_MAX_BROADCAST_ROWS, hot_keys, rows_with_key_in, salted_join
from ..plans.feed import FEED_FIELDS
from ..sources.tables import UPLOAD_SCHEMA, conform

log = logging.getLogger(__name__)


def read_feed_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The upload feed (Parquet files under ``path``) as a stream with the declared schema."""
    reader = spark.readStream.schema(UPLOAD_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if storage.is_file(spark, path):
        # A file source watches a folder; a single feed file is read as the only match in its folder.
        folder, name = path.rstrip("/").rsplit("/", 1)
        return conform(reader.option("pathGlobFilter", name).parquet(folder), UPLOAD_SCHEMA)
    return conform(reader.parquet(path), UPLOAD_SCHEMA)


def _finished(spark: SparkSession, folder: str) -> str | None:
    for name in storage.list_dirs(spark, folder):
        if name.startswith("attempt=") and storage.path_exists(spark, storage.join(folder, name, "_SUCCESS")):
            return storage.join(folder, name)
    return None


def finished_batches(spark: SparkSession, folder: str) -> list[str]:
    """Paths of the complete per-batch outputs under ``folder``."""
    out = []
    for name in storage.list_dirs(spark, folder):
        if name.startswith("batch="):
            done = _finished(spark, storage.join(folder, name))
            if done:
                out.append(done)
    return out


def read_batches(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """Union of the complete per-batch outputs (empty with ``schema`` when there are none)."""
    paths = finished_batches(spark, folder)
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*paths)


def _write_batch(df: DataFrame, folder: str, batch_id: int) -> None:
    df.write.parquet(storage.join(folder, f"batch={batch_id}", f"attempt={uuid.uuid4().hex}"))


def _batch_done(spark: SparkSession, folder: str, batch_id: int) -> bool:
    return _finished(spark, storage.join(folder, f"batch={batch_id}")) is not None


STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
#: Keeps state on the executors' disks, so it may outgrow their memory.
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def delivered_captures(feed: DataFrame) -> DataFrame:
    """The captures that each micro-batch delivers: first delivery, and ``is_new`` where no earlier batch had them.

    ``latest_captured_at`` is the latest reading time of all the capture's deliveries so far. All rows of a
    micro-batch have the same current time, so a capture whose first and last batch times agree is new.
    """
    state = (feed.withColumn("__batch", F.current_timestamp()).groupBy("capture_id")
             .agg(F.min_by(F.struct(*FEED_FIELDS), "received_at").alias("f"), F.max("captured_at").alias("latest_captured_at"),
                  F.min("__batch").alias("__first"), F.max("__batch").alias("__last")))
    return state.select("capture_id", *[F.col(f"f.{c}").alias(c) for c in FEED_FIELDS], "latest_captured_at",
                        (F.col("__first") == F.col("__last")).alias("is_new"))


def _run(feed: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint_dir: str,
         available_now: bool) -> StreamingQuery:
    """Starts a query that hands every micro-batch's :func:`delivered_captures` to ``handler``."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        # Stored first: every further use of the batch would update the state again.
        handler(batch.checkpoint(eager=True), batch_id)

    writer = (delivered_captures(feed).writeStream.outputMode("update").foreachBatch(handle)
              .option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    # A query takes its state store from the session when it starts, and keeps it over restarts.
    conf = feed.sparkSession.conf
    earlier = conf.get(STATE_STORE, None)
    conf.set(STATE_STORE, ROCKSDB)
    try:
        return writer.start()
    finally:
        conf.unset(STATE_STORE) if earlier is None else conf.set(STATE_STORE, earlier)


CAPTURE_ROW_SCHEMA = ("id bigint, device_id bigint, easting bigint, northing bigint, latitude double, "
                      "longitude double")


def stream_merge_uploads(spark: SparkSession, feed_path: str, captures: DataFrame, output_dir: str,
                         checkpoint_dir: str, max_files_per_trigger: int | None = None,
                         available_now: bool = True) -> StreamingQuery:
    """Keep appending captures first seen in the feed to the stored table.

    ``output_dir/appended`` receives the new capture rows, batch by batch; the merged table is
    :func:`merged_captures`. A capture id already stored, or appended by an earlier batch, is
    never appended again.
    """
    appended_dir = storage.join(output_dir, "appended")
    stored_ids = captures.select("id")

    def handle(batch: DataFrame, batch_id: int) -> None:
        if _batch_done(spark, appended_dir, batch_id):
            return
        first = batch.where("is_new")
        seen = rows_with_key_in(stored_ids, "id", first, "capture_id")
        fresh = first.join(seen.select(F.col("id").alias("capture_id")), "capture_id", "left_anti")
        rows = fresh.select(F.col("capture_id").alias("id"), "device_id", "easting", "northing",
                            F.lit(None).cast("double").alias("latitude"),
                            F.lit(None).cast("double").alias("longitude"))
        _write_batch(rows, appended_dir, batch_id)

    return _run(read_feed_stream(spark, feed_path, max_files_per_trigger), handle, checkpoint_dir, available_now)


def merged_captures(spark: SparkSession, captures: DataFrame, output_dir: str) -> DataFrame:
    """The stored captures plus everything the merge stream has appended so far."""
    appended = read_batches(spark, storage.join(output_dir, "appended"), CAPTURE_ROW_SCHEMA)
    return captures.select("id", "device_id", "easting", "northing", "latitude", "longitude").unionByName(appended)


ENRICHED_UPLOAD_SCHEMA = ("capture_id bigint, device_id bigint, easting bigint, northing bigint, "
                          "captured_at timestamp, latitude double, longitude double")


def stream_enrich_uploads(spark: SparkSession, feed_path: str, output_dir: str, checkpoint_dir: str,
                          max_files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Give each new capture of the feed its WGS84 position as it streams in.

    Positioned rows go to ``output_dir/positioned``; rows whose coordinate is null or does not
    convert to finite values go to ``output_dir/rejects``.
    """
    positioned_dir = storage.join(output_dir, "positioned")
    rejects_dir = storage.join(output_dir, "rejects")

    def handle(batch: DataFrame, batch_id: int) -> None:
        if _batch_done(spark, rejects_dir, batch_id):
            return
        converted = reproject(batch.where("is_new").select("capture_id", "device_id", "easting", "northing", "captured_at"),
                              finite="finite").checkpoint(eager=True)
        cols = ["capture_id", "device_id", "easting", "northing", "captured_at", "latitude", "longitude"]
        # Positioned rows first: the rejects folder is the batch's completion mark.
        if not _batch_done(spark, positioned_dir, batch_id):
            _write_batch(converted.where(F.col("finite")).select(*cols), positioned_dir, batch_id)
        _write_batch(converted.where(~F.col("finite")).select(*cols), rejects_dir, batch_id)

    return _run(read_feed_stream(spark, feed_path, max_files_per_trigger), handle, checkpoint_dir, available_now)


def enriched_uploads(spark: SparkSession, output_dir: str) -> DataFrame:
    """Every capture the enrichment stream has handled: positioned rows and rejects."""
    return (read_batches(spark, storage.join(output_dir, "positioned"), ENRICHED_UPLOAD_SCHEMA)
            .unionByName(read_batches(spark, storage.join(output_dir, "rejects"), ENRICHED_UPLOAD_SCHEMA)))


# Every capture counted so far; those outside the box have no hour, device or group.
ACCEPTED_SCHEMA = "capture_id bigint, window_start timestamp, device_id bigint, group_id bigint"
LATE_SCHEMA = ("capture_id bigint, device_id bigint, easting bigint, northing bigint, captured_at timestamp, "
               "received_at timestamp")
HOURLY_SCHEMA = "window_start timestamp, captures bigint, devices bigint, groups bigint, batch_id bigint"
PROGRESS_SCHEMA = "batch_id bigint, max_captured_at timestamp, late_readings bigint"
DEFAULT_LATENESS_S = 4 * 24 * 3600


def stream_hourly_box_activity(spark: SparkSession, feed_path: str, devices: DataFrame, groups: DataFrame,
                               output_dir: str, checkpoint_dir: str, box: BoundingBox = LONDON,
                               lateness_s: int = DEFAULT_LATENESS_S, max_files_per_trigger: int | None = None,
                               available_now: bool = True,
                               max_broadcast_rows: int = DEFAULT_MAX_BROADCAST_ROWS) -> StreamingQuery:
    """Hourly inside-box counts, updated for the hours each micro-batch touches.

    The watermark is the latest reading time seen in earlier micro-batches minus
    ``lateness_s``; a reading older than it no longer changes its hour and goes to
    ``output_dir/late`` instead (:func:`late_readings`). Every other new capture goes to
    ``output_dir/accepted``, inside the box or not; a later delivery of it never counts.
    Each batch recounts exactly the hours it touched and appends them to ``output_dir/hours``,
    then records its progress (latest reading, late readings), which also marks the batch complete.
    :func:`hourly_activity` gives the latest count of every hour and whether it is closed.
    """
    accepted_dir = storage.join(output_dir, "accepted")
    late_dir = storage.join(output_dir, "late")
    hours_dir = storage.join(output_dir, "hours")
    progress_dir = storage.join(output_dir, "progress")
    # The device links are stored and counted once per start; each micro-batch then broadcasts
    # them, or beyond the limit shuffles with the batch's hot devices split into pieces.
    dev = (devices.where(F.col("group_id").isNotNull())
           .join(groups.select(F.col("id").alias("group_id")), "group_id", "left_semi")
           .select(F.col("id").alias("device_id"), "group_id")).checkpoint(eager=True)
    dev_small = dev.count() <= max_broadcast_rows

    def handle(batch: DataFrame, batch_id: int) -> None:
        if _batch_done(spark, progress_dir, batch_id):
            return
        earlier = (read_batches(spark, progress_dir, PROGRESS_SCHEMA).where(F.col("batch_id") < batch_id)
                   .agg(F.max("max_captured_at").alias("m")).first()["m"])
        is_late = F.lit(False)
        if earlier is not None:
            is_late = F.col("captured_at") < F.lit(earlier) - F.expr(f"INTERVAL {int(lateness_s)} SECONDS")
        fresh = batch.where("is_new").withColumn("__late", is_late)
        if not _batch_done(spark, late_dir, batch_id):
            _write_batch(fresh.where("__late").select("capture_id", "device_id", "easting", "northing", "captured_at",
                                                      "received_at"), late_dir, batch_id)
        if not _batch_done(spark, accepted_dir, batch_id):
            located = reproject(fresh.where(~F.col("__late")), finite="finite")
            inside = F.coalesce(F.col("finite") & box.contains(), F.lit(False))
            rows = located.select("capture_id", F.when(inside, F.window("captured_at", "1 hour").start).alias("window_start"),
                                  F.when(inside, F.col("device_id")).alias("device_id"))
            if dev_small:
                rows = rows.join(F.broadcast(dev), "device_id", "left")
            else:
                rows = salted_join(rows, dev, ["device_id"], "left", hot_keys(rows, ["device_id"]))
            _write_batch(rows.select("capture_id", "window_start", "device_id", "group_id"), accepted_dir, batch_id)
        accepted = read_batches(spark, accepted_dir, ACCEPTED_SCHEMA)
        done = _finished(spark, storage.join(accepted_dir, f"batch={batch_id}"))
        touched = spark.read.schema(ACCEPTED_SCHEMA).parquet(done).select("window_start").distinct()
        counts = (accepted.join(touched, "window_start", "left_semi")
                  .groupBy("window_start")
                  .agg(F.count(F.lit(1)).alias("captures"), F.count_distinct("device_id").alias("devices"),
                       F.count_distinct("group_id").alias("groups")))
        if not _batch_done(spark, hours_dir, batch_id):
            _write_batch(counts.withColumn("batch_id", F.lit(batch_id).cast("bigint")), hours_dir, batch_id)
        latest = batch.agg(F.max("latest_captured_at").alias("m")).first()["m"]
        late = spark.read.schema(LATE_SCHEMA).parquet(_finished(spark, storage.join(late_dir, f"batch={batch_id}"))).count()
        progress = spark.createDataFrame([(batch_id, latest, late)], PROGRESS_SCHEMA)
        _write_batch(progress, progress_dir, batch_id)
        if late:
            log.warning("batch %d: %d reading(s) arrived behind the watermark; see %s", batch_id, late, late_dir)

    return _run(read_feed_stream(spark, feed_path, max_files_per_trigger), handle, checkpoint_dir, available_now)


def late_readings(spark: SparkSession, output_dir: str) -> DataFrame:
    """Captures whose first delivery came after :func:`stream_hourly_box_activity` had closed its hour."""
    return read_batches(spark, storage.join(output_dir, "late"), LATE_SCHEMA)


def hourly_activity(spark: SparkSession, output_dir: str, lateness_s: int = DEFAULT_LATENESS_S) -> DataFrame:
    """The latest count of every hour written by :func:`stream_hourly_box_activity`; an hour is
    closed once the latest reading seen is more than ``lateness_s`` past its end."""
    hours = read_batches(spark, storage.join(output_dir, "hours"), HOURLY_SCHEMA)
    seen = (read_batches(spark, storage.join(output_dir, "progress"), PROGRESS_SCHEMA)
            .agg(F.max("max_captured_at").alias("m")).first()["m"])
    latest = hours.groupBy("window_start").agg(
        F.max_by(F.struct("captures", "devices", "groups"), "batch_id").alias("h"))
    end = F.col("window_start") + F.expr("INTERVAL 1 HOUR") + F.expr(f"INTERVAL {int(lateness_s)} SECONDS")
    closed = F.lit(seen).cast("timestamp") > end if seen is not None else F.lit(False)
    return latest.select("window_start", "h.captures", "h.devices", "h.groups", closed.alias("closed"))

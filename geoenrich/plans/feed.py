"""Jobs over the raw upload feed.

The feed repeats itself: exact copies of a delivery, later redeliveries of the same capture,
and deliveries of captures that are already stored. Each capture counts once, by its delivery
with the smallest ``received_at`` (copies of that delivery are the same row). Deduplication is
one hash aggregation on ``capture_id`` with ``min_by``, which combines map-side.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.bbox import LONDON, BoundingBox
from ..functions.bng import reproject
from ..functions.timeparts import seconds_between, utc_day
from ..operators.joins import rows_with_key_in

FEED_FIELDS = ["device_id", "easting", "northing", "captured_at", "received_at"]


def first_deliveries(uploads: DataFrame) -> DataFrame:
    """One row per capture: its earliest-received delivery and the number of deliveries."""
    first = F.min_by(F.struct(*FEED_FIELDS), "received_at")
    return (uploads.groupBy("capture_id")
            .agg(first.alias("f"), F.count(F.lit(1)).alias("deliveries"))
            .select("capture_id", *[F.col(f"f.{c}").alias(c) for c in FEED_FIELDS], "deliveries"))


def late_uploads(uploads: DataFrame, lateness_s: float = 3600.0) -> DataFrame:
    """Captures whose first delivery arrived more than ``lateness_s`` after the reading."""
    first = first_deliveries(uploads)
    delay = seconds_between(F.col("captured_at"), F.col("received_at"))
    return (first.select("capture_id", "device_id", "captured_at", "received_at", delay.alias("delay_seconds"))
            .where(F.col("delay_seconds") > F.lit(float(lateness_s))))


def upload_delay_quantiles(uploads: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per UTC day of reading: uploads, and approximate 50th, 95th and 99th delay percentiles."""
    first = first_deliveries(uploads)
    delay = seconds_between(F.col("captured_at"), F.col("received_at"))
    q = F.percentile_approx(delay, [0.5, 0.95, 0.99], accuracy)
    return (first.groupBy(utc_day(F.col("captured_at")).alias("day"))
            .agg(F.count(F.lit(1)).alias("uploads"), q.alias("q"))
            .select("day", "uploads", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p95"),
                    F.col("q")[2].alias("p99")))


def device_daily_activity(uploads: DataFrame) -> DataFrame:
    """Per device and UTC day: readings, first and last reading time."""
    first = first_deliveries(uploads).where(F.col("device_id").isNotNull())
    return (first.groupBy("device_id", utc_day(F.col("captured_at")).alias("day"))
            .agg(F.count(F.lit(1)).alias("captures"), F.min("captured_at").alias("first_at"),
                 F.max("captured_at").alias("last_at")))


def positioned_feed(uploads: DataFrame) -> DataFrame:
    """First deliveries with a fresh WGS84 position (null where not finite)."""
    return reproject(first_deliveries(uploads), finite="finite")


def _device_groups(devices: DataFrame, groups: DataFrame) -> DataFrame:
    """device_id -> group_id for devices whose group exists."""
    return (devices.where(F.col("group_id").isNotNull())
            .join(groups.select(F.col("id").alias("group_id")), "group_id", "left_semi")
            .select(F.col("id").alias("device_id"), "group_id"))


def hourly_box_activity(uploads: DataFrame, devices: DataFrame, groups: DataFrame,
                        box: BoundingBox = LONDON) -> DataFrame:
    """Per UTC hour of reading: inside-box captures, their distinct devices and groups.

    Readings are counted per hour and device before the device lookup, so the join sees one row
    per device and hour however many readings a busy device sent.
    """
    inside = positioned_feed(uploads).where(F.col("finite") & box.contains())
    per_device = (inside.groupBy(F.window("captured_at", "1 hour").start.alias("window_start"), "device_id")
                  .agg(F.count(F.lit(1)).alias("n")))
    with_group = per_device.join(_device_groups(devices, groups), "device_id", "left")
    return (with_group.groupBy("window_start")
            .agg(F.sum("n").alias("captures"), F.count_distinct("device_id").alias("devices"),
                 F.count_distinct("group_id").alias("groups")))


def redelivered_captures(uploads: DataFrame, captures: DataFrame) -> DataFrame:
    """Captures delivered two or more times, their delivery span, and whether already stored."""
    repeated = (uploads.groupBy("capture_id")
                .agg(F.count(F.lit(1)).alias("deliveries"), F.min("received_at").alias("first_received_at"),
                     F.max("received_at").alias("last_received_at"))
                .where(F.col("deliveries") >= 2)
                .checkpoint(eager=True))
    stored = rows_with_key_in(captures.select(F.col("id")), "id", repeated, "capture_id")
    flagged = repeated.join(stored.select(F.col("id").alias("capture_id"), F.lit(True).alias("s")),
                            "capture_id", "left")
    return flagged.select("capture_id", "deliveries", "first_received_at", "last_received_at",
                          F.coalesce(F.col("s"), F.lit(False)).alias("already_stored"))


def merge_conflicts(captures: DataFrame, uploads: DataFrame) -> DataFrame:
    """Distinct deliveries of stored captures whose device or coordinate differ from storage."""
    deliveries = uploads.dropDuplicates(["capture_id", "received_at"])
    stored = rows_with_key_in(captures.select("id", "device_id", "easting", "northing"), "id",
                              deliveries, "capture_id")
    s = stored.select(F.col("id").alias("capture_id"), *[F.col(c).alias(f"s_{c}") for c in
                                                         ("device_id", "easting", "northing")])
    joined = deliveries.join(s, "capture_id", "inner")
    parts = [F.when(~F.col(c).eqNullSafe(F.col(f"s_{c}")), F.lit(c)) for c in ("device_id", "easting", "northing")]
    which = F.concat_ws(",", *parts)
    return joined.select("capture_id", "received_at", which.alias("which_differ")).where(F.col("which_differ") != "")


@dataclass(frozen=True)
class MergeResult:
    rows_inserted: int
    deliveries_ignored: int
    output_path: str


def _new_from_first(captures: DataFrame, first: DataFrame) -> DataFrame:
    stored = rows_with_key_in(captures.select("id"), "id", first, "capture_id")
    fresh = first.join(stored.select(F.col("id").alias("capture_id")), "capture_id", "left_anti")
    return fresh.select(F.col("capture_id").alias("id"), "device_id", "easting", "northing",
                        F.lit(None).cast("double").alias("latitude"), F.lit(None).cast("double").alias("longitude"))


def new_captures(captures: DataFrame, uploads: DataFrame) -> DataFrame:
    """First deliveries of captures not stored yet, shaped as capture rows (no position)."""
    return _new_from_first(captures, first_deliveries(uploads))


def merge_uploads(captures: DataFrame, uploads: DataFrame, output_path: str) -> MergeResult:
    """Upsert the feed: stored captures unchanged, plus one row per new capture.

    Writes the merged table to ``output_path`` (a new location; it must not exist). Merging the
    same feed into the result again adds nothing. The feed is read once: its first deliveries
    are stored, and the stored-id lookup, the insert and the counts all use that copy.
    """
    first = first_deliveries(uploads).checkpoint(eager=True)
    fresh = _new_from_first(captures, first).checkpoint(eager=True)
    merged = captures.select("id", "device_id", "easting", "northing", "latitude", "longitude").unionByName(fresh)
    merged.write.mode("errorifexists").parquet(output_path)
    inserted = fresh.count()
    total = first.agg(F.coalesce(F.sum("deliveries"), F.lit(0)).alias("n")).first()["n"]
    return MergeResult(rows_inserted=inserted, deliveries_ignored=int(total) - inserted, output_path=output_path)

"""When and where each device stood, from the upload feed.

A device's readings are split by day, so that no task holds the whole life of a busy device. Stays are
found within each day, then the last stay of a day is tied to the first of the next one where the
device hadn't moved.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.bng import reproject
from ..functions.timeparts import utc_day
from ..operators.joins import join_checked
from .feed import first_deliveries
from .placements import PLACEMENT_REACH


def _moved(before: str, here: str, reach: float) -> Column:
    """Whether two (easting, northing) structs lie more than ``reach`` apart; null if one is missing."""
    e, n = (F.col(f"{here}.{c}").cast("double") - F.col(f"{before}.{c}") for c in ("easting", "northing"))
    return e * e + n * n > F.lit(float(reach)) * float(reach)


def _stays_within_days(readings: DataFrame, reach: float) -> DataFrame:
    """One row per device, day and stay of that day (``part``: 1, 2, ...), with sums that can be added up."""
    in_day = Window.partitionBy("device_id", "day").orderBy("captured_at", "capture_id")
    steps = (readings.withColumn("point", F.struct("easting", "northing"))
             .withColumn("before", F.lag("point").over(in_day))
             .withColumn("begins", F.coalesce(_moved("before", "point", reach), F.lit(True)).cast("bigint"))
             .withColumn("part", F.sum("begins").over(in_day)))
    at = F.struct("captured_at", "capture_id")
    return steps.groupBy("device_id", "day", "part").agg(
        F.count(F.lit(1)).alias("captures"), F.min("captured_at").alias("started_at"), F.max("captured_at").alias("ended_at"),
        *[F.sum(F.col(c).cast("decimal(20,0)")).alias(c) for c in ("easting", "northing")],
        F.min_by("point", at).alias("first_point"), F.max_by("point", at).alias("last_point"))


def control_point_timeline(uploads: DataFrame, devices: DataFrame, reach: float = PLACEMENT_REACH) -> DataFrame:
    """One row per stay of a device: its number in time order, its span, and its mean position.

    A stay ends where a reading lies more than ``reach`` metres from the one before; a return to an
    earlier place is a new stay. Readings count once, by their first delivery, in the order in which they
    were taken. Those without a device, a time or a whole coordinate, or at 0, 0, which stands for an unset
    reading, are left out. Devices that ``devices`` lacks are kept, without a group.
    """
    if not 0 <= reach < float("inf"):
        raise ValueError("reach must be a length")
    readings = first_deliveries(uploads).where(
        "device_id IS NOT NULL AND captured_at IS NOT NULL AND easting IS NOT NULL AND northing IS NOT NULL "
        "AND NOT (easting = 0 AND northing = 0)").withColumn("day", utc_day(F.col("captured_at")))
    parts = _stays_within_days(readings, reach).checkpoint(eager=True)

    by_day = Window.partitionBy("device_id").orderBy("day")
    days = (parts.groupBy("device_id", "day")
            .agg(F.max("part").alias("parts"), F.min_by("first_point", "part").alias("first_point"), F.max_by("last_point", "part").alias("last_point"))
            .withColumn("before", F.lag("last_point").over(by_day))
            # 1 where the day's first stay goes on from the day before.
            .withColumn("tied", F.coalesce(~_moved("before", "first_point", reach), F.lit(False)).cast("bigint"))
            .withColumn("shift", F.sum(F.col("parts") - F.col("tied")).over(by_day) - F.col("parts")))
    stays = (parts.join(days.select("device_id", "day", "shift"), ["device_id", "day"])
             .groupBy("device_id", (F.col("part") + F.col("shift")).alias("stay"))
             .agg(F.min("started_at").alias("started_at"), F.max("ended_at").alias("ended_at"), F.sum("captures").alias("captures"),
                  *[(F.sum(c).cast("double") / F.sum("captures")).alias(c) for c in ("easting", "northing")]))
    known = join_checked(stays, devices.select(F.col("id").alias("device_id"), "group_id"), ["device_id"], "left")
    return reproject(known, finite="finite").select("device_id", "stay", "group_id", "started_at", "ended_at", "captures", "easting", "northing",
                                                    "latitude", "longitude")

"""Data-quality and workload audits of the capture tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.bng import reproject
from ..functions.geodesy import haversine_m
from ..operators.joins import join_checked
from .enrichment import KEY, is_pending

# The National Grid's extent in metres, ends inclusive.
GRID_MAX_EASTING = 700000
GRID_MAX_NORTHING = 1300000
# The grid's area of use in WGS84 degrees, ends inclusive.
AREA_OF_USE = {"south": 49.75, "north": 61.01, "west": -9.01, "east": 2.01}


def quality_issue_list(captures: DataFrame) -> F.Column:
    """The issues of one capture row as an array (empty when the row is clean)."""
    e, n = F.col("easting"), F.col("northing")
    lat, lon = F.col("latitude"), F.col("longitude")
    both_coords = e.isNotNull() & n.isNotNull()
    both_pos = lat.isNotNull() & lon.isNotNull()
    checks = [
        ("coordinate_null", e.isNull() | n.isNull()),
        ("off_grid", both_coords & (~e.between(0, GRID_MAX_EASTING) | ~n.between(0, GRID_MAX_NORTHING))),
        ("position_partial", lat.isNull() != lon.isNull()),
        ("position_off_area", both_pos & (~lat.between(AREA_OF_USE["south"], AREA_OF_USE["north"])
                                          | ~lon.between(AREA_OF_USE["west"], AREA_OF_USE["east"]))),
    ]
    return F.filter(F.array(*[F.when(cond, F.lit(name)) for name, cond in checks]), lambda x: x.isNotNull())


def capture_quality_issues(captures: DataFrame) -> DataFrame:
    """One row per (capture, issue): coordinate_null, off_grid, position_partial, position_off_area."""
    return captures.select(F.col("id").alias("capture_id"), F.explode(quality_issue_list(captures)).alias("issue"))


def quarantine_captures(captures: DataFrame, path: str) -> DataFrame:
    """Write the captures that have issues, with the list of them as ``issues``; returns what was written.

    One scan without a shuffle. Clean captures stay where they are and are not copied.
    """
    flagged = captures.withColumn("issues", quality_issue_list(captures)).where(F.size("issues") > 0)
    flagged.write.parquet(path)
    return captures.sparkSession.read.schema(flagged.schema).parquet(path)


def orphan_captures(captures: DataFrame, devices: DataFrame, groups: DataFrame) -> DataFrame:
    """Captures that reach no group, with the first broken link.

    The device references in the captures are reduced first (map-side) to the few that are
    broken, so the row-level join is against that small, counted set rather than the whole
    device table, and the captures are not shuffled.
    """
    device_link = devices.join(groups.select(F.col("id").alias("gid"), F.lit(True).alias("group_known")),
                               devices["group_id"] == F.col("gid"), "left").select(
        F.col("id").alias("device_id"), F.col("group_id"),
        F.coalesce("group_known", F.lit(False)).alias("group_known"), F.lit(True).alias("device_known"))
    referenced = captures.where(F.col("device_id").isNotNull()).select("device_id").distinct()
    reasons = referenced.join(device_link, "device_id", "left").select(
        "device_id",
        F.when(F.col("device_known").isNull(), F.lit("device_unknown"))
        .when(F.col("group_id").isNull(), F.lit("group_null"))
        .when(~F.col("group_known"), F.lit("group_unknown")).alias("reason"),
    ).where(F.col("reason").isNotNull())
    broken = join_checked(captures.select("id", "device_id"), reasons, ["device_id"], "inner")
    no_device = captures.where(F.col("device_id").isNull()).select("id", "device_id", F.lit("device_null").alias("reason"))
    return broken.select("id", "device_id", "reason").unionByName(no_device).select(
        F.col("id").alias("capture_id"), "device_id", "reason")


def orphan_devices(devices: DataFrame, groups: DataFrame) -> DataFrame:
    """Devices whose group link is null or names no group."""
    known = groups.select(F.col("id").alias("gid"), F.lit(True).alias("known"))
    joined = devices.join(known, devices["group_id"] == F.col("gid"), "left")
    reason = (F.when(F.col("group_id").isNull(), F.lit("group_null"))
              .when(F.col("known").isNull(), F.lit("group_unknown")))
    return joined.select(F.col("id").alias("device_id"), "group_id", reason.alias("reason")).where(
        F.col("reason").isNotNull())


def idle_devices(devices: DataFrame, captures: DataFrame) -> DataFrame:
    """Devices that never uploaded a capture (device ids are reduced before the anti join)."""
    used = captures.where(F.col("device_id").isNotNull()).select("device_id").distinct()
    return devices.join(used, devices["id"] == used["device_id"], "left_anti").select(
        F.col("id").alias("device_id"), "group_id")


def duplicate_group_names(groups: DataFrame) -> DataFrame:
    """Names held by two or more group ids, compared exactly."""
    return (groups.groupBy("name").agg(F.count(F.lit(1)).alias("groups"), F.min("id").alias("first_group_id"))
            .where(F.col("groups") >= 2))


def stored_position_drift(captures: DataFrame, threshold_m: float = 10.0) -> DataFrame:
    """Stored positions further than ``threshold_m`` from a fresh conversion of their coordinate."""
    considered = captures.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
                                & F.col("easting").isNotNull() & F.col("northing").isNotNull())
    fresh = reproject(considered.select("id", "easting", "northing", "latitude", "longitude")
                      .withColumnsRenamed({"latitude": "stored_lat", "longitude": "stored_lon"}),
                      latitude="fresh_latitude", longitude="fresh_longitude", finite="__finite")
    dist = haversine_m(F.col("stored_lat"), F.col("stored_lon"), F.col("fresh_latitude"), F.col("fresh_longitude"))
    return (fresh.where(F.col("__finite"))
            .select(F.col("id").alias("capture_id"), F.col("stored_lat").alias("latitude"),
                    F.col("stored_lon").alias("longitude"), "fresh_latitude", "fresh_longitude",
                    dist.alias("distance_m"))
            .where(F.col("distance_m") > F.lit(float(threshold_m))))


def _pending_with_coords(captures: DataFrame) -> DataFrame:
    return captures.where(is_pending() & F.col("easting").isNotNull() & F.col("northing").isNotNull())


def coordinate_dedup_savings(captures: DataFrame) -> DataFrame:
    """Pending rows against distinct pending coordinates: the work saved by deduplication."""
    per_key = _pending_with_coords(captures).groupBy(*KEY).agg(F.count(F.lit(1)).alias("n"))
    totals = per_key.agg(F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("pending_rows"),
                         F.count(F.lit(1)).cast("bigint").alias("pending_coordinates"))
    return totals.select(
        "pending_rows", "pending_coordinates",
        (F.col("pending_rows") - F.col("pending_coordinates")).alias("saved_conversions"),
        F.when(F.col("pending_rows") > 0,
               F.col("pending_coordinates").cast("double") / F.col("pending_rows")).alias("coordinate_ratio"),
    )


def approx_pending_coordinate_count(captures: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct pending coordinates, relative error about ``rsd``."""
    key = F.xxhash64(*KEY)
    return _pending_with_coords(captures).agg(
        F.approx_count_distinct(key, rsd).cast("double").alias("estimate"))


#: Buckets of a coordinate sketch, as a power of two: 14 gives an error of about 0.8%.
SKETCH_BITS = 14


def approx_distinct_coordinates_per_group(groups: DataFrame, devices: DataFrame, captures: DataFrame) -> DataFrame:
    """Per group, an estimate of its distinct grid positions.

    Each device's coordinates are reduced to a sketch of bounded size within the tasks that read them;
    a group's estimate comes from the union of its devices' sketches.
    """
    with_coords = captures.where(F.col("easting").isNotNull() & F.col("northing").isNotNull())
    per_device = with_coords.groupBy("device_id").agg(F.hll_sketch_agg(F.xxhash64(*KEY), F.lit(SKETCH_BITS)).alias("sketch"))
    dev = devices.where(F.col("group_id").isNotNull()).join(
        groups.select(F.col("id").alias("group_id")), "group_id", "left_semi").select(
        F.col("id").alias("device_id"), "group_id")
    return (per_device.join(dev, "device_id", "inner").groupBy("group_id")
            .agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).cast("double").alias("estimate")))


def hot_coordinates(captures: DataFrame, top: int = 20) -> DataFrame:
    """The ``top`` coordinates carrying the most captures; ties by easting, then northing."""
    per_key = (captures.where(F.col("easting").isNotNull() & F.col("northing").isNotNull())
               .groupBy(*KEY).agg(F.count(F.lit(1)).alias("captures"),
                                  F.count_distinct("device_id").alias("devices"),
                                  F.count_if(is_pending()).alias("pending")))
    ranked = per_key.orderBy(F.col("captures").desc(), "easting", "northing").limit(top)
    w = Window.orderBy(F.col("captures").desc(), "easting", "northing")
    return ranked.select(F.row_number().over(w).cast("int").alias("rank"), *KEY, "captures", "devices", "pending")


def enrichment_coverage_by_group(groups: DataFrame, devices: DataFrame, captures: DataFrame) -> DataFrame:
    """Per group: captures, positioned, pending, and distinct pending coordinates (nulls as values)."""
    pend = is_pending()
    per_dev_key = captures.groupBy("device_id", *KEY).agg(
        F.count(F.lit(1)).alias("captures"), F.count_if(pend).alias("pending"))
    dev = devices.where(F.col("group_id").isNotNull()).select(F.col("id").alias("device_id"), "group_id")
    per_group_key = (per_dev_key.join(dev, "device_id", "inner").groupBy("group_id", *KEY)
                     .agg(F.sum("captures").alias("captures"), F.sum("pending").alias("pending")))
    rollup = per_group_key.groupBy("group_id").agg(
        F.sum("captures").alias("captures"), F.sum("pending").alias("pending"),
        F.count_if(F.col("pending") > 0).alias("pending_coordinates"))
    joined = groups.select(F.col("id").alias("group_id")).join(rollup, "group_id", "left")
    c = F.coalesce(F.col("captures"), F.lit(0)).cast("bigint")
    p = F.coalesce(F.col("pending"), F.lit(0)).cast("bigint")
    return joined.select("group_id", c.alias("captures"), (c - p).alias("positioned"), p.alias("pending"),
                         F.coalesce(F.col("pending_coordinates"), F.lit(0)).cast("bigint").alias("pending_coordinates"))


def grid_square_counts(captures: DataFrame, square_m: int = 1000) -> DataFrame:
    """Captures and distinct devices per ``square_m`` grid square, inside the grid's extent."""
    e, n = F.col("easting"), F.col("northing")
    inside = e.between(0, GRID_MAX_EASTING - 1) & n.between(0, GRID_MAX_NORTHING - 1)
    return (captures.where(inside)
            .groupBy(F.floor(e / F.lit(square_m)).cast("bigint").alias("square_e"),
                     F.floor(n / F.lit(square_m)).cast("bigint").alias("square_n"))
            .agg(F.count(F.lit(1)).alias("captures"), F.count_distinct("device_id").alias("devices")))


def empty_groups(totals: DataFrame) -> DataFrame:
    """Groups of a ``group_totals`` frame with no captures (which includes no devices)."""
    return totals.where(F.col("captures") == 0)

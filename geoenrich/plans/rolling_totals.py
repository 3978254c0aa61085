"""Group totals kept up to date as the feed comes in, without recounting old captures.

A ledger folder holds, per refresh, the captures it added or repositioned and the totals of all
groups after it. A refresh finds the feed's new captures, converts their coordinates together with
those still pending, and repositions stored captures that share a converted coordinate. Only these
captures are counted: an added one raises its group's totals, one that moved out of the box is
withdrawn from the inside total. A feed applied twice adds no capture and moves none, so it changes nothing.

Layout: ``ledger/refresh=<n>/changes`` and ``ledger/refresh=<n>/totals``. A refresh counts once its totals
have Spark's ``_SUCCESS`` marker; a stopped one is started anew beside what it left.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import storage
from ..functions.bbox import LONDON, BoundingBox
from ..operators.converters import Converter, GridConverter
from ..operators.joins import join_checked
from . import enrichment
from .enrichment import ENRICHED_SCHEMA
from .feed import first_deliveries

CHANGES_SCHEMA = f"{ENRICHED_SCHEMA}, previous_latitude double, previous_longitude double, added boolean, refresh int"
TOTALS_SCHEMA = "group_id bigint, captures bigint, inside bigint"


def _finished(spark: SparkSession, ledger: str) -> list[str]:
    """Folders of the finished refreshes, in order."""
    found, number = [], 0
    while folder := next((storage.join(ledger, name) for name in storage.list_dirs(spark, ledger)
                          if name.split("-")[0] == f"refresh={number}" and storage.path_exists(spark, storage.join(ledger, name, "totals", "_SUCCESS"))), None):
        found.append(folder)
        number += 1
    return found


def _next(spark: SparkSession, ledger: str, number: int) -> str:
    return storage.next_copy(spark, storage.join(ledger, f"refresh={number}"))


def _by_group(devices: DataFrame, per_device: DataFrame) -> DataFrame:
    """Sums of ``captures`` and ``inside`` per group, from those per device."""
    links = devices.where("group_id IS NOT NULL").select(F.col("id").alias("device_id"), "group_id")
    return (per_device.join(links, "device_id").groupBy("group_id")
            .agg(F.sum("captures").alias("captures"), F.sum("inside").alias("inside")))


def read_totals(spark: SparkSession, ledger: str, refresh: int = -1) -> DataFrame:
    """The stored totals of every group with captures, after the given refresh (0: the first count)."""
    return spark.read.schema(TOTALS_SCHEMA).parquet(storage.join(_finished(spark, ledger)[refresh], "totals"))


def start(devices: DataFrame, captures: DataFrame, ledger: str, box: BoundingBox = LONDON) -> None:
    """Count all captures once, as the totals that refreshes go on from. Does nothing if that is done."""
    spark = captures.sparkSession
    if _finished(spark, ledger):
        return
    per_device = captures.groupBy("device_id").agg(F.count(F.lit(1)).alias("captures"), F.count_if(box.contains()).alias("inside"))
    folder = _next(spark, ledger, 0)
    spark.createDataFrame([], CHANGES_SCHEMA).write.parquet(storage.join(folder, "changes"))
    _by_group(devices, per_device).write.parquet(storage.join(folder, "totals"))


def current_captures(captures: DataFrame, ledger: str) -> DataFrame:
    """The captures that the ledger started from, with all refreshes applied."""
    spark = captures.sparkSession
    changes = spark.read.schema(CHANGES_SCHEMA).parquet(*[storage.join(f, "changes") for f in _finished(spark, ledger)])
    columns = [c.split()[0] for c in ENRICHED_SCHEMA.split(", ")]
    latest = changes.groupBy("id").agg(F.max_by(F.struct(*columns[1:]), "refresh").alias("c")).select("id", "c.*").checkpoint(eager=True)
    return join_checked(captures.select(*columns), latest.select("id"), ["id"], "left_anti").union(latest)


def refresh(devices: DataFrame, captures: DataFrame, uploads: DataFrame, ledger: str, converter: Converter | None = None,
            box: BoundingBox = LONDON) -> DataFrame:
    """Apply ``uploads`` to the ledger that :func:`start` made of ``captures``; returns the captures that changed.

    Parts of a feed are applied in order of arrival.
    """
    spark = captures.sparkSession
    done = _finished(spark, ledger)
    stored = current_captures(captures, ledger)
    first = first_deliveries(uploads).select(F.col("capture_id").alias("id"), "device_id", "easting", "northing")
    known = join_checked(stored.select("id"), first.select("id"), ["id"], "left_semi")
    fresh = join_checked(first, known, ["id"], "left_anti").checkpoint(eager=True)

    pending = fresh.select(*enrichment.KEY).union(enrichment.pending_captures(stored).select(*enrichment.KEY)).distinct()
    converted = enrichment.convert_keys(pending, converter or GridConverter()).where("error IS NULL")
    positions = converted.select(*enrichment.KEY, F.col("latitude").alias("to_latitude"), F.col("longitude").alias("to_longitude")).checkpoint(eager=True)
    moved = join_checked(stored, positions, enrichment.KEY).where("NOT (latitude <=> to_latitude AND longitude <=> to_longitude)")
    added = join_checked(fresh, positions, enrichment.KEY, "left").withColumns({c: F.lit(None).cast("double") for c in ("latitude", "longitude")})

    folder = _next(spark, ledger, len(done))
    (moved.withColumn("added", F.lit(False)).unionByName(added.withColumn("added", F.lit(True)))
     .select("id", "device_id", *enrichment.KEY, F.col("to_latitude").alias("latitude"), F.col("to_longitude").alias("longitude"),
             F.col("latitude").alias("previous_latitude"), F.col("longitude").alias("previous_longitude"), "added", F.lit(len(done)).alias("refresh"))
     .write.parquet(storage.join(folder, "changes")))
    changes = spark.read.schema(CHANGES_SCHEMA).parquet(storage.join(folder, "changes"))
    per_device = changes.groupBy("device_id").agg(
        F.count_if("added").alias("captures"),
        (F.count_if(box.contains()) - F.count_if(box.contains("previous_latitude", "previous_longitude"))).alias("inside"))
    totals = spark.read.schema(TOTALS_SCHEMA).parquet(storage.join(done[-1], "totals"))
    (totals.union(_by_group(devices, per_device)).groupBy("group_id").agg(F.sum("captures").alias("captures"), F.sum("inside").alias("inside"))
     .write.parquet(storage.join(folder, "totals")))
    return changes


def report_changes(groups: DataFrame, before: DataFrame, after: DataFrame) -> DataFrame:
    """Groups in the area's report by either of two stored totals, and whether each one enters it, leaves it or stays."""
    both = (before.select("group_id", F.col("captures").alias("captures_before"), F.col("inside").alias("inside_before"))
            .join(after.select("group_id", F.col("captures").alias("captures_after"), F.col("inside").alias("inside_after")), "group_id", "outer")
            .fillna(0).where("inside_before > 0 OR inside_after > 0"))
    change = F.when(F.col("inside_before") == 0, "enters").when(F.col("inside_after") == 0, "leaves").otherwise("stays")
    return groups.select(F.col("id").alias("group_id"), F.col("name").alias("group_name")).join(both, "group_id").select(
        "group_id", "group_name", "captures_before", "captures_after", "inside_before", "inside_after", change.alias("change"))

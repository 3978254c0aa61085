"""Device-group usage reports.

The central rule: the box only chooses which groups appear; device and capture totals are over
all locations, positioned or not, and idle devices count. Captures with a null or unknown
device, and devices with a null or unknown group, count for no group (plain equality joins).

Every report reads the capture table once. Captures are first reduced to one row per device
(``count`` and ``count_if(inside)``), so the large table shrinks before any join and partial
aggregation absorbs hot devices; the device and group joins then run on small inputs.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.bbox import LONDON, BoundingBox, area_problem
from ..operators.ordering import with_position
from ..operators.range_join import points_in_boxes
from ..sources import csv_report
from ..sources.csv_report import REPORT_HEADER
from ..sources.tables import require_position_columns
from .enrichment import is_pending

log = logging.getLogger(__name__)


def positioned() -> F.Column:
    return F.col("latitude").isNotNull() & F.col("longitude").isNotNull()


def device_counts(captures: DataFrame, box: BoundingBox = LONDON) -> DataFrame:
    """Per ``device_id`` (null included): ``captures``, ``positioned`` and ``inside`` counts."""
    return captures.groupBy("device_id").agg(
        F.count(F.lit(1)).alias("captures"),
        F.count_if(positioned()).alias("positioned"),
        F.count_if(box.contains()).alias("inside"),
    )


def device_capture_totals(devices: DataFrame, captures: DataFrame, box: BoundingBox = LONDON) -> DataFrame:
    """One row per device, zeros included: captures, positioned and inside-box counts."""
    counts = device_counts(captures, box)
    joined = devices.join(counts, devices["id"] == counts["device_id"], "left")
    return joined.select(
        devices["id"].alias("device_id"), devices["group_id"],
        *[F.coalesce(counts[c], F.lit(0)).cast("bigint").alias(c) for c in ("captures", "positioned", "inside")],
    )


def group_rollup(devices: DataFrame, captures: DataFrame, box: BoundingBox = LONDON) -> DataFrame:
    """Per non-null ``group_id`` of devices: devices, captures, positioned and inside counts."""
    per_device = device_capture_totals(devices, captures, box)
    return (per_device.where(F.col("group_id").isNotNull()).groupBy("group_id").agg(
        F.count(F.lit(1)).alias("devices"),
        F.sum("captures").alias("captures"),
        F.sum("positioned").alias("positioned"),
        F.sum("inside").alias("inside"),
        F.sum(F.col("positioned") - F.col("inside")).alias("outside"),
    ))


def group_totals(groups: DataFrame, devices: DataFrame, captures: DataFrame) -> DataFrame:
    """Device and capture totals for every group, 0 where there is nothing to count."""
    return _group_totals(groups, devices, captures.groupBy("device_id").agg(F.count(F.lit(1)).alias("n")))


def _group_totals(groups: DataFrame, devices: DataFrame, per_device: DataFrame) -> DataFrame:
    """Group totals from capture counts per ``device_id`` (column ``n``)."""
    joined = devices.join(per_device, devices["id"] == per_device["device_id"], "left")
    rollup = (joined.where(devices["group_id"].isNotNull()).groupBy(devices["group_id"])
              .agg(F.count(F.lit(1)).alias("devices"), F.sum(F.coalesce(per_device["n"], F.lit(0))).alias("captures")))
    out = groups.join(rollup, groups["id"] == rollup["group_id"], "left")
    return out.select(
        groups["id"].alias("group_id"), groups["name"],
        F.coalesce(rollup["devices"], F.lit(0)).cast("bigint").alias("devices"),
        F.coalesce(rollup["captures"], F.lit(0)).cast("bigint").alias("captures"),
    )


def usage_report(groups: DataFrame, devices: DataFrame, captures: DataFrame,
                 box: BoundingBox = LONDON) -> DataFrame:
    """Groups used at least once inside ``box``, with unrestricted totals, in report order.

    Columns ``group_id, group_name, devices, captures``; ordered by name (code point), then id.
    """
    require_position_columns(captures)
    rollup = group_rollup(devices, captures, box).where(F.col("inside") > 0)
    joined = groups.join(rollup, groups["id"] == rollup["group_id"], "inner")
    return joined.select(
        groups["id"].alias("group_id"), groups["name"].alias("group_name"),
        rollup["devices"].cast("bigint").alias("devices"), rollup["captures"].cast("bigint").alias("captures"),
    ).orderBy("group_name", "group_id")


def usage_report_order(groups: DataFrame, devices: DataFrame, captures: DataFrame,
                       box: BoundingBox = LONDON) -> DataFrame:
    """The report's export order as a column: ``position, group_id, name``."""
    report = usage_report(groups, devices, captures, box)
    numbered = with_position(report.select("group_id", F.col("group_name").alias("name")),
                             ["name", "group_id"], "position")
    return numbered.select(F.col("position").cast("int"), "group_id", "name")


def groups_seen_in_box(groups: DataFrame, devices: DataFrame, captures: DataFrame,
                       box: BoundingBox = LONDON) -> DataFrame:
    """Groups with at least one inside capture, and how many captures fell inside."""
    rollup = group_rollup(devices, captures, box).where(F.col("inside") > 0)
    kept = rollup.join(groups.select(F.col("id").alias("group_id")), "group_id", "left_semi")
    return kept.select("group_id", F.col("inside").cast("bigint").alias("inside_captures"))


def mixed_area_groups(groups: DataFrame, devices: DataFrame, captures: DataFrame,
                      box: BoundingBox = LONDON) -> DataFrame:
    """Groups with positioned captures both inside and outside the box."""
    rollup = group_rollup(devices, captures, box).where((F.col("inside") > 0) & (F.col("outside") > 0))
    kept = rollup.join(groups.select(F.col("id").alias("group_id")), "group_id", "left_semi")
    return kept.select("group_id", F.col("inside").cast("bigint").alias("inside_captures"),
                       F.col("outside").cast("bigint").alias("outside_captures"))


@dataclass(frozen=True)
class GateResult:
    pending_rows: int
    strict_ok: bool


class IncompleteCaptures(RuntimeError):
    """A strict report refused to run because captures still lack positions."""


def completeness_gate(captures: DataFrame, strict: bool = False) -> GateResult:
    """Count pending rows; warn, or in strict mode raise before any output is opened."""
    require_position_columns(captures)
    n = captures.agg(F.count_if(is_pending()).alias("n")).first()["n"]
    result = GateResult(pending_rows=int(n), strict_ok=n == 0)
    if n:
        if strict:
            raise IncompleteCaptures(f"{n} capture(s) still lack a position; enrich before reporting")
        log.warning("%d capture(s) still lack a position; the report may miss groups", n)
    return result


@dataclass(frozen=True)
class ExportResult:
    rows: int
    csv_path: str
    rows_path: str


def export_usage_report(report: DataFrame, output_dir: str, files: int | None = None) -> ExportResult:
    """Write the report as a new CSV version (of ``files`` files, see ``write_csv``) under ``output_dir``; returns the row count.

    The rows are stored once as Parquet (with ``group_id``) so the CSV, the count and any
    reader reuse them without reading the captures again.
    """
    spark = report.sparkSession
    version = csv_report.new_version_dir(output_dir)
    rows_path = f"{version}/rows"
    report.write.parquet(rows_path)
    rows = read_report_rows(spark, rows_path)
    csv_path = f"{version}/csv"
    n = csv_report.write_csv(rows, ["group_name", "devices", "captures"], ["group_name", "group_id"],
                             csv_path, REPORT_HEADER, files)
    return ExportResult(rows=n, csv_path=csv_path, rows_path=rows_path)


REPORT_SCHEMA = "group_id bigint, group_name string, devices bigint, captures bigint"


def read_report_rows(spark, path: str) -> DataFrame:
    """Stored report rows, in report order."""
    return spark.read.schema(REPORT_SCHEMA).parquet(path).orderBy("group_name", "group_id")


def generate_report(groups: DataFrame, devices: DataFrame, captures: DataFrame, output_dir: str,
                    box: BoundingBox = LONDON, strict: bool = False, files: int | None = None) -> ExportResult:
    """The report job: completeness gate first, then the export."""
    completeness_gate(captures, strict=strict)
    return export_usage_report(usage_report(groups, devices, captures, box), output_dir, files)


def valid_areas(areas: DataFrame) -> DataFrame:
    """Report areas usable as boxes."""
    return areas.where(area_problem().isNull())


def invalid_areas(areas: DataFrame) -> DataFrame:
    """Report areas that cannot be used as boxes, with the first rule they break."""
    return areas.select("area_id", "name", area_problem().alias("reason")).where(F.col("reason").isNotNull())


def _positions_by_device(captures: DataFrame) -> DataFrame:
    """Captures collapsed to one row per (device, stored position) with a count ``n``.

    Stationary devices repeat positions, so this is much smaller than the captures and the
    range join runs on far fewer rows.
    """
    return captures.groupBy("device_id", "latitude", "longitude").agg(F.count(F.lit(1)).alias("n"))


def _area_hits(areas: DataFrame, by_position: DataFrame, cell: float) -> DataFrame:
    boxes = valid_areas(areas).select("area_id", "north", "south", "west", "east")
    return points_in_boxes(by_position.where(positioned()), boxes, cell=cell).select("area_id", "device_id", "n")


def multi_area_usage_report(areas: DataFrame, groups: DataFrame, devices: DataFrame,
                            captures: DataFrame, cell: float = 0.1) -> DataFrame:
    """Per valid area, the groups used inside it, with unrestricted group totals."""
    by_position = _positions_by_device(captures)
    hits = _area_hits(areas, by_position, cell).select("area_id", "device_id").distinct()
    dev = devices.where(F.col("group_id").isNotNull()).select(F.col("id").alias("device_id"), "group_id")
    area_groups = hits.join(dev, "device_id", "inner").select("area_id", "group_id").distinct()
    # Totals read only device_id from the captures, a narrow second scan.
    totals = group_totals(groups, devices, captures)
    names = areas.select("area_id", F.col("name").alias("area_name"))
    return (area_groups.join(totals, "group_id", "inner").join(names, "area_id", "inner")
            .select("area_id", "area_name", "group_id", F.col("name").alias("group_name"),
                    "devices", "captures"))


def area_capture_summary(areas: DataFrame, groups: DataFrame, devices: DataFrame,
                         captures: DataFrame, cell: float = 0.1) -> DataFrame:
    """Per valid area: stored positions inside it, their distinct devices and groups."""
    hits = _area_hits(areas, _positions_by_device(captures), cell)
    per_device = hits.groupBy("area_id", "device_id").agg(F.sum("n").alias("n"))
    dev = (devices.where(F.col("group_id").isNotNull())
           .join(groups.select(F.col("id").alias("group_id")), "group_id", "left_semi")
           .select(F.col("id").alias("device_id"), "group_id"))
    with_group = per_device.join(dev, "device_id", "left")
    summary = with_group.groupBy("area_id").agg(
        F.sum("n").alias("captures"),
        F.count_distinct("device_id").alias("devices"),
        F.count_distinct("group_id").alias("groups"),
    )
    base = valid_areas(areas).select("area_id", "name")
    return base.join(summary, "area_id", "left").select(
        "area_id", "name",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("captures", "devices", "groups")],
    )

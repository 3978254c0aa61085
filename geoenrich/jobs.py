"""Named jobs over a tables folder: each takes ``(spark, folder)`` and returns a DataFrame.

``folder`` holds the tables as Parquet files (``gcp_groups``, ``gcp_devices``,
``gcp_captures``, ``capture_uploads``, ``lookup_responses``, ``report_areas``). Jobs that write
files put them in a fresh run folder under the session's ``spark.checkpoint.dir`` and return
what they wrote, read back.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from . import storage
from .functions.bbox import LONDON, BoundingBox
from .functions.bng import reproject
from .operators.converters import ArithmeticConverter, FunctionConverter, GridConverter, build_converter
from .operators.joins import join_checked
from .operators.remote_lookup import HttpLookupConverter, RecordedLookupConverter, ReplayedLookupConverter, ReplaySession
from .plans import audits, conversion_cache, enrichment, feed, lookup, neighbours, placements, position_layout, reconversion, refresh, rolling_totals, timeline, usage
from .sources import csv_report
from .streaming import feed_stream
from .sources.tables import TableSet

log = logging.getLogger(__name__)


def _tables(spark: SparkSession, folder: str) -> TableSet:
    return TableSet(spark, folder)


# ---------------------------------------------------------------- reading and the work list

def scan_captures(spark: SparkSession, folder: str) -> DataFrame:
    """The capture table in its declared schema."""
    return _tables(spark, folder).captures


def pending_captures(spark: SparkSession, folder: str) -> DataFrame:
    return enrichment.pending_captures(_tables(spark, folder).captures)


def pending_coordinates(spark: SparkSession, folder: str) -> DataFrame:
    return enrichment.pending_coordinates(_tables(spark, folder).captures)


def captures_in_box(spark: SparkSession, folder: str, box: BoundingBox = LONDON) -> DataFrame:
    return _tables(spark, folder).captures.where(box.contains())


def captures_in_box_by_position(spark: SparkSession, folder: str, box: BoundingBox = LONDON) -> DataFrame:
    """The captures in a box, read from a copy that is stored by position, whose other files are skipped."""
    captures = _tables(spark, folder).captures
    path = storage.new_run_dir(spark, "captures-by-position")
    position_layout.write_by_position(captures, path)
    return spark.read.schema(captures.schema).parquet(path).where(box.contains())


def captures_with_group(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    links = t.devices.select(F.col("id").alias("device_id"), "group_id")
    joined = join_checked(t.captures.withColumnRenamed("id", "capture_id"), links, ["device_id"], "inner")
    return joined.select("capture_id", "device_id", "group_id", "easting", "northing", "latitude", "longitude")


def devices_per_group(spark: SparkSession, folder: str) -> DataFrame:
    return _tables(spark, folder).devices.groupBy("group_id").agg(F.count(F.lit(1)).alias("devices"))


def captures_per_group(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    devices = t.devices
    per_device = t.captures.groupBy("device_id").agg(F.count(F.lit(1)).alias("n"))
    joined = devices.join(per_device, devices["id"] == per_device["device_id"], "inner")
    return joined.groupBy("group_id").agg(F.sum("n").cast("bigint").alias("captures"))


def reproject_coordinates(spark: SparkSession, folder: str) -> DataFrame:
    keys = (_tables(spark, folder).captures.where(F.col("easting").isNotNull() & F.col("northing").isNotNull())
            .select("easting", "northing").distinct())
    return reproject(keys, finite="finite")


def rejected_coordinates(spark: SparkSession, folder: str) -> DataFrame:
    return enrichment.rejected_coordinates(_tables(spark, folder).captures, GridConverter())


def completeness_gate(spark: SparkSession, folder: str, strict: bool = False) -> DataFrame:
    gate = usage.completeness_gate(_tables(spark, folder).captures, strict=strict)
    return spark.createDataFrame([(gate.pending_rows, gate.strict_ok)], "pending_rows bigint, strict_ok boolean")


# ---------------------------------------------------------------- reports

def area_usage_report(spark: SparkSession, folder: str, box: BoundingBox = LONDON,
                      strict: bool = False) -> DataFrame:
    """Gate, then export the usage report as CSV; returns the exported rows."""
    t = _tables(spark, folder)
    out = storage.new_run_dir(spark, "report")
    result = usage.generate_report(t.groups, t.devices, t.captures, out, box=box, strict=strict)
    return usage.read_report_rows(spark, result.rows_path)


def area_usage_report_box(spark: SparkSession, folder: str, north: float = LONDON.north,
                          south: float = LONDON.south, west: float = LONDON.west,
                          east: float = LONDON.east) -> DataFrame:
    box = BoundingBox(north=north, south=south, west=west, east=east)  # validated before any read
    return area_usage_report(spark, folder, box=box)


def area_usage_report_order(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return usage.usage_report_order(t.groups, t.devices, t.captures)


def group_totals(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return usage.group_totals(t.groups, t.devices, t.captures)


def empty_groups(spark: SparkSession, folder: str) -> DataFrame:
    return audits.empty_groups(group_totals(spark, folder))


def groups_seen_in_box(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return usage.groups_seen_in_box(t.groups, t.devices, t.captures)


def mixed_area_groups(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return usage.mixed_area_groups(t.groups, t.devices, t.captures)


def device_capture_totals(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return usage.device_capture_totals(t.devices, t.captures)


def invalid_report_areas(spark: SparkSession, folder: str) -> DataFrame:
    return usage.invalid_areas(_tables(spark, folder).report_areas)


def multi_area_usage_report(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return usage.multi_area_usage_report(t.report_areas, t.groups, t.devices, t.captures)


def area_capture_summary(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return usage.area_capture_summary(t.report_areas, t.groups, t.devices, t.captures)


# ---------------------------------------------------------------- audits

def capture_quality_issues(spark: SparkSession, folder: str) -> DataFrame:
    """Issues per capture; the flagged rows are also written to a quarantine table."""
    t = _tables(spark, folder)
    run = storage.new_run_dir(spark, "quality")
    flagged = audits.quarantine_captures(t.captures, storage.join(run, "quarantine"))
    return flagged.select(F.col("id").alias("capture_id"), F.explode("issues").alias("issue"))


def orphan_captures(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return audits.orphan_captures(t.captures, t.devices, t.groups)


def orphan_devices(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return audits.orphan_devices(t.devices, t.groups)


def idle_devices(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return audits.idle_devices(t.devices, t.captures)


def duplicate_group_names(spark: SparkSession, folder: str) -> DataFrame:
    return audits.duplicate_group_names(_tables(spark, folder).groups)


def stored_position_drift(spark: SparkSession, folder: str, threshold_m: float = 10.0) -> DataFrame:
    return audits.stored_position_drift(_tables(spark, folder).captures, threshold_m)


def coordinate_dedup_savings(spark: SparkSession, folder: str) -> DataFrame:
    return audits.coordinate_dedup_savings(_tables(spark, folder).captures)


def approx_pending_coordinate_count(spark: SparkSession, folder: str) -> DataFrame:
    return audits.approx_pending_coordinate_count(_tables(spark, folder).captures)


def approx_distinct_coordinates_per_group(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return audits.approx_distinct_coordinates_per_group(t.groups, t.devices, t.captures)


def hot_coordinates(spark: SparkSession, folder: str) -> DataFrame:
    return audits.hot_coordinates(_tables(spark, folder).captures)


def enrichment_coverage_by_group(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return audits.enrichment_coverage_by_group(t.groups, t.devices, t.captures)


def grid_square_counts(spark: SparkSession, folder: str) -> DataFrame:
    return audits.grid_square_counts(_tables(spark, folder).captures)


# ---------------------------------------------------------------- enrichment

def _enrich(spark: SparkSession, captures: DataFrame, converter, label: str, **kwargs):
    run = storage.new_run_dir(spark, label)
    result = enrichment.run_enrichment(
        captures, converter, output_path=storage.join(run, "enriched"), work_dir=storage.join(run, "work"),
        rejects_path=storage.join(run, "rejects"), **kwargs)
    return run, result


def enrich_captures(spark: SparkSession, folder: str) -> DataFrame:
    _, result = _enrich(spark, _tables(spark, folder).captures, GridConverter(), "enrich")
    return enrichment.read_enriched(spark, result.output_path)


def enrich_run_metrics(spark: SparkSession, folder: str) -> DataFrame:
    _, result = _enrich(spark, _tables(spark, folder).captures, GridConverter(), "enrich")
    return enrichment.metrics_frame(spark, result)


def enrich_second_run(spark: SparkSession, folder: str) -> DataFrame:
    """Enrich, then enrich the output again; returns the second run's counts."""
    _, first = _enrich(spark, _tables(spark, folder).captures, GridConverter(), "enrich")
    _, second = _enrich(spark, enrichment.read_enriched(spark, first.output_path), GridConverter(), "enrich-again")
    return enrichment.metrics_frame(spark, second)


def conversion_cache_reuse(spark: SparkSession, folder: str) -> DataFrame:
    """Two scheduled runs sharing a conversion cache: enrich the stored captures, merge the
    upload feed's new captures into the result, enrich again. Per run: distinct pending
    coordinates, successes served from the cache, successes converted, failures."""
    t = _tables(spark, folder)
    run = storage.new_run_dir(spark, "cache-reuse")
    cache_dir = storage.join(run, "cache")
    converter = GridConverter()
    runs = []
    captures = t.captures
    for step in ("first", "second"):
        if step == "second":
            merged_path = storage.join(run, "merged")
            feed.merge_uploads(captures, t.uploads, merged_path)
            captures = enrichment.read_enriched(spark, merged_path)
        done = conversion_cache.run_cached_enrichment(
            captures, converter, cache_dir, output_path=storage.join(run, step, "enriched"),
            work_dir=storage.join(run, step, "work"), rejects_path=storage.join(run, step, "rejects"))
        runs.append(done)
        captures = enrichment.read_enriched(spark, done.result.output_path)
    return conversion_cache.runs_frame(spark, runs)


def enrich_resume_after_stop(spark: SparkSession, folder: str, batches: int = 4, stop_after: int = 2) -> DataFrame:
    """Run with ``batches`` batches, stop after ``stop_after``, restart in the same work folder."""
    captures = _tables(spark, folder).captures
    run = storage.new_run_dir(spark, "enrich-resume")
    kwargs = dict(output_path=storage.join(run, "enriched"), work_dir=storage.join(run, "work"),
                  rejects_path=storage.join(run, "rejects"), batches=batches)
    stopped = enrichment.run_enrichment(captures, GridConverter(), max_batches=stop_after, **kwargs)
    if stopped.finished and stop_after < batches:
        raise RuntimeError("the first invocation should have stopped before its last batch")
    result = enrichment.run_enrichment(captures, GridConverter(), **kwargs)
    return enrichment.read_enriched(spark, result.output_path)


def enrich_with_test_converter(spark: SparkSession, folder: str) -> DataFrame:
    converter = build_converter("arithmetic")  # an unknown name fails here, before any data is read
    _, result = _enrich(spark, _tables(spark, folder).captures, converter, "enrich-test")
    return enrichment.read_enriched(spark, result.output_path)


def enrich_test_converter_metrics(spark: SparkSession, folder: str) -> DataFrame:
    _, result = _enrich(spark, _tables(spark, folder).captures, ArithmeticConverter(), "enrich-test")
    return enrichment.metrics_frame(spark, result)


def enrich_then_report(spark: SparkSession, folder: str) -> DataFrame:
    """Enrich pending captures, then export the London usage report from the result."""
    t = _tables(spark, folder)
    run, result = _enrich(spark, t.captures, GridConverter(), "enrich-report")
    enriched = enrichment.read_enriched(spark, result.output_path)
    export = usage.generate_report(t.groups, t.devices, enriched, storage.join(run, "report"))
    return usage.read_report_rows(spark, export.rows_path)


def reconvert_all_captures(spark: SparkSession, folder: str, converter: str = "bng") -> DataFrame:
    """Enrich, convert every capture afresh with the named converter, and show how the London report changes."""
    chosen = build_converter(converter)  # an unknown name fails here, before any data is read
    t = _tables(spark, folder)
    run, before = _enrich(spark, t.captures, GridConverter(), "reconvert")
    after = reconversion.reconvert(enrichment.read_enriched(spark, before.output_path), chosen,
                                   storage.join(run, "reconverted"), storage.join(run, "reconversion"))
    table = spark.read.schema(reconversion.RECONVERTED_SCHEMA).parquet(after.output_path)
    return reconversion.report_changes(t.groups, t.devices, table)


# ---------------------------------------------------------------- remote lookup

def lookup_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Resolve pending coordinates from the recorded service answers; rejects are written too."""
    t = _tables(spark, folder)
    run = storage.new_run_dir(spark, "lookup")
    outcomes = lookup.write_lookup_outcomes(t.captures, t.lookup_responses, storage.join(run, "outcomes"),
                                            storage.join(run, "rejects"))
    return outcomes.drop("error")


def enrich_via_lookup_service(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    _, result = _enrich(spark, t.captures, RecordedLookupConverter(t.lookup_responses), "enrich-lookup")
    return enrichment.read_enriched(spark, result.output_path)


def enrich_lookup_retry_rounds(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    run = storage.new_run_dir(spark, "lookup-rounds")
    result = lookup.lookup_retry_rounds(t.captures, t.lookup_responses, storage.join(run, "work"),
                                        storage.join(run, "enriched"))
    return spark.read.schema(lookup.ROUNDS_SCHEMA).parquet(result.coordinates_path)


def lookup_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Pending coordinates the recorded service could not resolve, with the last error."""
    t = _tables(spark, folder)
    return lookup.lookup_rejects(t.captures, t.lookup_responses)


def lookup_retry_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """How each attempt of the recorded lookup run went."""
    t = _tables(spark, folder)
    return lookup.lookup_retry_metrics(t.captures, t.lookup_responses)


def remote_lookup_live(spark: SparkSession, folder: str) -> DataFrame:
    """Enrich through the live HTTP client, answered by a session that replays the recorded answers."""
    t = _tables(spark, folder)
    client = HttpLookupConverter("replay://recorded", max_retries=3, pause_s=0.0,
                                 sleep=lambda s: None, session_for_batch=ReplaySession.from_batch,
                                 concurrency=int(spark.conf.get("spark.sql.shuffle.partitions")))
    _, result = _enrich(spark, t.captures, ReplayedLookupConverter(client, t.lookup_responses), "remote-lookup")
    return enrichment.read_enriched(spark, result.output_path)


def enrich_with_datum_grid(spark: SparkSession, folder: str) -> DataFrame:
    """Enrich through a datum shift grid, which is more accurate than one shift for the whole country."""
    t = _tables(spark, folder)
    _, result = _enrich(spark, t.captures, build_converter("datum-grid", shifts=t.datum_shifts), "enrich-datum-grid")
    log.info("datum grid: %s; rejects in %s", result.as_row(), result.rejects_path)
    return enrichment.read_enriched(spark, result.output_path)


def enrich_with_plugged_converter(spark: SparkSession, folder: str) -> DataFrame:
    """Enrich with a conversion of the caller's own: the datum shift grid, and one shift for the country where it has a gap."""
    t = _tables(spark, folder)
    grid = build_converter("datum-grid", shifts=t.datum_shifts)

    def best_available(keys: DataFrame) -> DataFrame:
        fine = grid.convert(keys).checkpoint(eager=True)
        rest = GridConverter().convert(fine.where("error IS NOT NULL"))
        return fine.where("error IS NULL").unionByName(rest)

    _, result = _enrich(spark, t.captures, FunctionConverter(best_available, f"best-of:{grid.identity}"), "enrich-plugged")
    return enrichment.read_enriched(spark, result.output_path)


# ---------------------------------------------------------------- places

def control_point_export(spark: SparkSession, folder: str, reach: float = placements.PLACEMENT_REACH) -> DataFrame:
    """One averaged control point for each place where a device was set up."""
    t = _tables(spark, folder)
    return placements.control_points(t.captures, t.devices, reach)


def control_point_timeline(spark: SparkSession, folder: str, reach: float = placements.PLACEMENT_REACH) -> DataFrame:
    """When and where each device stood, stay by stay."""
    t = _tables(spark, folder)
    return timeline.control_point_timeline(t.uploads, t.devices, reach)


def neighbouring_surveys(spark: SparkSession, folder: str, reach: float = placements.SITE_REACH) -> DataFrame:
    """Groups that worked close to one another, with the devices that came near the other group."""
    t = _tables(spark, folder)
    return neighbours.neighbouring_surveys(t.groups, t.devices, t.captures, reach)


def survey_site_export(spark: SparkSession, folder: str, reach: float = placements.SITE_REACH) -> DataFrame:
    """The places where each group worked, also written as CSV."""
    t = _tables(spark, folder)
    run = storage.new_run_dir(spark, "survey-sites")
    placements.survey_sites(t.groups, t.devices, t.captures, reach).write.parquet(storage.join(run, "rows"))
    sites = spark.read.schema(placements.SITES_SCHEMA).parquet(storage.join(run, "rows"))
    csv_report.write_csv(sites, sites.columns, ["group_name", "first_capture_id"], storage.join(run, "csv"), tuple(sites.columns))
    return sites


# ---------------------------------------------------------------- upload feed

def dedup_uploads(spark: SparkSession, folder: str) -> DataFrame:
    return feed.first_deliveries(_tables(spark, folder).uploads)


def late_uploads(spark: SparkSession, folder: str, lateness_s: float = 3600.0) -> DataFrame:
    return feed.late_uploads(_tables(spark, folder).uploads, lateness_s)


def upload_delay_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return feed.upload_delay_quantiles(_tables(spark, folder).uploads)


def device_daily_activity(spark: SparkSession, folder: str) -> DataFrame:
    return feed.device_daily_activity(_tables(spark, folder).uploads)


def hourly_box_activity(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return feed.hourly_box_activity(t.uploads, t.devices, t.groups)


def redelivered_captures(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return feed.redelivered_captures(t.uploads, t.captures)


def merge_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Conflicting deliveries of stored captures; also written to a quarantine table."""
    t = _tables(spark, folder)
    run = storage.new_run_dir(spark, "conflicts")
    path = storage.join(run, "quarantine")
    feed.merge_conflicts(t.captures, t.uploads).write.parquet(path)
    return spark.read.schema("capture_id bigint, received_at timestamp, which_differ string").parquet(path)


def merge_uploads_into_captures(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    run = storage.new_run_dir(spark, "merge")
    result = feed.merge_uploads(t.captures, t.uploads, storage.join(run, "merged"))
    return enrichment.read_enriched(spark, result.output_path)


def report_changes_after_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Enrich the stored captures, count them once, apply the feed to the totals, and compare both reports."""
    t = _tables(spark, folder)
    run, result = _enrich(spark, t.captures, GridConverter(), "rolling-totals")
    captures, ledger = enrichment.read_enriched(spark, result.output_path), storage.join(run, "ledger")
    rolling_totals.start(t.devices, captures, ledger)
    rolling_totals.refresh(t.devices, captures, t.uploads, ledger)
    return rolling_totals.report_changes(t.groups, rolling_totals.read_totals(spark, ledger, 0), rolling_totals.read_totals(spark, ledger))


def scheduled_refresh(spark: SparkSession, folder: str, strict: bool = False) -> DataFrame:
    t = _tables(spark, folder)
    run = storage.new_run_dir(spark, "refresh")
    result = refresh.scheduled_refresh(t.groups, t.devices, t.captures, t.uploads, run, strict=strict)
    return usage.read_report_rows(spark, result.export.rows_path)


# ---------------------------------------------------------------- streaming

def stream_merge_uploads(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    run = storage.new_run_dir(spark, "stream-merge")
    q = feed_stream.stream_merge_uploads(spark, t.path("uploads"), t.captures, storage.join(run, "out"),
                                         storage.join(run, "checkpoint"))
    q.awaitTermination()
    return feed_stream.merged_captures(spark, t.captures, storage.join(run, "out"))


def stream_enrich_uploads(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    run = storage.new_run_dir(spark, "stream-enrich")
    q = feed_stream.stream_enrich_uploads(spark, t.path("uploads"), storage.join(run, "out"),
                                          storage.join(run, "checkpoint"))
    q.awaitTermination()
    return feed_stream.enriched_uploads(spark, storage.join(run, "out"))


def stream_hourly_box_activity(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    run = storage.new_run_dir(spark, "stream-hourly")
    q = feed_stream.stream_hourly_box_activity(spark, t.path("uploads"), t.devices, t.groups,
                                               storage.join(run, "out"), storage.join(run, "checkpoint"))
    q.awaitTermination()
    return feed_stream.hourly_activity(spark, storage.join(run, "out"))

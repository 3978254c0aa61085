"""The scheduled end-to-end job: merge the feed, enrich, gate, report.

Every step writes to its own folder under ``run_dir`` and is skipped when a finished output is
already there, so a run stopped at any point is restarted with the same ``run_dir`` and redoes
only the unfinished work (enrichment also resumes inside its own batches).
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame

from .. import storage
from ..functions.bbox import LONDON, BoundingBox
from ..operators.converters import Converter, GridConverter
from . import conversion_cache, enrichment, feed, usage

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class RefreshResult:
    merged_path: str
    enrich: enrichment.EnrichResult
    gate: usage.GateResult
    export: usage.ExportResult


def enrich_and_report(groups: DataFrame, devices: DataFrame, captures: DataFrame, run_dir: str,
                      converter: Converter | None = None, box: BoundingBox = LONDON, strict: bool = False,
                      batches: int | None = None, cache_dir: str | None = None
                      ) -> tuple[enrichment.EnrichResult, usage.GateResult, usage.ExportResult]:
    """Enrich ``captures`` into ``run_dir/enriched``, then gate and export the usage report.

    With ``cache_dir``, conversions go through the cross-run cache there (see
    :mod:`.conversion_cache`): only coordinates no earlier run converted reach the converter.
    """
    spark = captures.sparkSession
    work_dir = storage.join(run_dir, "enrich-work")
    result = enrichment.finished_result(spark, work_dir)
    if result is None:
        converter = converter or GridConverter()
        paths = dict(output_path=storage.join(run_dir, "enriched"), work_dir=work_dir,
                     rejects_path=storage.join(run_dir, "rejects"), batches=batches)
        if cache_dir is None:
            result = enrichment.run_enrichment(captures, converter, **paths)
        else:
            cached = conversion_cache.run_cached_enrichment(captures, converter, cache_dir, **paths)
            log.info("cache: %d served, %d converted and added", cached.from_cache, cached.added)
            result = cached.result
        log.info("enrichment: %s", result.as_row())
    enriched = enrichment.read_enriched(spark, result.output_path)
    gate = usage.completeness_gate(enriched, strict=strict)
    report_dir = storage.join(run_dir, "report")
    export = usage.export_usage_report(usage.usage_report(groups, devices, enriched, box), report_dir)
    return result, gate, export


def scheduled_refresh(groups: DataFrame, devices: DataFrame, captures: DataFrame, uploads: DataFrame,
                      run_dir: str, converter: Converter | None = None, box: BoundingBox = LONDON,
                      strict: bool = False, batches: int | None = None, cache_dir: str | None = None) -> RefreshResult:
    """Merge the feed into the captures, enrich the merged table (through the conversion cache
    in ``cache_dir`` when given), then gate and report."""
    spark = captures.sparkSession
    merged_path = storage.finished_copy(spark, storage.join(run_dir, "merged"))
    if merged_path is None:
        merged_path = storage.next_copy(spark, storage.join(run_dir, "merged"))
        merge = feed.merge_uploads(captures, uploads, merged_path)
        log.info("merge: %d inserted, %d deliveries ignored", merge.rows_inserted, merge.deliveries_ignored)
    merged = enrichment.read_enriched(spark, merged_path)
    result, gate, export = enrich_and_report(groups, devices, merged, run_dir, converter, box, strict, batches,
                                             cache_dir)
    return RefreshResult(merged_path=merged_path, enrich=result, gate=gate, export=export)

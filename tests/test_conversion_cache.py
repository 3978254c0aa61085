"""The conversion cache: converter calls only for coordinates the cache lacks, same results."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from geoenrich.operators.converters import GridConverter
from geoenrich.plans import enrichment
from geoenrich.plans.conversion_cache import (CachedConverter, add_to_cache, read_cache,
                                              run_cached_enrichment)

from . import fixture_tables as fx
from .test_enrichment import CountingConverter

# Captures at the fixture coordinates, a null part, a repeated coordinate and one that fails.
ROWS = [(*r, None, None) for r in fx.CAPTURES] + [
    (20, 1, None, 179050, None, None), (21, 1, 541210, 179050, 1.0, 2.0), (22, 2, 111, 222, None, None),
]
LATER = [(30, 1, 541210, 179050, None, None), (31, 2, 700000, 100000, None, None),
         (32, 3, 111, 222, None, None), (33, 3, 462730, 305910, None, None)]


def _run(spark, captures, converter, cache_dir, base, name, **kwargs):
    return run_cached_enrichment(captures, converter, cache_dir, output_path=os.path.join(base, name, "out"),
                                 work_dir=os.path.join(base, name, "work"), **kwargs)


def test_second_run_converts_only_what_the_cache_lacks(spark, scratch):
    cache = os.path.join(scratch, "cache")
    counting = CountingConverter(spark, failing=[(111, 222)])
    first = _run(spark, fx.captures(spark, ROWS), counting, cache, scratch, "one")
    # Ten distinct whole coordinates are converted; the null-part key never reaches the converter.
    assert counting.calls.value == 10
    assert (first.from_cache, first.converted, first.added, first.result.coords_failed) == (0, 9, 9, 2)

    merged = enrichment.read_enriched(spark, first.result.output_path).unionByName(fx.captures(spark, LATER))
    before = counting.calls.value
    second = _run(spark, merged, counting, cache, scratch, "two")
    # (111, 222) failed before and is tried again; (700000, 100000) is new; the rest are cached.
    assert counting.calls.value - before == 2
    assert (second.from_cache, second.converted, second.added) == (2, 1, 1)
    assert second.result.coords_failed == 2

    plain = enrichment.run_enrichment(merged, counting, output_path=os.path.join(scratch, "plain", "out"),
                                      work_dir=os.path.join(scratch, "plain", "work"))
    assert sorted(spark.read.parquet(second.result.output_path).collect()) == sorted(
        spark.read.parquet(plain.output_path).collect())
    assert plain.captures_updated == second.result.captures_updated


def test_adding_the_same_conversions_twice_adds_nothing(spark, scratch):
    cache = os.path.join(scratch, "cache")
    conv = GridConverter()
    keys = fx.captures(spark).select("easting", "northing").distinct()
    done = enrichment.convert_keys(keys, conv)
    assert add_to_cache(spark, cache, conv, done) == 9
    assert add_to_cache(spark, cache, conv, done) == 0
    assert read_cache(spark, cache, conv).count() == 9
    # Another converter's cache is separate.
    assert read_cache(spark, cache, CountingConverter(spark)).count() == 0


def test_repeated_cache_rows_give_one_conversion_per_key(spark, scratch):
    conv = GridConverter()
    keys = fx.captures(spark).select("easting", "northing").distinct()
    done = enrichment.convert_keys(keys, conv).where(F.col("error").isNull())
    repeated = done.select("easting", "northing", "latitude", "longitude").unionByName(
        done.select("easting", "northing", "latitude", "longitude"))
    out = CachedConverter(conv, repeated).convert(keys)
    assert out.count() == 9
    assert sorted(out.collect()) == sorted(done.collect())


def test_stopped_cached_run_resumes_to_the_same_result(spark, scratch):
    cache = os.path.join(scratch, "cache")
    captures = fx.captures(spark, ROWS)
    stopped = _run(spark, captures, GridConverter(), cache, scratch, "r", batches=3, max_batches=1)
    assert not stopped.result.finished and read_cache(spark, cache, GridConverter()).count() == 0
    resumed = _run(spark, captures, GridConverter(), cache, scratch, "r", batches=3)
    plain = enrichment.run_enrichment(captures, GridConverter(), output_path=os.path.join(scratch, "p", "out"),
                                      work_dir=os.path.join(scratch, "p", "work"))
    assert sorted(spark.read.parquet(resumed.result.output_path).collect()) == sorted(
        spark.read.parquet(plain.output_path).collect())
    assert resumed.added == plain.coords_processed


def test_cached_scheduled_refresh_reports_the_same(spark, data_root, scratch):
    from geoenrich.plans import refresh, usage
    from geoenrich.sources.tables import TableSet

    t = TableSet(spark, os.path.join(data_root, "odd"))
    cache = os.path.join(scratch, "cache")
    plain = refresh.scheduled_refresh(t.groups, t.devices, t.captures, t.uploads, os.path.join(scratch, "plain"))
    first = refresh.scheduled_refresh(t.groups, t.devices, t.captures, t.uploads, os.path.join(scratch, "c1"),
                                      cache_dir=cache)
    cached_keys = read_cache(spark, cache, GridConverter()).count()
    assert cached_keys == plain.enrich.coords_processed
    # A second scheduled run over the first one's output takes its successes from the cache.
    again = refresh.scheduled_refresh(t.groups, t.devices, enrichment.read_enriched(spark, first.merged_path),
                                      t.uploads, os.path.join(scratch, "c2"), cache_dir=cache)
    assert read_cache(spark, cache, GridConverter()).count() == cached_keys
    for result in (first, again):
        assert usage.read_report_rows(spark, result.export.rows_path).collect() == \
            usage.read_report_rows(spark, plain.export.rows_path).collect()
    assert again.enrich.coords_processed == plain.enrich.coords_processed

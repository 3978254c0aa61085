from __future__ import annotations

import math
import os
import subprocess
import sys

import pytest
from pyspark.sql import functions as F

from geoenrich.operators.converters import (ArithmeticPoint, FunctionConverter, GridConverter, PythonConverter,
                                            build_converter)
from geoenrich.plans import enrichment
from geoenrich.plans.enrichment import CheckpointMismatch, EnrichmentFailed, run_enrichment
from geoenrich.sources.tables import MissingColumns, add_position_columns, conform_captures, read_captures

from . import fixture_tables as fx


class CountingConverter(PythonConverter):
    """The arithmetic converter, counting its calls with an accumulator; optional failing keys."""

    def __init__(self, spark, failing=(), modulus=None):
        calls = spark.sparkContext.accumulator(0)
        failing = set(failing)

        class Point:
            def convert(self, e, n):
                calls.add(1)
                if (e, n) in failing or (modulus and (e + n) % modulus == 0):
                    raise ValueError("refused")
                return e / 1e6, n / 1e6

        super().__init__(Point, identity=f"counting-{sorted(failing)}-{modulus}")
        self.calls = calls


def _run(spark, captures, converter, scratch, name="run", **kwargs):
    return run_enrichment(captures, converter, output_path=os.path.join(scratch, name, "out"),
                          work_dir=os.path.join(scratch, name, "work"), **kwargs)


def _rows(spark, path):
    return {r.id: r for r in spark.read.parquet(path).collect()}


def test_add_position_columns_is_idempotent(spark):
    raw = fx.raw_captures(spark)
    once, changed = add_position_columns(raw)
    twice, changed_again = add_position_columns(once)
    assert changed and not changed_again
    assert twice.columns == ["id", "device_id", "easting", "northing", "latitude", "longitude"]
    assert twice.schema["latitude"].dataType.simpleString() == "double"


def test_pending_work_list_and_missing_count(spark):
    caps = fx.captures(spark)
    assert enrichment.pending_coordinates(caps).count() == 9
    assert enrichment.missing_count(caps) == 13


def test_keyed_update_fills_every_row_of_a_coordinate(spark):
    caps = fx.captures(spark)
    ok = spark.createDataFrame([(541210, 179050, 51.5, -0.1)],
                               "easting bigint, northing bigint, latitude double, longitude double")
    updated = enrichment.apply_positions(caps, ok)
    assert updated.where("__matched").count() == 3
    assert enrichment.missing_count(updated.drop("__matched")) == 10


def test_full_run_then_second_run(spark, scratch):
    converter = CountingConverter(spark)
    result = _run(spark, fx.raw_captures(spark), converter, scratch, "first")
    assert (result.coords_processed, result.captures_updated, result.coords_failed) == (9, 13, 0)
    assert converter.calls.value == 9
    out = spark.read.parquet(result.output_path)
    assert enrichment.missing_count(out) == 0
    again = CountingConverter(spark)
    second = _run(spark, out, again, scratch, "second")
    assert (second.coords_processed, second.captures_updated, second.coords_failed) == (0, 0, 0)
    assert again.calls.value == 0
    assert sorted(spark.read.parquet(second.output_path).collect()) == sorted(out.collect())


def test_failing_coordinate_is_isolated_and_retried_later(spark, scratch):
    result = _run(spark, fx.captures(spark), CountingConverter(spark, failing={(462730, 305910)}), scratch, "a")
    assert (result.coords_processed, result.captures_updated, result.coords_failed) == (8, 11, 1)
    assert not result.succeeded
    out = spark.read.parquet(result.output_path)
    assert enrichment.missing_count(out) == 2
    rejects = spark.read.parquet(result.rejects_path).collect()
    assert [(r.easting, r.northing, r.pending_rows) for r in rejects] == [(462730, 305910, 2)]
    healed = _run(spark, out, CountingConverter(spark), scratch, "b")
    assert (healed.coords_processed, healed.captures_updated, healed.coords_failed) == (1, 2, 0)


def test_strict_run_raises_after_writing_successes(spark, scratch):
    with pytest.raises(EnrichmentFailed) as err:
        _run(spark, fx.captures(spark), CountingConverter(spark, failing={(462730, 305910)}), scratch, strict=True)
    assert spark.read.parquet(err.value.result.output_path).where("latitude IS NOT NULL").count() == 11


def test_partial_position_is_pending_and_both_values_rewritten(spark, scratch):
    rows = [(1, 1, 541210, 179050, 9.0, None), (2, 1, 541395, 179480, 1.0, 2.0)]
    result = _run(spark, fx.captures(spark, rows), CountingConverter(spark), scratch)
    out = _rows(spark, result.output_path)
    assert (out[1].latitude, out[1].longitude) == (0.54121, 0.17905)
    assert (out[2].latitude, out[2].longitude) == (1.0, 2.0)
    assert (result.coords_processed, result.captures_updated) == (1, 1)


def test_filled_row_sharing_a_pending_coordinate_is_overwritten(spark, scratch):
    rows = [(1, 1, 541210, 179050, 1.0, 1.0), (2, 1, 541210, 179050, None, None)]
    result = _run(spark, fx.captures(spark, rows), CountingConverter(spark), scratch)
    assert (result.coords_processed, result.captures_updated, result.coords_failed) == (1, 2, 0)
    assert {(r.latitude, r.longitude) for r in _rows(spark, result.output_path).values()} == {(0.54121, 0.17905)}


def test_null_coordinate_fails_without_a_call(spark, scratch):
    rows = [(1, 1, None, 179050, None, None), (2, 1, None, 179050, None, None), (3, 1, 541210, 179050, None, None)]
    converter = CountingConverter(spark)
    result = _run(spark, fx.captures(spark, rows), converter, scratch)
    assert (result.coords_processed, result.captures_updated, result.coords_failed) == (1, 1, 1)
    assert converter.calls.value == 1
    rejects = spark.read.parquet(result.rejects_path).collect()
    assert [(r.reason, r.pending_rows) for r in rejects] == [("null coordinate", 2)]


def test_nan_or_infinite_results_are_failures(spark, scratch):
    class Bad:
        def convert(self, e, n):
            return (math.nan, 1.0) if e == 1 else (math.inf, 1.0)

    rows = [(1, 1, 1, 1, None, None), (2, 1, 2, 2, None, None)]
    result = _run(spark, fx.captures(spark, rows), PythonConverter(Bad, "bad"), scratch)
    assert (result.coords_processed, result.coords_failed) == (0, 2)
    assert enrichment.missing_count(spark.read.parquet(result.output_path)) == 2


def test_grid_converter_rejects_absurd_coordinates(spark, scratch):
    rows = [(1, 1, 541210, 179050, None, None), (2, 1, 3_000_000_000, 5, None, None)]
    result = _run(spark, fx.captures(spark, rows), GridConverter(), scratch)
    assert (result.coords_processed, result.coords_failed) == (1, 1)
    assert [r.reason for r in spark.read.parquet(result.rejects_path).collect()] == ["not finite"]


def test_empty_table_still_gets_columns(spark, scratch):
    empty = fx.raw_captures(spark, [])
    result = _run(spark, empty, CountingConverter(spark), scratch)
    assert (result.coords_processed, result.captures_updated, result.coords_failed) == (0, 0, 0)
    assert "latitude" in spark.read.parquet(result.output_path).columns


def test_resume_skips_finished_batches_and_matches_one_shot(spark, scratch):
    caps = fx.captures(spark)
    one_shot = _run(spark, caps, CountingConverter(spark), scratch, "whole")
    first = CountingConverter(spark)
    stopped = _run(spark, caps, first, scratch, "resumed", batches=3, max_batches=1)
    assert not stopped.finished
    before = first.calls.value
    rest = CountingConverter(spark)
    done = _run(spark, caps, rest, scratch, "resumed", batches=3)
    assert before + rest.calls.value == 9
    assert sorted(spark.read.parquet(done.output_path).collect()) == sorted(
        spark.read.parquet(one_shot.output_path).collect())
    assert (done.coords_processed, done.captures_updated, done.coords_failed) == (9, 13, 0)


def test_batch_count_does_not_change_the_result(spark, scratch):
    caps = fx.captures(spark)
    outs = [_run(spark, caps, GridConverter(), scratch, f"b{b}", batches=b) for b in (1, 2, 5)]
    tables = [sorted(spark.read.parquet(o.output_path).collect()) for o in outs]
    assert tables[0] == tables[1] == tables[2]


def test_progress_for_another_converter_or_batch_count_is_refused(spark, scratch):
    caps = fx.captures(spark)
    _run(spark, caps, CountingConverter(spark), scratch, "x", batches=2, max_batches=1)
    with pytest.raises(CheckpointMismatch):
        _run(spark, caps, GridConverter(), scratch, "x", batches=2)
    with pytest.raises(CheckpointMismatch):
        _run(spark, caps, CountingConverter(spark), scratch, "x", batches=3)


def test_output_may_not_overlap_input(spark, scratch):
    path = os.path.join(scratch, "caps")
    fx.captures(spark).write.parquet(path)
    caps = spark.read.parquet(path)
    with pytest.raises(ValueError):
        run_enrichment(caps, GridConverter(), output_path=path, work_dir=os.path.join(scratch, "w"))
    with pytest.raises(ValueError):
        run_enrichment(caps, GridConverter(), output_path=os.path.join(path, "inner"),
                       work_dir=os.path.join(scratch, "w2"))


def test_named_converters(spark):
    assert build_converter("bng").identity == GridConverter.identity
    with pytest.raises(ValueError):
        build_converter("nope")
    assert ArithmeticPoint().convert(541210, 179051) == (0.54121, 0.179051)
    with pytest.raises(ValueError):
        ArithmeticPoint().convert(-11, 0)


def test_function_converter_plugs_any_dataframe_function(spark, scratch):
    def fixed(keys):
        return keys.select("easting", "northing", F.lit(1.0).alias("latitude"), F.lit(2.0).alias("longitude"),
                           F.lit(None).cast("string").alias("error"))

    result = _run(spark, fx.captures(spark), FunctionConverter(fixed, "fixed"), scratch)
    assert result.captures_updated == 13


def test_scan_truncates_fractional_coordinates_and_requires_columns(spark, scratch):
    path = os.path.join(scratch, "frac")
    spark.createDataFrame([(1, 1, 541210.7, 179050.2, None, None)],
                          "id bigint, device_id bigint, easting double, northing double, latitude double, "
                          "longitude double").write.parquet(path)
    (row,) = read_captures(spark, path).collect()
    assert (row.easting, row.northing) == (541210, 179050)
    with pytest.raises(MissingColumns):
        conform_captures(spark.createDataFrame([(1, 2)], "id bigint, easting bigint"))
    csv_path = os.path.join(scratch, "frac_csv")
    spark.createDataFrame([("1", "1", "541210.7", "-179050.9")], "a string, b string, c string, d string") \
        .toDF("id", "device_id", "easting", "northing").write.option("header", True).csv(csv_path)
    (row,) = read_captures(spark, csv_path, fmt="csv", header="true").collect()
    assert (row.easting, row.northing) == (541210, -179050)


def test_csv_columns_are_found_by_name(spark, scratch):
    path = os.path.join(scratch, "swapped")
    table = spark.createDataFrame([(179050, 541210, 61, 101)], "northing long, easting long, device_id long, id long")
    table.write.option("header", True).csv(path)
    (row,) = read_captures(spark, path, fmt="csv", header="true").collect()
    assert (row.id, row.device_id, row.easting, row.northing) == (101, 61, 541210, 179050)
    table.drop("id").write.option("header", True).csv(path + "-no-id")
    with pytest.raises(MissingColumns):
        read_captures(spark, path + "-no-id", fmt="csv", header="true")


def test_broadcast_and_sort_merge_updates_agree(spark, scratch):
    caps = fx.captures(spark)
    small = _run(spark, caps, GridConverter(), scratch, "bc")
    large = _run(spark, caps, GridConverter(), scratch, "smj", max_broadcast_conversions=0)
    assert sorted(spark.read.parquet(small.output_path).collect()) == sorted(
        spark.read.parquet(large.output_path).collect())
    ok = spark.createDataFrame([(541210, 179050, 1.0, 2.0)],
                               "easting bigint, northing bigint, latitude double, longitude double")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plans = [enrichment.apply_positions(caps, ok, broadcast=b)._jdf.queryExecution().executedPlan().toString() for b in (True, False)]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert "SortMergeJoin" not in plans[0] and "SortMergeJoin" in plans[1]


RESUME = """
import sys
from pyspark.sql import SparkSession
from geoenrich.operators.converters import GridConverter
from geoenrich.plans.enrichment import run_enrichment
spark = SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false").getOrCreate()
captures, out, work = sys.argv[1:]
print("counts", run_enrichment(spark.read.parquet(captures), GridConverter(), out, work, batches=3).as_row())
"""


def test_another_process_finishes_a_stopped_run(spark, scratch):
    captures, out, work = (os.path.join(scratch, x) for x in ("captures", "out", "work"))
    fx.captures(spark).write.parquet(captures)
    assert not run_enrichment(spark.read.parquet(captures), GridConverter(), out, work, batches=3, max_batches=1).finished
    done = subprocess.run([sys.executable, "-c", RESUME, captures, out, work], capture_output=True, text=True, cwd=os.getcwd(),
                          env={**os.environ, "PYTHONPATH": os.pathsep.join(sys.path)}, timeout=300)
    assert "'coords_processed': 9, 'captures_updated': 13, 'coords_failed': 0" in done.stdout, done.stderr[-2000:]
    assert enrichment.missing_count(spark.read.parquet(out)) == 0


def test_progress_for_a_replaced_input_is_refused(spark, scratch):
    captures, out, work = (os.path.join(scratch, x) for x in ("captures", "out", "work"))
    fx.captures(spark).coalesce(1).write.parquet(captures)
    run_enrichment(spark.read.parquet(captures), GridConverter(), out, work, batches=2, max_batches=1)
    fx.captures(spark, [(1, 1, 5, 5, None, None)]).coalesce(1).write.mode("overwrite").parquet(captures)
    with pytest.raises(CheckpointMismatch):
        run_enrichment(spark.read.parquet(captures), GridConverter(), out, work, batches=2)


@pytest.mark.parametrize("lost", ["result.json", "rejects/_SUCCESS", "../out/_SUCCESS"])
def test_a_stop_after_any_write_can_be_resumed(spark, scratch, lost):
    captures = fx.captures(spark, [(1, 1, 541210, 179050, None, None), (2, 1, None, 5, None, None)])
    done = _run(spark, captures, GridConverter(), scratch)
    work = os.path.join(scratch, "run", "work")
    os.remove(os.path.join(work, "result.json"))
    if lost != "result.json":
        os.remove(os.path.join(work, lost))
    again = _run(spark, captures, GridConverter(), scratch)
    assert again.as_row() == done.as_row() == {"coords_processed": 1, "captures_updated": 1, "coords_failed": 1}
    assert _rows(spark, again.output_path) == _rows(spark, done.output_path)
    assert _run(spark, captures, GridConverter(), scratch) == again


def test_json_without_its_ids_is_refused(spark, scratch):
    fx.raw_captures(spark).drop("id").write.json(f"{scratch}/no-id")
    with pytest.raises(MissingColumns, match="id"):
        read_captures(spark, f"{scratch}/no-id", "json")
    fx.captures(spark, [(7, None, None, 5, None, None), (8, 1, 6, 5, 1.0, 2.0)]).coalesce(1).write.json(f"{scratch}/fine")
    assert sorted(tuple(r) for r in read_captures(spark, f"{scratch}/fine", "json").collect()) == [(7, None, None, 5, None, None), (8, 1, 6, 5, 1.0, 2.0)]

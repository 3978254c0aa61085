"""Hot-key splitting in shuffle joins: the split join must equal the plain join, row for row."""

from __future__ import annotations

from hypothesis import HealthCheck, Phase, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from geoenrich.operators.joins import hot_keys, join_checked, salted_join
from geoenrich.plans import enrichment

# One coordinate carries a third of the rows; a few rows have a null part or a repeated id.
HOT = (541210, 179050)


def _skewed_captures(spark):
    rows = [(i, 1, *HOT, None, None) for i in range(1, 301)]
    rows += [(300 + i, 2 + i % 7, 400000 + i % 50, 400000 + i % 13, None, None) for i in range(1, 551)]
    rows += [(900 + i, 9, None, 180000 + i % 3, None, None) for i in range(1, 41)]
    rows += [(950 + i, 9, 541210, None, None, None) for i in range(1, 6)]
    rows += [(1, 1, *HOT, None, None), (2000, 3, *HOT, 51.0, -0.1), (2001, 3, 400001, 400001, 40.0, 1.0)]
    return spark.createDataFrame(rows, "id bigint, device_id bigint, easting bigint, northing bigint, "
                                       "latitude double, longitude double")


def _conversions(spark):
    rows = [(*HOT, 51.505, -0.075)] + [(400000 + i, 400000 + j, 52.0 + i / 100, -1.0 - j / 100)
                                       for i in range(0, 50, 2) for j in range(13)]
    return spark.createDataFrame(rows, "easting bigint, northing bigint, latitude double, longitude double")


def test_hot_keys_counts_pieces(spark):
    caps = _skewed_captures(spark)
    hot = {(r.easting, r.northing): r["__pieces"] for r in hot_keys(caps, enrichment.KEY, piece_rows=7).collect()}
    assert hot[HOT] == 44  # 302 rows in pieces of at most 7
    assert all(e is not None and n is not None for e, n in hot)  # null parts are spread, not listed


def test_hot_keys_beyond_one_broadcast_are_split_too(spark):
    caps, ok = _skewed_captures(spark), _conversions(spark)
    hot = hot_keys(caps, enrichment.KEY, piece_rows=1)
    assert hot.count() == 2
    split = salted_join(caps.drop("latitude", "longitude"), ok, enrichment.KEY, "left", hot, per_broadcast=1)
    plain = caps.drop("latitude", "longitude").join(ok, enrichment.KEY, "left")
    assert split.columns == plain.columns
    assert sorted(split.collect(), key=repr) == sorted(plain.collect(), key=repr)


def test_split_update_equals_broadcast_update(spark):
    caps, ok = _skewed_captures(spark), _conversions(spark)
    plain = enrichment.apply_positions(caps, ok, broadcast=True)
    split = enrichment.apply_positions(caps, ok, broadcast=False, piece_rows=7)
    assert split.columns == plain.columns
    assert sorted(split.collect()) == sorted(plain.collect())
    converted = {(r.easting, r.northing) for r in ok.collect()}
    expected = sum((r.easting, r.northing) in converted for r in caps.collect())
    assert split.where(F.col("__matched")).count() == expected


def test_hot_rows_are_spread_over_tasks(spark):
    caps, ok = _skewed_captures(spark), _conversions(spark)
    hot = hot_keys(caps, enrichment.KEY, piece_rows=7)
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        joined = salted_join(caps, ok, enrichment.KEY, "left", hot)
        per_task = joined.where((F.col("easting") == HOT[0]) & (F.col("northing") == HOT[1])) \
            .groupBy(F.spark_partition_id().alias("p")).count().collect()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert len(per_task) > 1
    plan = joined._jdf.queryExecution().executedPlan().toString()
    assert "__salt" in plan and "BroadcastHashJoin" in plan


def test_join_checked_shuffle_path_equals_plain_join(spark):
    caps = _skewed_captures(spark).select("id", "device_id", "easting")
    devices = spark.createDataFrame([(d, 10 + d % 3) for d in range(1, 9)] + [(1, 99)],
                                    "device_id bigint, group_id bigint")
    for how in ("inner", "left", "left_semi", "left_anti"):
        split = join_checked(caps, devices, ["device_id"], how, max_broadcast_rows=0, piece_rows=5)
        plain = caps.join(devices, ["device_id"], how)
        assert split.columns == plain.columns, how
        assert sorted(split.collect()) == sorted(plain.collect()), how


@settings(max_examples=5, deadline=None, phases=[Phase.explicit, Phase.reuse, Phase.generate],
          suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(keys=st.lists(st.one_of(st.none(), st.integers(0, 4)), min_size=1, max_size=60),
       small_keys=st.lists(st.one_of(st.none(), st.integers(0, 6)), max_size=10),
       piece_rows=st.integers(1, 9))
def test_split_join_matches_plain_join_on_any_keys(spark, keys, small_keys, piece_rows):
    big = spark.createDataFrame([(i, k) for i, k in enumerate(keys)], "id bigint, k bigint")
    small = spark.createDataFrame([(k, j) for j, k in enumerate(small_keys)], "k bigint, v bigint")
    hot = hot_keys(big, ["k"], piece_rows)
    for how in ("inner", "left", "left_semi", "left_anti"):
        assert sorted(salted_join(big, small, ["k"], how, hot).collect(), key=repr) == sorted(
            big.join(small, ["k"], how).collect(), key=repr), how


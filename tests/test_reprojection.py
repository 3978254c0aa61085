from __future__ import annotations

import math

import pytest

from geoenrich.functions.bng import reproject


def _convert(spark, pairs, **kwargs):
    df = spark.createDataFrame(pairs, "easting double, northing double")
    return reproject(df, **kwargs).collect()


def _dms(d, m, s):
    return d + m / 60 + s / 3600


def test_grid_projection_matches_ordnance_survey_worked_example(spark):
    # Published example: E 651409.903, N 313177.270 is 52°39'27.2531"N, 1°43'4.5177"E on OSGB36.
    (row,) = _convert(spark, [(651409.903, 313177.270)], datum="OSGB36")
    assert row.latitude == pytest.approx(_dms(52, 39, 27.2531), abs=1e-7)
    assert row.longitude == pytest.approx(_dms(1, 43, 4.5177), abs=1e-7)


def test_true_origin_of_the_grid(spark):
    # The grid is laid out from 49°N 2°W on OSGB36, at 400 km east and 100 km south of its false origin.
    (row,) = _convert(spark, [(400000.0, -100000.0)], datum="OSGB36")
    assert (row.latitude, row.longitude) == (pytest.approx(49, abs=1e-7), pytest.approx(-2, abs=1e-7))


def test_regression_values(spark):
    expected = {
        (411870, 587340): (55.180214, -1.81515),
        (412015, 587105): (55.178098, -1.812883),
        (462730, 305910): (52.647308, -1.074261),
        (470005, 311150): (52.693518, -0.96564),
        (523460, 191220): (51.606291, -0.218597),
        (541210, 179050): (51.492767, 0.032675),
        (541395, 179480): (51.496585, 0.03551),
    }
    rows = _convert(spark, [(float(e), float(n)) for e, n in expected])
    for r in rows:
        lat, lon = expected[(int(r.easting), int(r.northing))]
        assert round(r.latitude, 6) == lat and round(r.longitude, 6) == lon


def test_null_and_absurd_inputs(spark):
    rows = _convert(spark, [(None, 5.0), (1e9, 5.0)], finite="finite")
    assert rows[0].latitude is None and rows[0].finite is False
    assert rows[1].latitude is None and rows[1].finite is False
    plain = _convert(spark, [(1e9, 5.0)])
    assert math.isnan(plain[0].latitude) or math.isnan(plain[0].longitude)


def test_plan_has_no_python_and_stays_small_under_a_filter(spark):
    df = spark.range(1000).selectExpr("541000 + id AS easting", "179000 + id AS northing")
    filtered = reproject(df).where("latitude BETWEEN 51.2868 AND 51.6919 AND longitude > -0.5104")
    plan = filtered._jdf.queryExecution().optimizedPlan().toString()
    physical = filtered._jdf.queryExecution().executedPlan().toString()
    assert len(plan) < 20000
    assert "Python" not in physical and "ArrowEval" not in physical
    assert filtered.count() > 0


def test_existing_position_columns_are_replaced(spark):
    df = spark.createDataFrame([(541210, 179050, 0.0, 0.0)],
                               "easting bigint, northing bigint, latitude double, longitude double")
    (row,) = reproject(df).collect()
    assert row.latitude == pytest.approx(51.492767, abs=1e-6)

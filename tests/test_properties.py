"""Property tests on random small inputs built here (Spark per example, so few examples)."""

from __future__ import annotations

import csv
import glob
import io
import os
import uuid

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from geoenrich.functions.bbox import BoundingBox
from geoenrich.plans import usage
from geoenrich.sources.csv_report import write_csv

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))

names = st.text(alphabet=st.sampled_from(list('aZ ,"\r\n\t#=é漢x')), max_size=12)


@SETTINGS
@given(st.lists(names, min_size=0, max_size=8))
def test_csv_matches_the_standard_library_writer(spark, tmp_path_factory, values):
    rows = [(i, v) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "k bigint, v string")
    path = os.path.join(str(tmp_path_factory.mktemp("csv")), uuid.uuid4().hex)
    write_csv(df, ["v", "k"], ["k"], path, ("V", "K"))
    text = "".join(open(p, newline="", encoding="utf-8").read() for p in sorted(glob.glob(f"{path}/part-*")))
    buf = io.StringIO(newline="")
    writer = csv.writer(buf, lineterminator="\r\n")
    writer.writerow(["V", "K"])
    for k, v in rows:
        writer.writerow([v, k])
    assert text == buf.getvalue()


LONDON_POINT = (51.5, -0.1)
AWAY_POINT = (53.5, -2.0)

captures_st = st.lists(st.tuples(st.one_of(st.none(), st.integers(1, 7)),
                                 st.sampled_from([LONDON_POINT, AWAY_POINT, (None, None), (51.5, None)])),
                       max_size=25)
devices_st = st.lists(st.one_of(st.none(), st.integers(1, 5)), min_size=1, max_size=6)


@SETTINGS
@given(captures_st, devices_st)
def test_report_equals_brute_force(spark, caps, device_groups):
    groups = [(g, f"g{g % 3}") for g in (1, 2, 3, 4)]
    devices = [(i + 1, g) for i, g in enumerate(device_groups)]
    rows = [(i, d, 1, 1, lat, lon) for i, (d, (lat, lon)) in enumerate(caps)]
    box = BoundingBox(north=51.6919, south=51.2868, west=-0.5104, east=0.3340)
    got = [(r.group_id, r.group_name, r.devices, r.captures) for r in usage.usage_report(
        spark.createDataFrame(groups, "id bigint, name string"),
        spark.createDataFrame(devices, "id bigint, group_id bigint"),
        spark.createDataFrame(rows, "id bigint, device_id bigint, easting bigint, northing bigint, "
                                    "latitude double, longitude double"), box).collect()]
    group_of = dict(devices)
    known = {g for g, _ in groups}
    used = {group_of.get(d) for _, d, _, _, lat, lon in rows
            if d in group_of and lat is not None and lon is not None
            and box.south <= lat <= box.north and box.west <= lon <= box.east}
    expected = []
    for g, name in sorted(groups, key=lambda x: (x[1], x[0])):
        if g in used and g in known:
            n_dev = sum(1 for _, gg in devices if gg == g)
            n_cap = sum(1 for _, d, *_ in rows if d in group_of and group_of[d] == g)
            expected.append((g, name, n_dev, n_cap))
    assert got == expected

"""Points in boxes: the grid join finds exactly the pairs that comparing everything would."""

from __future__ import annotations

import random

from geoenrich.operators.range_join import points_in_boxes


def test_boxes_of_all_sizes_meet_exactly_their_points(spark):
    rng = random.Random(5)
    boxes = [(1, 90.0, -90.0, -180.0, 180.0), (2, 51.6, 51.5, -0.2, -0.1), (3, 400.0, -400.0, 0.0, 0.05), (4, 52.0, 44.0, -8.0, 2.0)]
    for k in range(5, 40):
        south, west, width = rng.uniform(40, 60), rng.uniform(-10, 10), 10 ** rng.uniform(-3, 1.5)
        boxes.append((k, south + width, south, west, west + width * rng.uniform(0.1, 3)))
    points = [(k, rng.uniform(40, 60), rng.uniform(-10, 10)) for k in range(300)]
    points += [(300, 51.5, -0.2), (301, 51.6, -0.1), (302, None, 1.0), (303, 90.0, 180.0), (304, 200.0, 0.01), (305, -90.0, -180.0)]
    found = points_in_boxes(spark.createDataFrame(points, "p int, latitude double, longitude double"),
                            spark.createDataFrame(boxes, "b int, north double, south double, west double, east double"))
    expected = sorted((p, b) for p, lat, lon in points for b, n, s, w, e in boxes if lat is not None and s <= lat <= n and w <= lon <= e)
    assert sorted((r.p, r.b) for r in found.select("p", "b").collect()) == expected


def test_no_boxes_meet_no_points(spark):
    found = points_in_boxes(spark.createDataFrame([(1.0, 2.0)], "latitude double, longitude double"),
                            spark.createDataFrame([], "north double, south double, west double, east double"))
    assert found.count() == 0

"""The small hand-built dataset most tests use. Names, coordinates and positions are made up.

A place shared by devices of two groups and one without a group, a device that travels, one that never
uploads, and two groups whose names differ only in case:

| group | name              | devices           | captures inside London | elsewhere |
|-------|-------------------|-------------------|------------------------|-----------|
| 21    | Quarry haul road  | 63                | 0                      | 1         |
| 22    | Tower crane bases | none              | 0                      | 0         |
| 23    | tower crane bases | 64                | 2                      | 1         |
| 25    | Flood bank        | 65 (idle), 66     | 0                      | 5         |
| 28    | Riverside arches  | 61, 62            | 2                      | 1         |
| none  |                   | 67                | 1                      | 0         |
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

GROUPS = [(21, "Quarry haul road"), (22, "Tower crane bases"), (23, "tower crane bases"), (25, "Flood bank"), (28, "Riverside arches")]
DEVICES = [(61, 28), (62, 28), (63, 21), (64, 23), (65, 25), (66, 25), (67, None)]
# Stand-in positions for report tests, not conversions.
STUB_POSITIONS = {
    (541210, 179050): (51.49, 0.03), (541395, 179480): (51.50, 0.04), (523460, 191221): (51.61, -0.22),
    (411870, 587340): (55.2, -1.8), (412015, 587105): (55.1, -1.7), (462730, 305910): (52.6, -1.1),
    (470005, 311150): (52.7, -0.9), (470410, 311820): (52.71, -0.89), (471030, 312280): (52.72, -0.88),
}
# (id, device, easting, northing)
CAPTURES = [
    (101, 64, 541210, 179050), (102, 61, 541210, 179050), (103, 67, 541210, 179050),
    (104, 64, 541395, 179480), (105, 64, 411870, 587340), (106, 61, 411870, 587340), (107, 62, 523460, 191221),
    (108, 66, 462730, 305910), (109, 66, 462730, 305910), (110, 66, 470005, 311150), (111, 66, 470410, 311820), (112, 66, 471030, 312280),
    (113, 63, 412015, 587105),
]


def groups(spark: SparkSession, rows=None) -> DataFrame:
    return spark.createDataFrame(rows if rows is not None else GROUPS, "id bigint, name string")


def devices(spark: SparkSession, rows=None) -> DataFrame:
    return spark.createDataFrame(rows if rows is not None else DEVICES, "id bigint, group_id bigint")


def raw_captures(spark: SparkSession, rows=None) -> DataFrame:
    """Captures without position columns, as before any enrichment."""
    return spark.createDataFrame(rows if rows is not None else CAPTURES,
                                 "id bigint, device_id bigint, easting bigint, northing bigint")


def captures(spark: SparkSession, rows=None) -> DataFrame:
    """Captures with null position columns."""
    rows = rows if rows is not None else [(*r, None, None) for r in CAPTURES]
    return spark.createDataFrame(rows, "id bigint, device_id bigint, easting bigint, northing bigint, "
                                       "latitude double, longitude double")


def stub_positioned(spark: SparkSession) -> DataFrame:
    rows = [(*r, *STUB_POSITIONS[(r[2], r[3])]) for r in CAPTURES]
    return captures(spark, rows)

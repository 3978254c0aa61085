"""Changing the converter: every capture is converted afresh, and the report's changes are shown.

The new table keeps each capture's previous position beside the new one, so the comparison is one
scan of it that reduces to a row per device, not a join of two capture tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.bbox import LONDON, BoundingBox
from ..operators.converters import Converter
from .enrichment import ENRICHED_SCHEMA, EnrichResult, run_enrichment

PREVIOUS = {"latitude": "previous_latitude", "longitude": "previous_longitude"}
RECONVERTED_SCHEMA = f"{ENRICHED_SCHEMA}, previous_latitude double, previous_longitude double"
#: Degrees by which a position must change to count as moved: a tenth of a millimetre.
MOVED_DEGREES = 1e-9


def reconvert(captures: DataFrame, converter: Converter, output_path: str, work_dir: str, **options) -> EnrichResult:
    """Write ``captures`` with every position converted afresh, and the previous ones beside them.

    Resumable like any enrichment run, whose ``options`` it takes. Captures whose coordinate fails
    keep their position; the failed coordinates are in the rejects table.
    """
    kept = captures.withColumns({new: F.col(old) for old, new in PREVIOUS.items()})
    return run_enrichment(kept, converter, output_path, work_dir, afresh=True, **options)


def report_changes(groups: DataFrame, devices: DataFrame, reconverted: DataFrame, box: BoundingBox = LONDON) -> DataFrame:
    """Groups with captures inside ``box`` before or after a reconversion, and what changed for them.

    ``change`` says whether the group enters the area's report, leaves it or stays.
    """
    lat, lon = F.col("latitude"), F.col("longitude")
    old_lat, old_lon = (F.col(c) for c in PREVIOUS.values())
    moved = ((F.abs(lat - old_lat) > MOVED_DEGREES) | (F.abs(lon - old_lon) > MOVED_DEGREES)
             | (lat.isNull() != old_lat.isNull()) | (lon.isNull() != old_lon.isNull()))
    counts = {"inside_before": box.contains(*PREVIOUS.values()), "inside_after": box.contains(), "repositioned": moved}
    per_device = reconverted.groupBy("device_id").agg(*[F.count_if(test).alias(c) for c, test in counts.items()])
    links = devices.select(F.col("id").alias("device_id"), "group_id")
    per_group = (per_device.join(links, "device_id").groupBy("group_id")
                 .agg(*[F.sum(c).alias(c) for c in counts])
                 .where((F.col("inside_before") > 0) | (F.col("inside_after") > 0)))
    change = (F.when(F.col("inside_before") == 0, F.lit("enters")).when(F.col("inside_after") == 0, F.lit("leaves"))
              .otherwise(F.lit("stays")))
    return (groups.select(F.col("id").alias("group_id"), F.col("name").alias("group_name")).join(per_group, "group_id")
            .select("group_id", "group_name", *counts, change.alias("change")))

"""Global row positions (1, 2, ...) in a sort order, computed without a single-task window.

``row_number()`` over an unpartitioned window pulls every row into one task. Instead the rows
are range-partitioned and sorted, stored once (a reliable checkpoint, so both passes below see
the same partitions), counted per partition, and each row's position is its partition's offset
plus its index inside the partition. Only one small row per partition is broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_LOW_BITS = (1 << 33) - 1


def with_position(df: DataFrame, order_by: list[str], name: str = "position",
                  partitions: int | None = None) -> DataFrame:
    """Add ``name``: the 1-based rank of each row in ``order_by`` order (ties broken arbitrarily;
    pass a unique last key for a stable order)."""
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = df.repartitionByRange(n, *order_by).sortWithinPartitions(*order_by).checkpoint(eager=True)
    indexed = ordered.withColumns({
        "__pid": F.spark_partition_id(),
        "__idx": F.monotonically_increasing_id().bitwiseAND(F.lit(_LOW_BITS)),
    })
    sizes = indexed.groupBy("__pid").agg(F.count(F.lit(1)).alias("__n"))
    offsets = sizes.select(
        "__pid",
        (F.sum("__n").over(Window.orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1))).alias("__off"),
    ).fillna(0, subset=["__off"])
    out = indexed.join(F.broadcast(offsets), "__pid", "inner")
    return out.select(*df.columns, (F.col("__off") + F.col("__idx") + 1).alias(name)).drop("__pid", "__idx", "__off")

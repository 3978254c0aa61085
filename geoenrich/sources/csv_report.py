"""The CSV export of the usage report.

The file follows the common spreadsheet dialect: UTF-8, CRLF line ends, a header line even
when there are no rows, fields quoted only when they hold a comma, a double quote or a line
break, and inner double quotes doubled. Spark's CSV writer trims, escapes and quotes
differently, so each line is built with built-in string functions and written as text.

Output is never written over: every export goes to a new version folder under the output
folder, and :func:`latest_version` finds the newest. Pruning old versions is left to the owner
of the folder.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import storage

#: Rows of a CSV file, about: longer reports are written as several files, in parallel.
ROWS_PER_FILE = 1_000_000

REPORT_HEADER = ("Group Name", "AeroPoints", "Captures")


def csv_field(c: Column) -> Column:
    """One field of a CSV line: quoted, with quotes doubled, only when it needs it."""
    return (F.when(c.rlike('[,"\r\n]'), F.concat(F.lit('"'), F.regexp_replace(c, '"', '""'), F.lit('"')))
            .otherwise(c))


def _header_line(names: tuple[str, ...]) -> str:
    out = []
    for n in names:
        if any(ch in n for ch in ',"\r\n'):
            n = '"' + n.replace('"', '""') + '"'
        out.append(n)
    return ",".join(out)


def new_version_dir(output_dir: str) -> str:
    stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return storage.join(output_dir, f"version={stamp}-{uuid.uuid4().hex[:8]}")


def latest_version(spark: SparkSession, output_dir: str) -> str | None:
    """The newest finished export under ``output_dir``, or None."""
    names = [n for n in storage.list_dirs(spark, output_dir) if n.startswith("version=")]
    for name in sorted(names, reverse=True):
        if storage.path_exists(spark, storage.join(output_dir, name, "csv", "_SUCCESS")):
            return storage.join(output_dir, name)
    return None


def write_csv(rows: DataFrame, columns: list[str], order_by: list[str], path: str,
              header: tuple[str, ...], files: int | None = None) -> int:
    """Write ``columns`` of ``rows`` as CSV under ``path``, in ``order_by`` order; returns the row count.

    The rows are range-partitioned on the sort keys into at most ``files`` ordered part files, each
    written and sorted by a task of its own, with the header first in the first file. By default the number
    of files follows the report's size: one for each ROWS_PER_FILE rows. The header is written even
    when ``rows`` is empty. ``order_by`` should end in a unique key so the order is total.
    """
    spark = rows.sparkSession
    n_rows = rows.count()
    files = files or 1 + n_rows // ROWS_PER_FILE
    line = F.concat_ws(",", *[csv_field(F.col(c).cast("string")) for c in columns])
    keys = [f"__k{i}" for i in range(len(order_by))]
    body = rows.select(F.lit(1).alias("__part"), *[F.col(c).alias(k) for c, k in zip(order_by, keys)],
                       line.alias("value"))
    head_schema = ", ".join(["__part int"] + [f"{k} {rows.schema[c].dataType.simpleString()}"
                                               for c, k in zip(order_by, keys)] + ["value string"])
    head = spark.createDataFrame([(0, *([None] * len(order_by)), _header_line(header))], head_schema)
    order = ["__part", *keys]
    ordered = head.unionByName(body).repartitionByRange(files, *order).sortWithinPartitions(*order)
    ordered.select("value").write.option("lineSep", "\r\n").text(path)
    return n_rows

"""Typed readers for the capture data model, and additive schema evolution.

The data model is a one-to-many chain, group -> device -> capture:

* groups   ``id bigint not null, name string not null`` (names need not be unique)
* devices  ``id bigint not null, group_id bigint``
* captures ``id bigint not null, device_id bigint, easting bigint, northing bigint,
  latitude double, longitude double`` (positions are filled in by enrichment)

Two more tables feed the jobs: the raw upload feed and the recorded answers of a remote
conversion service. Readers always conform a source to the declared schema: columns are
selected by name and cast, so a later step never sees a type the plan did not expect.
Coordinates that arrive as fractional numbers are truncated toward zero once, here, so the
work list and the keyed update use the same whole-metre key.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

GROUP_SCHEMA = T.StructType([
    T.StructField("id", T.LongType(), False),
    T.StructField("name", T.StringType(), False),
])

DEVICE_SCHEMA = T.StructType([
    T.StructField("id", T.LongType(), False),
    T.StructField("group_id", T.LongType(), True),
])

CAPTURE_SCHEMA = T.StructType([
    T.StructField("id", T.LongType(), False),
    T.StructField("device_id", T.LongType(), True),
    T.StructField("easting", T.LongType(), True),
    T.StructField("northing", T.LongType(), True),
    T.StructField("latitude", T.DoubleType(), True),
    T.StructField("longitude", T.DoubleType(), True),
])

UPLOAD_SCHEMA = T.StructType([
    T.StructField("capture_id", T.LongType(), False),
    T.StructField("device_id", T.LongType(), True),
    T.StructField("easting", T.LongType(), True),
    T.StructField("northing", T.LongType(), True),
    T.StructField("captured_at", T.TimestampType(), False),
    T.StructField("received_at", T.TimestampType(), False),
])

LOOKUP_RESPONSE_SCHEMA = T.StructType([
    T.StructField("response_id", T.LongType(), False),
    T.StructField("easting", T.LongType(), False),
    T.StructField("northing", T.LongType(), False),
    T.StructField("attempt", T.IntegerType(), False),
    T.StructField("http_status", T.IntegerType(), False),
    T.StructField("body", T.StringType(), False),
])

AREA_SCHEMA = T.StructType([
    T.StructField("area_id", T.LongType(), False),
    T.StructField("name", T.StringType(), False),
    T.StructField("north", T.DoubleType(), True),
    T.StructField("south", T.DoubleType(), True),
    T.StructField("west", T.DoubleType(), True),
    T.StructField("east", T.DoubleType(), True),
])

SHIFT_SCHEMA = T.StructType([
    T.StructField("easting", T.LongType(), False),
    T.StructField("northing", T.LongType(), False),
    T.StructField("shift_east", T.DoubleType(), True),
    T.StructField("shift_north", T.DoubleType(), True),
])

POSITION_COLUMNS = ("latitude", "longitude")
COORDINATE_COLUMNS = ("easting", "northing")

# File names of the tables inside a tables folder.
TABLE_FILES = {
    "groups": "gcp_groups.parquet",
    "devices": "gcp_devices.parquet",
    "captures": "gcp_captures.parquet",
    "uploads": "capture_uploads.parquet",
    "lookup_responses": "lookup_responses.parquet",
    "report_areas": "report_areas.parquet",
    "datum_shifts": "datum_shifts.parquet",
}


class MissingColumns(ValueError):
    """A source lacks columns that the data model requires."""


def _whole_metres(c: Column, source_type: T.DataType) -> Column:
    """Cast a coordinate to bigint, dropping any fraction toward zero."""
    if isinstance(source_type, (T.LongType, T.IntegerType, T.ShortType, T.ByteType)):
        return c.cast("bigint")
    # Fractional, decimal or text sources: parse as double, then truncate toward zero.
    as_double = c.try_cast("double") if isinstance(source_type, T.StringType) else c.cast("double")
    return F.when(F.isnan(as_double), F.lit(None)).otherwise(as_double.try_cast("bigint"))


def conform(df: DataFrame, schema: T.StructType, *, optional: tuple[str, ...] = (),
            whole_metres: tuple[str, ...] = ()) -> DataFrame:
    """Select and cast ``df`` to ``schema`` by column name.

    Columns named in ``optional`` may be absent and are then left out; any other absent column
    raises :class:`MissingColumns`. Columns named in ``whole_metres`` are truncated to bigint.
    """
    present = {f.name: f.dataType for f in df.schema.fields}
    missing = [f.name for f in schema.fields if f.name not in present and f.name not in optional]
    if missing:
        raise MissingColumns(f"source lacks required column(s): {', '.join(missing)}")
    cols = []
    for f in schema.fields:
        if f.name not in present:
            continue
        if f.name in whole_metres:
            cols.append(_whole_metres(F.col(f.name), present[f.name]).alias(f.name))
        elif present[f.name] == f.dataType:
            cols.append(F.col(f.name))
        else:
            cols.append(F.col(f.name).cast(f.dataType).alias(f.name))
    return df.select(*cols)


def _require_in_first_record(spark: SparkSession, path: str, names: list[str], options: dict[str, str]) -> None:
    """Columns that are never null must stand in a JSON source's first record: a schema would read them as null.

    Other columns may be absent there, as writers leave out nulls.
    """
    if str(options.get("multiLine", "")).lower() == "true":
        text = spark.read.text(path, wholetext=True)
    else:
        text = spark.read.text(path).where("trim(value) <> ''")
    first = text.select(F.regexp_replace("value", r"^\s*\[", "").alias("value")).first()
    found = first and spark.range(1).select(F.json_object_keys(F.lit(first.value))).first()[0]
    if missing := [n for n in names if n not in (found or names)]:
        raise MissingColumns(f"source lacks required column(s): {', '.join(missing)}")


def read_source(spark: SparkSession, path: str, fmt: str = "parquet",
                schema: T.StructType | None = None, **options: str) -> DataFrame:
    """Read any Spark source. Text formats need ``schema``: nothing is ever inferred."""
    reader = spark.read.format(fmt).options(**options)
    if fmt in ("csv", "json", "text") and schema is None:
        raise ValueError(f"reading {fmt} needs an explicit schema")
    if fmt == "csv" and str(options.get("header", "")).lower() == "true":
        # With a schema, Spark would match columns by position. Without one it takes the header's names, as strings.
        named = reader.load(path)
        return named.select(*(F.col(f"`{f.name}`").try_cast(f.dataType).alias(f.name) for f in schema if f.name in named.columns))
    if fmt == "json":
        _require_in_first_record(spark, path, [f.name for f in schema if not f.nullable], options)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path)


def conform_captures(df: DataFrame) -> DataFrame:
    """Captures in the declared schema; position columns are kept only when present."""
    return conform(df, CAPTURE_SCHEMA, optional=POSITION_COLUMNS, whole_metres=COORDINATE_COLUMNS)


def read_captures(spark: SparkSession, path: str, fmt: str = "parquet", **options: str) -> DataFrame:
    """Read a capture table. Fails clearly when id, device_id, easting or northing is absent."""
    schema = None
    if fmt in ("csv", "json"):
        # Coordinates may carry fractions in text sources; read them as doubles and truncate.
        schema = T.StructType([
            T.StructField(f.name, T.DoubleType() if f.name in COORDINATE_COLUMNS else f.dataType, f.nullable)
            for f in CAPTURE_SCHEMA.fields
        ])
    return conform_captures(read_source(spark, path, fmt, schema, **options))


def read_groups(spark: SparkSession, path: str, fmt: str = "parquet", **options: str) -> DataFrame:
    return conform(read_source(spark, path, fmt, GROUP_SCHEMA if fmt != "parquet" else None, **options),
                   GROUP_SCHEMA)


def read_devices(spark: SparkSession, path: str, fmt: str = "parquet", **options: str) -> DataFrame:
    return conform(read_source(spark, path, fmt, DEVICE_SCHEMA if fmt != "parquet" else None, **options),
                   DEVICE_SCHEMA)


def read_uploads(spark: SparkSession, path: str, fmt: str = "parquet", **options: str) -> DataFrame:
    return conform(read_source(spark, path, fmt, UPLOAD_SCHEMA if fmt != "parquet" else None, **options),
                   UPLOAD_SCHEMA, whole_metres=COORDINATE_COLUMNS)


def read_lookup_responses(spark: SparkSession, path: str, fmt: str = "parquet", **options: str) -> DataFrame:
    return conform(read_source(spark, path, fmt, LOOKUP_RESPONSE_SCHEMA if fmt != "parquet" else None,
                               **options), LOOKUP_RESPONSE_SCHEMA)


def read_report_areas(spark: SparkSession, path: str, fmt: str = "parquet", **options: str) -> DataFrame:
    return conform(read_source(spark, path, fmt, AREA_SCHEMA if fmt != "parquet" else None, **options),
                   AREA_SCHEMA)


def read_datum_shifts(spark: SparkSession, path: str, fmt: str = "parquet", **options: str) -> DataFrame:
    return conform(read_source(spark, path, fmt, SHIFT_SCHEMA if fmt != "parquet" else None, **options),
                   SHIFT_SCHEMA)


def add_position_columns(df: DataFrame) -> tuple[DataFrame, bool]:
    """Add ``latitude`` and ``longitude`` as null doubles where absent.

    Existing columns keep their values, so applying it twice gives the same table. Returns the
    table and whether the schema changed.
    """
    absent = [c for c in POSITION_COLUMNS if c not in df.columns]
    if not absent:
        return df, False
    return df.withColumns({c: F.lit(None).cast("double") for c in absent}), True


def require_position_columns(df: DataFrame) -> None:
    """Raise a clear error when a capture table was never enriched."""
    absent = [c for c in POSITION_COLUMNS if c not in df.columns]
    if absent:
        raise MissingColumns(
            f"capture table has no {' or '.join(absent)} column; run enrichment first"
        )


@dataclass(frozen=True)
class TableSet:
    """The tables of one dataset, read lazily from a folder of Parquet files."""

    spark: SparkSession
    folder: str

    def _path(self, key: str) -> str:
        return f"{self.folder.rstrip('/')}/{TABLE_FILES[key]}"

    @property
    def groups(self) -> DataFrame:
        return read_groups(self.spark, self._path("groups"))

    @property
    def devices(self) -> DataFrame:
        return read_devices(self.spark, self._path("devices"))

    @property
    def captures(self) -> DataFrame:
        return read_captures(self.spark, self._path("captures"))

    @property
    def uploads(self) -> DataFrame:
        return read_uploads(self.spark, self._path("uploads"))

    @property
    def lookup_responses(self) -> DataFrame:
        return read_lookup_responses(self.spark, self._path("lookup_responses"))

    @property
    def report_areas(self) -> DataFrame:
        return read_report_areas(self.spark, self._path("report_areas"))

    @property
    def datum_shifts(self) -> DataFrame:
        return read_datum_shifts(self.spark, self._path("datum_shifts"))

    def path(self, key: str) -> str:
        return self._path(key)

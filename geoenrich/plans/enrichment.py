"""Incremental, resumable enrichment of captures with WGS84 positions.

A capture is *pending* while its latitude or longitude is null. One run:

1. adds the position columns if the table has none yet;
2. collects the distinct pending coordinates (nulls equal nulls), with how many pending rows
   share each, and stores this work list once, split into batches by a hash of the key;
3. converts each batch and stores the result, failures included, in its own folder. A
   coordinate with a null part fails without being converted; a success that is null, NaN or
   infinite becomes a failure;
4. writes the rejects table (failed coordinates, reason, pending rows);
5. writes the enriched table to a new location with one join: every row whose coordinate
   converted gets both new values, even a row that already had a position (the new value wins).

Progress is durable batch by batch. A run stopped part way is restarted with the same work
folder, input, converter and batch count, and redoes only unfinished batches. Nothing is ever
written over the input or over an earlier attempt: each attempt writes a fresh folder and a
folder counts only once Spark's commit marker (``_SUCCESS``) is in it.
"""

from __future__ import annotations

import json
import logging
import posixpath
import uuid
from dataclasses import asdict, dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from .. import storage
from ..operators.converters import COORDINATE_KEY, Converter, finite_or_error
from ..operators.joins import DEFAULT_PIECE_ROWS, hot_keys, salted_join
from ..sources.tables import add_position_columns, require_position_columns

log = logging.getLogger(__name__)

KEY = COORDINATE_KEY

# Schema of the stored conversions, so empty outputs read back too.
CONVERSIONS_SCHEMA = ("easting bigint, northing bigint, latitude double, longitude double, error string, "
                      "pending_rows bigint")
ENRICHED_SCHEMA = ("id bigint, device_id bigint, easting bigint, northing bigint, latitude double, "
                   "longitude double")


def is_pending() -> Column:
    """A row still needs a position while either position column is null (NaN is not null)."""
    return F.col("latitude").isNull() | F.col("longitude").isNull()


def pending_captures(captures: DataFrame) -> DataFrame:
    """Rows that still need a position, all columns unchanged."""
    return captures.where(is_pending())


def key_of(converter: Converter) -> list[str]:
    """The capture columns that make a coordinate for ``converter``."""
    return getattr(converter, "key", KEY)


def pending_coordinates(captures: DataFrame, key: list[str] = KEY) -> DataFrame:
    """The work list: distinct ``(easting, northing)`` of pending rows with ``pending_rows``.

    A null part is a value of its own. Partial aggregation collapses repeated coordinates,
    including a stationary device's hot key, before the shuffle.
    """
    return _coordinates(pending_captures(captures), key)


def _coordinates(captures: DataFrame, key: list[str]) -> DataFrame:
    return captures.groupBy(*key).agg(F.count(F.lit(1)).alias("pending_rows"))


def missing_count(captures: DataFrame) -> int:
    """Number of pending rows (rows, not coordinates); one action."""
    require_position_columns(captures)
    return captures.agg(F.count_if(is_pending()).alias("n")).first()["n"]


def narrowed(converter: Converter, part: Column) -> Converter:
    """``converter`` with only the rows of its own tables that ``part``, a condition on the coordinate, holds for."""
    return converter.narrowed(part) if hasattr(converter, "narrowed") else converter


def convert_keys(keys: DataFrame, converter: Converter) -> DataFrame:
    """Convert distinct keys; keys with a null part fail as ``null coordinate`` unconverted.

    Output: the converter's key, ``latitude, longitude, error`` and any other columns of ``keys``.
    """
    key = key_of(converter)
    extra = [c for c in keys.columns if c not in key]
    null_part = reduce(or_, [F.col(c).isNull() for c in key])
    whole = keys.where(~null_part)
    if hasattr(converter, "convert_rows"):
        converted = finite_or_error(converter.convert_rows(whole))
    else:
        converted = finite_or_error(converter.convert(whole.select(*key)))
        if extra:
            converted = converted.join(whole, key, "inner")
    nulls = keys.where(null_part).select(
        *key, F.lit(None).cast("double").alias("latitude"), F.lit(None).cast("double").alias("longitude"),
        F.lit("null coordinate").alias("error"), *extra)
    return converted.select(*key, "latitude", "longitude", "error", *extra).unionByName(nulls)


def apply_positions(captures: DataFrame, converted_ok: DataFrame,
                    matched: str = "__matched", broadcast: bool | None = None,
                    piece_rows: int = DEFAULT_PIECE_ROWS, key: list[str] = KEY) -> DataFrame:
    """The keyed update: rows whose coordinate converted take both new values.

    ``converted_ok`` must hold one row per key. Plain equality, so a null part never matches.
    Adds the boolean column ``matched``; callers count or drop it. ``broadcast=True`` ships the
    conversions to every task (the captures are then never shuffled); ``None`` leaves the choice
    to the planner. ``False`` shuffles both sides: the coordinates of more than ``piece_rows``
    captures are found first (one pass over the key columns, run at once) and their rows are
    split into pieces of at most that size, so a stationary device's coordinate does not land
    in one task.
    """
    right = converted_ok.select(
        *key, F.col("latitude").alias("__new_lat"), F.col("longitude").alias("__new_lon"),
        F.lit(True).alias(matched))
    cols = [c for c in captures.columns]
    if broadcast is False:
        joined = salted_join(captures, right, key, "left", hot_keys(captures, key, piece_rows))
    else:
        joined = captures.join(F.broadcast(right) if broadcast else right, key, "left")
    hit = F.coalesce(F.col(matched), F.lit(False))
    out = []
    for c in cols:
        if c == "latitude":
            out.append(F.when(hit, F.col("__new_lat")).otherwise(F.col("latitude")).alias("latitude"))
        elif c == "longitude":
            out.append(F.when(hit, F.col("__new_lon")).otherwise(F.col("longitude")).alias("longitude"))
        else:
            out.append(F.col(c))
    return joined.select(*out, hit.alias(matched))


@dataclass(frozen=True)
class EnrichResult:
    """Counts of one run. ``finished`` is false when the run stopped before its last batch."""

    coords_processed: int
    captures_updated: int
    coords_failed: int
    finished: bool = True
    output_path: str | None = None
    rejects_path: str | None = None

    @property
    def succeeded(self) -> bool:
        """True when the run finished and no coordinate failed."""
        return self.finished and self.coords_failed == 0

    def as_row(self) -> dict:
        return {"coords_processed": self.coords_processed, "captures_updated": self.captures_updated,
                "coords_failed": self.coords_failed}


class CheckpointMismatch(RuntimeError):
    """A work folder holds progress recorded for another input, converter or batch count."""


class EnrichmentFailed(RuntimeError):
    """Raised by strict runs when some coordinates failed; successes are already written."""

    def __init__(self, result: EnrichResult) -> None:
        super().__init__(f"{result.coords_failed} coordinate(s) failed; see {result.rejects_path}")
        self.result = result


def _refuse_overlap(captures: DataFrame, output_path: str) -> None:
    for f in captures.inputFiles():
        folder = posixpath.dirname(f)
        # A folder with a commit marker or several parts is a table; a lone file's neighbours are not its own.
        table = folder if posixpath.basename(f).startswith("part-") else f
        if storage.is_within(f, output_path) or storage.is_within(output_path, table):
            raise ValueError(f"output {output_path} would overlap the input {table}")


def _finished_attempt(spark: SparkSession, folder: str) -> str | None:
    for name in storage.list_dirs(spark, folder):
        if name.startswith("attempt=") and storage.path_exists(spark, storage.join(folder, name, "_SUCCESS")):
            return storage.join(folder, name)
    return None


def _new_attempt(folder: str) -> str:
    return storage.join(folder, f"attempt={uuid.uuid4().hex}")


def _check_manifest(spark: SparkSession, work_dir: str, manifest: dict) -> bool:
    """Whether ``work_dir`` already holds progress of this very run; an error if it holds another's."""
    path = storage.join(work_dir, "manifest.json")
    found = storage.read_text(spark, path)
    if found is None:
        storage.write_text(spark, path, json.dumps(manifest, sort_keys=True))
        return False
    recorded = json.loads(found)
    if recorded != manifest:
        diff = sorted(k for k in set(recorded) | set(manifest) if recorded.get(k) != manifest.get(k))
        raise CheckpointMismatch(f"{work_dir} holds progress for another {', '.join(diff)}")
    return True


def finished_result(spark: SparkSession, work_dir: str) -> EnrichResult | None:
    """The stored result of a run that came to its end, or None."""
    found = storage.read_text(spark, storage.join(work_dir, "result.json"))
    return found and EnrichResult(**json.loads(found))


# Converted coordinates up to this many rows (about 40 bytes each in a hash table) are broadcast
# to the keyed update; beyond it the update is a sort-merge join.
MAX_BROADCAST_CONVERSIONS = 2_000_000
# Coordinates that a batch converts, unless the caller sets the number of batches: what a stop can lose.
COORDINATES_PER_BATCH = 1_000_000


def run_enrichment(captures: DataFrame, converter: Converter, output_path: str, work_dir: str,
                   rejects_path: str | None = None, batches: int | None = None,
                   max_batches: int | None = None, strict: bool = False,
                   max_broadcast_conversions: int = MAX_BROADCAST_CONVERSIONS,
                   piece_rows: int = DEFAULT_PIECE_ROWS, afresh: bool = False) -> EnrichResult:
    """Enrich ``captures`` and write the result to ``output_path`` (which must not exist).

    ``work_dir`` holds the durable progress; reuse it, in this or another session, to resume a
    stopped run. A run that was stopped while it wrote ``output_path`` writes beside it when it is
    resumed: the result says where. A finished run only returns its result again. ``batches``
    (at least 1) splits the work list by key hash; by default a batch has about
    ``COORDINATES_PER_BATCH`` coordinates. ``max_batches`` stops this invocation after
    that many newly converted batches, leaving the rest for a restart. With ``strict``, raise
    :class:`EnrichmentFailed` after writing when any coordinate failed. Beyond
    ``max_broadcast_conversions`` converted coordinates the update is a shuffle join whose hot
    coordinates are split into pieces of ``piece_rows`` rows (see :func:`apply_positions`).
    With ``afresh`` every capture counts as pending: all coordinates are converted, as after a
    change of converter, and only those that fail keep the positions they had.
    """
    if batches is not None and batches < 1:
        raise ValueError("batches must be at least 1")
    spark = captures.sparkSession
    _refuse_overlap(captures, output_path)
    captures, _ = add_position_columns(captures)
    key = key_of(converter)
    keys_schema = ", ".join(f"{c} {captures.schema[c].dataType.simpleString()}" for c in key)
    conversions_schema = f"{keys_schema}, latitude double, longitude double, error string, pending_rows bigint"
    rejects_path = rejects_path or storage.join(work_dir, "rejects")
    resumed = _check_manifest(spark, work_dir, {
        "input": storage.fingerprint(captures), "converter": converter.identity, "batches": batches, "output": output_path,
        **({"afresh": True} if afresh else {}),
    })
    if resumed and (result := finished_result(spark, work_dir)):
        return result
    if not resumed and storage.path_exists(spark, output_path):
        raise FileExistsError(f"output {output_path} exists")

    # The captures are scanned once for the work list; conversion and counts read the stored list.
    keys_dir = storage.join(work_dir, "keys")
    keys_path = _finished_attempt(spark, keys_dir)
    if keys_path is None:
        keys_path = _new_attempt(keys_dir)
        (_coordinates(captures, key) if afresh else pending_coordinates(captures, key)).write.parquet(keys_path)
    keys = spark.read.schema(f"{keys_schema}, pending_rows bigint").parquet(keys_path)
    if batches is None:
        batches = 1 + keys.count() // COORDINATES_PER_BATCH

    converted_paths = []
    newly_done = 0
    for b in range(batches):
        batch_dir = storage.join(work_dir, "conversions", f"batch={b}")
        done = _finished_attempt(spark, batch_dir)
        if done is None:
            if max_batches is not None and newly_done >= max_batches:
                log.info("stopping after %d new batch(es); %s resumes the rest", newly_done, work_dir)
                return EnrichResult(0, 0, 0, finished=False)
            done = _new_attempt(batch_dir)
            # A converter's tables may be as large as the captures: no batch may shuffle the others' rows again.
            part = F.pmod(F.xxhash64(*[F.col(c).cast(captures.schema[c].dataType) for c in key]), F.lit(batches)) == b
            convert_keys(keys.where(part), narrowed(converter, part)).write.parquet(done)
            newly_done += 1
            log.info("batch %d of %d converted", b + 1, batches)
        converted_paths.append(done)

    conversions = spark.read.schema(conversions_schema).parquet(*converted_paths)
    counts = conversions.agg(F.count_if(F.col("error").isNull()).alias("ok"),
                             F.count_if(F.col("error").isNotNull()).alias("failed")).first()
    rejects = storage.finished_copy(spark, rejects_path)
    if rejects is None:
        rejects = storage.next_copy(spark, rejects_path)
        (conversions.where(F.col("error").isNotNull()).select(*key, F.col("error").alias("reason"), "pending_rows")
         .write.parquet(rejects))

    ok = conversions.where(F.col("error").isNull()).select(*key, "latitude", "longitude")
    enriched = apply_positions(captures, ok, broadcast=counts["ok"] <= max_broadcast_conversions,
                               piece_rows=piece_rows, key=key)
    written = storage.finished_copy(spark, output_path)
    if written is None:
        written = storage.next_copy(spark, output_path)
        updated = Observation("captures_updated")
        (enriched.observe(updated, F.count_if(F.col("__matched")).alias("n"))
         .drop("__matched").write.parquet(written))
        n_updated = updated.get["n"]
    else:  # stopped between this write and the result's: only the count is missing
        n_updated = enriched.where("__matched").count()
    result = EnrichResult(
        coords_processed=int(counts["ok"]), captures_updated=int(n_updated),
        coords_failed=int(counts["failed"]), finished=True,
        output_path=written, rejects_path=rejects,
    )
    storage.write_text(spark, storage.join(work_dir, "result.json"), json.dumps(asdict(result), sort_keys=True))
    if result.coords_failed:
        log.warning("%d coordinate(s) failed and stay pending; see %s", result.coords_failed, rejects_path)
    if strict and not result.succeeded:
        raise EnrichmentFailed(result)
    return result


def read_conversions(spark: SparkSession, work_dir: str) -> DataFrame:
    """The stored conversions of a finished run in ``work_dir``, failures included."""
    folder = storage.join(work_dir, "conversions")
    batches = storage.list_dirs(spark, folder)
    paths = [_finished_attempt(spark, storage.join(folder, b)) for b in batches]
    if not paths or None in paths:
        raise FileNotFoundError(f"{work_dir} has unfinished conversions")
    return spark.read.schema(CONVERSIONS_SCHEMA).parquet(*paths)


def rejected_coordinates(captures: DataFrame, converter: Converter) -> DataFrame:
    """Pending coordinates that a run would set aside, with reason and pending rows (lazy)."""
    key = key_of(converter)
    converted = convert_keys(pending_coordinates(captures, key), converter)
    return converted.where(F.col("error").isNotNull()).select(
        *key, F.col("error").alias("reason"), "pending_rows")


def read_enriched(spark: SparkSession, path: str, schema: str = ENRICHED_SCHEMA) -> DataFrame:
    """Read an enriched capture table written by :func:`run_enrichment`."""
    return spark.read.schema(schema).parquet(path)


def metrics_frame(spark: SparkSession, result: EnrichResult) -> DataFrame:
    """The run counts as a one-row DataFrame."""
    return spark.createDataFrame([result.as_row()],
                                 "coords_processed bigint, captures_updated bigint, coords_failed bigint")

"""Enrichment through the remote conversion service, including retry rounds."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from .. import storage
from ..operators.remote_lookup import judged_attempts, recorded_outcomes
from .enrichment import KEY, MAX_BROADCAST_CONVERSIONS, apply_positions, pending_captures

log = logging.getLogger(__name__)

_KEYS = "easting bigint, northing bigint"
_ROUND = ("easting bigint, northing bigint, latitude double, longitude double, error string, attempts int, "
          "round int")
ROUNDS_SCHEMA = "easting bigint, northing bigint, round int, latitude double, longitude double"


def pending_lookup_keys(captures: DataFrame) -> DataFrame:
    """Distinct pending coordinates with both parts non-null: what the service is asked for."""
    return (pending_captures(captures).where(F.col("easting").isNotNull() & F.col("northing").isNotNull())
            .select(*KEY).distinct())


def lookup_outcomes(captures: DataFrame, responses: DataFrame, attempts: int = 3) -> DataFrame:
    """Per pending coordinate: attempts used, success, and the looked-up position."""
    out = recorded_outcomes(pending_lookup_keys(captures), responses, 1, attempts)
    return out.select(*KEY, "attempts", F.col("error").isNull().alias("succeeded"), "latitude", "longitude")


def lookup_rejects(captures: DataFrame, responses: DataFrame, attempts: int = 3) -> DataFrame:
    """Coordinates the lookup could not resolve, with the last error."""
    out = recorded_outcomes(pending_lookup_keys(captures), responses, 1, attempts)
    return out.where(F.col("error").isNotNull()).select(*KEY, F.col("error").alias("last_error"), "attempts")


OUTCOMES_SCHEMA = ("easting bigint, northing bigint, attempts int, succeeded boolean, latitude double, "
                   "longitude double, error string")


def write_lookup_outcomes(captures: DataFrame, responses: DataFrame, outcomes_path: str, rejects_path: str,
                          attempts: int = 3) -> DataFrame:
    """Store the outcome of every pending coordinate once, then its rejects (with the last error)."""
    spark = captures.sparkSession
    out = recorded_outcomes(pending_lookup_keys(captures), responses, 1, attempts)
    (out.select(*KEY, "attempts", F.col("error").isNull().alias("succeeded"), "latitude", "longitude", "error")
     .write.parquet(outcomes_path))
    stored = spark.read.schema(OUTCOMES_SCHEMA).parquet(outcomes_path)
    (stored.where(~F.col("succeeded")).select(*KEY, F.col("error").alias("last_error"), "attempts")
     .write.parquet(rejects_path))
    return stored


def lookup_retry_metrics(captures: DataFrame, responses: DataFrame, attempts: int = 3) -> DataFrame:
    """What each attempt of a lookup run asked and got, and how long it waited first.

    Per attempt: ``requests`` (coordinates that had not succeeded before), and how they ended:
    ``succeeded``, ``timed_out`` (no answer), ``http_errors``, ``unreadable`` (not a JSON object) or
    ``refused``. ``wait_seconds`` adds up the backoff: none before the first attempt, then 1 s, 2 s,
    4 s, ... per request. Every attempt has a row, even one that had nothing left to ask.
    """
    keys = pending_lookup_keys(captures)
    error = F.col("error")
    ending = (F.when(F.col("ok"), F.lit("succeeded")).when(error.startswith("http status"), F.lit("http_errors"))
              .when(error == "invalid json", F.lit("unreadable")).otherwise(F.lit("refused")))
    answered = (judged_attempts(responses.join(keys, KEY, "left_semi"), 1, attempts)
                .groupBy(*KEY).agg(F.map_from_entries(F.collect_list(F.struct("attempt", ending.alias("e")))).alias("endings"),
                                   F.min(F.when(F.col("ok"), F.col("attempt"))).alias("won")))
    asked = (keys.join(answered, KEY, "left")
             .select("endings", F.explode(F.sequence(F.lit(1), F.coalesce("won", F.lit(attempts)))).alias("attempt"))
             .withColumn("ending", F.coalesce(F.try_element_at("endings", F.col("attempt")), F.lit("timed_out"))))
    names = ["succeeded", "timed_out", "http_errors", "unreadable", "refused"]
    counts = asked.groupBy("attempt").agg(F.count(F.lit(1)).alias("requests"),
                                          *[F.count_if(F.col("ending") == n).alias(n) for n in names])
    every = captures.sparkSession.range(1, attempts + 1).select(F.col("id").cast("int").alias("attempt"))
    wait = F.when(F.col("attempt") > 1, F.pow(F.lit(2), F.col("attempt") - 2)).otherwise(0).cast("bigint")
    return (every.join(F.broadcast(counts), "attempt", "left").na.fill(0)
            .select("attempt", "requests", *names, (wait * F.col("requests")).alias("wait_seconds")))


@dataclass(frozen=True)
class RoundsResult:
    rounds: int
    coordinates_path: str
    output_path: str
    captures_updated: int


def lookup_retry_rounds(captures: DataFrame, responses: DataFrame, work_dir: str, output_path: str,
                        attempts_per_round: int = 3) -> RoundsResult:
    """Retry the lookup in rounds until a round converts nothing or nothing is left.

    Round ``r`` asks again only for coordinates still failing, and its attempts are the
    service's answers ``attempts_per_round * (r - 1) + 1`` onwards. Each round's outcome is
    stored before the next starts; the enriched table is written once, after the last round.
    """
    spark = captures.sparkSession
    keys_path = storage.join(work_dir, "keys")
    pending_lookup_keys(captures).write.parquet(keys_path)
    remaining = spark.read.schema(_KEYS).parquet(keys_path)
    round_paths = []
    r = 0
    while True:
        r += 1
        first = attempts_per_round * (r - 1) + 1
        path = storage.join(work_dir, f"round={r}")
        (recorded_outcomes(remaining, responses, first, attempts_per_round)
         .withColumn("round", F.lit(r)).write.parquet(path))
        done = spark.read.schema(_ROUND).parquet(path)
        counts = done.agg(F.count_if(F.col("error").isNull()).alias("ok"),
                          F.count_if(F.col("error").isNotNull()).alias("left")).first()
        round_paths.append(path)
        log.info("round %d converted %d, %d still failing", r, counts["ok"], counts["left"])
        if counts["ok"] == 0 or counts["left"] == 0:
            break
        remaining = done.where(F.col("error").isNotNull()).select(*KEY)

    won = (spark.read.schema(_ROUND).parquet(*round_paths).where(F.col("error").isNull())
           .select(*KEY, "round", "latitude", "longitude"))
    coords = (spark.read.schema(_KEYS).parquet(keys_path).join(won, KEY, "left")
              .select(*KEY, F.col("round").cast("int"), "latitude", "longitude"))
    coords_path = storage.join(work_dir, "coordinates")
    coords.write.parquet(coords_path)
    updated = Observation("rounds_updated")
    ok = spark.read.schema(ROUNDS_SCHEMA).parquet(coords_path).where(F.col("round").isNotNull())
    (apply_positions(captures, ok, broadcast=ok.count() <= MAX_BROADCAST_CONVERSIONS).observe(updated, F.count_if(F.col("__matched")).alias("n"))
     .drop("__matched").write.mode("errorifexists").parquet(output_path))
    return RoundsResult(rounds=r, coordinates_path=coords_path, output_path=output_path,
                        captures_updated=int(updated.get["n"]))

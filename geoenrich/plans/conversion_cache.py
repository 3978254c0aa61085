"""A store of finished conversions kept across enrichment runs.

New captures keep arriving at the coordinates of fixed stations, so a scheduled run would
otherwise convert, or look up remotely, many coordinates that an earlier run already converted.
The cache holds successful conversions per converter identity; a cached run hands the converter
only the pending coordinates the cache lacks and afterwards adds its new successes as a new
part. Failures are never cached, so the next run tries them again.

Layout: ``cache_dir/converter=<digest of the identity>/part=<id>/``, Parquet files that count
once Spark's ``_SUCCESS`` marker is in them. Parts are only ever added. A snapshot (the parts
finished when it is read) is used for a whole run, so a part added meanwhile by another run
changes nothing in this one. Two runs at once may cache a coordinate twice with equal values;
readers keep one row per coordinate.
"""

from __future__ import annotations

import hashlib
import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from .. import storage
from ..operators.converters import Converter, finite_or_error
from . import enrichment
from .enrichment import KEY

CACHE_SCHEMA = "easting bigint, northing bigint, latitude double, longitude double"


def cache_folder(cache_dir: str, converter: Converter) -> str:
    digest = hashlib.sha256(converter.identity.encode("utf-8")).hexdigest()[:16]
    return storage.join(cache_dir, f"converter={digest}")


def read_cache(spark: SparkSession, cache_dir: str, converter: Converter) -> DataFrame:
    """The finished parts of ``converter``'s cache as one DataFrame (empty when there are none)."""
    folder = cache_folder(cache_dir, converter)
    parts = [storage.join(folder, name) for name in storage.list_dirs(spark, folder)
             if name.startswith("part=") and storage.path_exists(spark, storage.join(folder, name, "_SUCCESS"))]
    if not parts:
        return spark.createDataFrame([], CACHE_SCHEMA)
    return spark.read.schema(CACHE_SCHEMA).parquet(*parts)


class CachedConverter:
    """Serve coordinates from a cache snapshot and convert only those it lacks.

    Both lookups join distinct coordinates against the cache, whose coordinates are distinct
    too (up to rare repeats), so neither join has a hot key.
    """

    def __init__(self, inner: Converter, cache: DataFrame) -> None:
        self.inner = inner
        self.cache = cache
        # The same results as the inner converter, so progress made with either is interchangeable.
        self.identity = inner.identity

    def narrowed(self, part: Column) -> CachedConverter:
        return CachedConverter(enrichment.narrowed(self.inner, part), self.cache.where(part))

    def convert(self, keys: DataFrame) -> DataFrame:
        wanted = keys.select(*KEY)
        hits = (self.cache.join(wanted, KEY, "left_semi").dropDuplicates(KEY)
                .select(*KEY, "latitude", "longitude", F.lit(None).cast("string").alias("error")))
        misses = wanted.join(self.cache.select(*KEY), KEY, "left_anti")
        return hits.unionByName(finite_or_error(self.inner.convert(misses)))


def add_to_cache(spark: SparkSession, cache_dir: str, converter: Converter, conversions: DataFrame) -> int:
    """Add the successes in ``conversions`` that the cache lacks as a new part; returns how
    many were added. Running it again with the same conversions adds nothing."""
    current = read_cache(spark, cache_dir, converter)
    new = (conversions.where(F.col("error").isNull() & F.col("easting").isNotNull() & F.col("northing").isNotNull())
           .select(*KEY, "latitude", "longitude")
           .join(current.select(*KEY), KEY, "left_anti"))
    added = Observation("cache_added")
    part = storage.join(cache_folder(cache_dir, converter), f"part={uuid.uuid4().hex}")
    new.observe(added, F.count(F.lit(1)).alias("n")).write.parquet(part)
    return int(added.get["n"])


@dataclass(frozen=True)
class CachedRun:
    """A finished cached run: the run's counts; of its successes, how many the cache served and
    how many were converted; and how many conversions it added to the cache."""

    result: enrichment.EnrichResult
    from_cache: int
    converted: int
    added: int


def run_cached_enrichment(captures: DataFrame, converter: Converter, cache_dir: str, output_path: str,
                          work_dir: str, batches: int | None = None, **kwargs) -> CachedRun:
    """:func:`enrichment.run_enrichment` with ``converter`` behind the cache in ``cache_dir``.

    Resuming a stopped run with the same ``work_dir`` works as for an uncached run. Once the
    run is finished its new successes are added to the cache.
    """
    spark = captures.sparkSession
    snapshot = read_cache(spark, cache_dir, converter)
    result = enrichment.run_enrichment(captures, CachedConverter(converter, snapshot), output_path=output_path,
                                       work_dir=work_dir, batches=batches, **kwargs)
    if not result.finished:
        return CachedRun(result, 0, 0, 0)
    conversions = enrichment.read_conversions(spark, work_dir)
    served = conversions.where(F.col("error").isNull()).join(snapshot.select(*KEY), KEY, "left_semi").count()
    added = add_to_cache(spark, cache_dir, converter, conversions)
    return CachedRun(result, from_cache=served, converted=result.coords_processed - served, added=added)


CACHED_RUNS_SCHEMA = "run int, pending_coordinates bigint, from_cache bigint, converted bigint, failed bigint"


def runs_frame(spark: SparkSession, runs: list[CachedRun]) -> DataFrame:
    """One row per cached run, numbered from 1, with its coordinate counts."""
    rows = [(i, r.result.coords_processed + r.result.coords_failed, r.from_cache, r.converted,
             r.result.coords_failed) for i, r in enumerate(runs, start=1)]
    return spark.createDataFrame(rows, CACHED_RUNS_SCHEMA)

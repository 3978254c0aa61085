"""Exact nearest neighbours by inner product, through an index of distances to pivots.

Every vector belongs to its nearest pivot. Sorted by pivot and distance, the vectors are cut into
blocks, each a thin shell (annulus) around a pivot. By the triangle inequality a block can't hold a
vector closer to a query than the difference of their distances to the pivot, which bounds the
inner product. A query's own block gives its first neighbours; then only blocks that can still
hold better ones are searched.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .stored import stored

#: Vectors used as pivots: those with the smallest hashes of their ids.
PIVOTS = 64
#: Vectors of one block.
BLOCK_ROWS = 4096

BLOCK = ("block long, pivot int, nearest double, farthest double, norm double, ids binary, vectors binary, "
         "query_ids binary, queries binary, query_norm double, query_low array<double>, query_high array<double>, worst double")
FOUND = "query_id long, vec_id long, score long"


def _matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """One row per vector, filled up with zeros."""
    values, counts = vectors.flatten().to_numpy(zero_copy_only=False), vectors.value_lengths().to_numpy()
    out = np.zeros((len(vectors), width))
    out[np.arange(width) < counts[:, None]] = values
    return out


def _distances(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    squares = (vectors ** 2).sum(1)[:, None] + (pivots ** 2).sum(1) - 2 * vectors @ pivots.T
    return np.sqrt(np.maximum(squares, 0))


def _best(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    """(query index, vec_id, score) of each query's k best, itself left out; ties go to smaller ids."""
    scores = queries @ vectors.T
    scores[query_ids[:, None] == ids] = -np.inf
    least = np.partition(scores, -k, axis=1)[:, -k] if len(ids) > k else np.full(len(queries), -np.inf)
    query, at = np.nonzero((scores >= least[:, None]) & (scores > -np.inf))
    found = scores[query, at]
    order = np.lexsort((ids[at], -found, query))
    query, at, found = query[order], at[order], found[order]
    keep = np.arange(len(query)) - np.searchsorted(query, query) < k
    return query[keep], ids[at[keep]], found[keep]


def _keyed(pivots: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            away = _distances(_matrix(batch.column("vector"), pivots.shape[1]), pivots)
            nearest = away.argmin(1)
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), batch.column("vector"), batch.column("asks"), pa.array(nearest.astype(np.int32)),
                 pa.array(away[np.arange(len(away)), nearest])], ["vec_id", "vector", "asks", "pivot", "distance"])
    return run


def _blocks(pivots: np.ndarray, k: int):
    """Blocks of vectors in order of pivot and distance, with what their own queries find in them."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        number, held = TaskContext.get().partitionId() << 32, []

        def block(rows: pa.Table) -> dict:
            nonlocal number
            number += 1
            rows = rows.combine_chunks()
            ids, asks = rows["vec_id"].to_numpy(), rows["asks"].to_numpy()
            vectors = _matrix(rows["vector"].chunk(0), pivots.shape[1])
            distance, queries = rows["distance"].to_numpy(), vectors[asks]
            away, norms = _distances(queries, pivots), (queries ** 2).sum(1)
            query, _, scores = _best(ids[asks], queries, ids, vectors, k)
            last = np.full(len(queries), -np.inf)
            full = np.bincount(query, minlength=len(queries)) == k
            last[full] = scores[np.searchsorted(query, np.flatnonzero(full), "right") - 1]
            return {"block": number, "pivot": int(rows["pivot"][0].as_py()), "nearest": distance.min(), "farthest": distance.max(),
                    "norm": (vectors ** 2).sum(1).max(), "ids": ids.tobytes(), "vectors": vectors.tobytes(),
                    "query_ids": ids[asks].tobytes(), "queries": queries.tobytes(), "query_norm": norms.max(initial=0),
                    "query_low": away.min(0, initial=np.inf).tolist(), "query_high": away.max(0, initial=0).tolist(),
                    "worst": last.min(initial=np.inf)}

        def cut(rows: pa.Table, last: bool) -> tuple[list[dict], pa.Table]:
            found, start, pivot = [], 0, rows["pivot"].to_numpy()
            while start < len(pivot):
                end = int(np.searchsorted(pivot, pivot[start], "right"))
                if end == len(pivot) and end - start < BLOCK_ROWS and not last:
                    break
                end = min(end, start + BLOCK_ROWS)
                found.append(block(rows.slice(start, end - start)))
                start = end
            return found, rows.slice(start)

        for batch in batches:
            found, rest = cut(pa.Table.from_batches([*held, batch]), last=False)
            held = rest.to_batches()
            for row in found:
                yield pa.RecordBatch.from_pylist([row], schema)
        if held:
            for row in cut(pa.Table.from_batches(held), last=True)[0]:
                yield pa.RecordBatch.from_pylist([row], schema)

    reals = pa.list_(pa.float64())
    schema = pa.schema([("block", pa.int64()), ("pivot", pa.int32()), ("nearest", pa.float64()), ("farthest", pa.float64()), ("norm", pa.float64()),
                        ("ids", pa.binary()), ("vectors", pa.binary()), ("query_ids", pa.binary()), ("queries", pa.binary()),
                        ("query_norm", pa.float64()), ("query_low", reals), ("query_high", reals), ("worst", pa.float64())])
    return run


def _searched(width: int, k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                query_ids, queries, ids, vectors = (np.frombuffer(batch.column(n)[row].as_buffer(), t) for n, t in (
                    ("query_ids", np.int64), ("queries", float), ("ids", np.int64), ("vectors", float)))
                query, found, scores = _best(query_ids, queries.reshape(-1, width), ids, vectors.reshape(-1, width), k)
                yield pa.RecordBatch.from_arrays([pa.array(query_ids[query]), pa.array(found), pa.array(scores.astype(np.int64))],
                                                 ["query_id", "vec_id", "score"])
    return run


def nearest_by_inner_product(vectors: DataFrame, asks, *, k: int = 5, scale: int = 256) -> DataFrame:
    """(query_id, rank, vec_id, score): each query's k best rows of `vectors` (vec_id, embedding).

    `asks` is a condition that picks the queries among the rows. Components become
    floor(scale * x); score is the inner product of these whole numbers, exact as long as it stays
    below 2**53. A query never finds its own vec_id; ties go to the smaller vec_id; a query with
    fewer other rows gets them all. Rows whose vec_id or vector is null, or whose vector holds a
    null, NaN or infinite component, take no part. Shorter vectors count as filled up with zeros.
    A repeated row is found once for each time it is there, and asks once for each. Other columns
    are ignored; an empty table gives an empty result.
    """
    spark = vectors.sparkSession
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("double"))
    usable = (vectors.where("vec_id IS NOT NULL AND embedding IS NOT NULL")
              .where(~F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))))
              .select(F.col("vec_id").cast("long").alias("vec_id"), whole.alias("vector"), F.coalesce(asks, F.lit(False)).alias("asks")))
    size = usable.agg(F.count("*").alias("rows"), F.max(F.size("vector")).alias("width")).first()
    if not size.rows:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    width = max(1, size.width)
    chosen = usable.orderBy(F.xxhash64("vec_id"), "vec_id").limit(PIVOTS).select("vector").toArrow()
    pivots = _matrix(chosen["vector"].combine_chunks(), width)

    tasks = 1 + size.rows // (4 * BLOCK_ROWS)
    index = stored(usable.mapInArrow(_keyed(pivots), "vec_id long, vector array<double>, asks boolean, pivot int, distance double")
                   .repartitionByRange(tasks, "pivot", "distance", "vec_id").sortWithinPartitions("pivot", "distance", "vec_id")
                   .mapInArrow(_blocks(pivots, k), BLOCK), "vector-index")

    asked = index.where("length(query_ids) > 0")
    shells = (asked.select(F.col("block").alias("home"), "query_norm", "worst",
                           F.posexplode(F.arrays_zip("query_low", "query_high")).alias("pivot", "away"))
              .select("home", "query_norm", "worst", "pivot", F.col("away.query_low").alias("low"), F.col("away.query_high").alias("high")))
    gap = F.greatest(F.lit(0.0), F.col("low") - F.col("farthest"), F.col("nearest") - F.col("high"))
    # One unit of slack covers rounding in the distances.
    open_pairs = (shells.join(index.select("block", "pivot", "nearest", "farthest", "norm"), "pivot")
                  .where((F.col("home") == F.col("block")) | ((F.col("query_norm") + F.col("norm") - gap * gap) / 2 + 1 >= F.col("worst")))
                  .select("home", "block"))
    found = (open_pairs.join(asked.select(F.col("block").alias("home"), "query_ids", "queries"), "home")
             .join(index.select("block", "ids", "vectors"), "block")
             .select("query_ids", "queries", "ids", "vectors").mapInArrow(_searched(width, k), FOUND))
    best = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", best).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")

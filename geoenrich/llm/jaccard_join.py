"""Links documents whose sets of word shingles are alike, and gives each its group.

Two documents link when the Jaccard similarity of their sets reaches a threshold. Shingles are put
in one order for all documents: rare ones first, then frequent ones. Similar sets must then share
a shingle among the first few (the prefix) of both. Rare shingles of the prefix are indexed one by
one. Frequent ones would bring together many unlike documents, so the prefix is extended until
similar sets must share two of them, and pairs of frequent shingles are indexed instead.

Documents under one index key are compared with each other where they are few. Where they are many,
all are compared with one hub, the one with the fewest rare shingles; what the comparison tells
about each then leaves very few other pairs that can still be similar, and those are compared too.
So a group of thousands of copies costs a few comparisons per copy, and no link is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .components import connected_components
from .shingles import mix, shingle_sets
from .stored import stored

#: A shingle is frequent from 2**4 documents on, or from the next power of two that leaves at most
#: MAX_FREQUENT frequent ones, which every task holds in memory. This changes the cost, not the links.
FIRST_LEVEL = 4
MAX_FREQUENT = 2_000_000
#: Bits of the filters that keep most unshared shingles and unneeded sets out of shuffles.
FILTER_BITS = 27
#: Documents under one key of frequent shingles up to which all are compared with each other.
SMALL_GROUP = 16
#: Hashes counted by one task.
HASHES_PER_TASK = 2_000_000

_U = np.uint64


def _slots(values: np.ndarray) -> np.ndarray:
    return (values >> _U(64 - FILTER_BITS)).astype(np.int64)


def _in_filter(bits: np.ndarray, values: np.ndarray) -> np.ndarray:
    slots = _slots(values)
    return (bits[slots >> 3] >> (slots & 7).astype(np.uint8) & 1).astype(bool)


def _in_sorted(values: np.ndarray, held: np.ndarray) -> np.ndarray:
    if not len(held):
        return np.zeros(len(values), bool)
    return held[np.minimum(np.searchsorted(held, values), len(held) - 1)] == values


def _row_ids(hashes: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """One hash for each row's whole set (0 for an empty set)."""
    sums = np.zeros(len(hashes) + 1, _U)
    np.cumsum(mix(hashes + _U(77)), out=sums[1:])
    counts = np.diff(rows).astype(_U)
    return np.where(counts > 0, mix((sums[rows[1:]] - sums[rows[:-1]]) ^ mix(counts)), _U(0)).view(np.int64)


def _binary(parts: list[np.ndarray]) -> pa.Array:
    return pa.array([x.tobytes() for x in parts], pa.binary())


def _members(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, hashes, rows in shingle_sets(batch.column("text"), width):
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(start, len(rows) - 1), pa.array(np.diff(rows)),
                     pa.array(_row_ids(hashes, rows))], ["doc_id", "n_shingles", "node"])
    return run


def _by_range(width: int, bits: int):
    """Shingles with their counts, one row for each range of hashes in each run of documents."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, hashes, _ in shingle_sets(batch.column("text"), width):
                values, counts = np.unique(hashes, return_counts=True)
                cuts = np.searchsorted(values >> _U(64 - bits), np.arange((1 << bits) + 1).astype(_U))
                full = np.flatnonzero(np.diff(cuts))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(full.astype(np.int32)), _binary([values[cuts[k]:cuts[k + 1]] for k in full]),
                     _binary([counts[cuts[k]:cuts[k + 1]].astype(np.uint32) for k in full])],
                    ["part", "hashes", "counts"])
    return run


def _count_ranges(bits: int):
    """For each range: a filter of the shingles of two documents or more, and the frequent ones by level."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, list[tuple[bytes, bytes]]] = {}
        for batch in batches:
            for part, hashes, counts in zip(*(batch.column(k).to_pylist() for k in range(3))):
                held.setdefault(part, []).append((hashes, counts))
        for part in list(held):
            rows = held.pop(part)
            hashes = np.frombuffer(b"".join(x for x, _ in rows), _U)
            counts = np.frombuffer(b"".join(x for _, x in rows), np.uint32)
            order = np.argsort(hashes)
            hashes, counts = hashes[order], counts[order].astype(np.int64)
            first = np.flatnonzero(np.concatenate([[True], hashes[1:] != hashes[:-1]]))
            values, totals = hashes[first], np.add.reduceat(counts, first)
            base = part << (FILTER_BITS - bits)
            flags = np.zeros(1 << (FILTER_BITS - bits), np.uint8)
            flags[_slots(values[totals > 1]) - base] = 1
            levels = np.log2(totals).astype(int)
            found = [(-1, np.packbits(flags, bitorder="little"), 0)]
            found += [(int(k), values[levels == k], int((levels == k).sum())) for k in np.unique(levels) if k >= FIRST_LEVEL]
            yield pa.RecordBatch.from_arrays(
                [pa.array([part] * len(found), pa.int32()), pa.array([k for k, _, _ in found], pa.int32()),
                 _binary([x for _, x, _ in found]), pa.array([n for _, _, n in found], pa.int64())],
                ["part", "level", "data", "n"])
    return run


def _groups(n: int) -> int:
    """How many groups the frequent shingles of a set of n fall into; 0: they are indexed one by one."""
    return 0 if n < 32 else 1 << max(2, (n // 8).bit_length() - 1)


def _pair_keys(tokens: np.ndarray, groups: int) -> np.ndarray:
    """A key for every two tokens of the same group."""
    if not groups:
        return mix(tokens ^ _U(0x5151))
    group = mix(tokens) & _U(groups - 1)
    order = np.argsort(group, kind="stable")
    tokens, group, keys = tokens[order], group[order], []
    for step in range(1, len(tokens)):
        same = group[step:] == group[:-step]
        if not same.any():
            break
        a, b = tokens[step:][same], tokens[:-step][same]
        keys.append(mix(np.minimum(a, b) * _U(3) + mix(np.maximum(a, b)) + _U(groups)))
    return np.concatenate(keys) if keys else tokens[:0]


def _postings(width: int, percent: int, bits: int, shared, frequent):
    """Index keys of every set, one row for each range of keys in each run of documents."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        often, seen = frequent.value, shared.value
        for batch in batches:
            for _, hashes, rows in shingle_sets(batch.column("text"), width):
                nodes, counts = _row_ids(hashes, rows), np.diff(rows)
                owner = np.repeat(np.arange(len(counts)), counts)
                common = _in_sorted(hashes, often)
                before = np.concatenate([[0], np.cumsum(~common)])
                rare = before[rows[1:]] - before[rows[:-1]]
                overlap = (percent * counts + 99) // 100
                place = before[:-1] - np.repeat(before[rows[:-1]], counts)
                take = ~common & (place < np.repeat(counts - overlap + 1, counts))
                take[take] = _in_filter(seen, hashes[take])
                # rest: how many shingles a set can share with one whose first common shingle is this
                keys, whose, rest = [hashes[take]], [owner[take]], [counts[owner[take]] - place[take]]
                for k in np.flatnonzero(rare < counts):
                    n, least = int(counts[k]), int(overlap[k])
                    mine = hashes[rows[k]:rows[k + 1]][common[rows[k]:rows[k + 1]]]
                    for g in {_groups(n), _groups(least)}:
                        found = _pair_keys(mine[:max(0, n - least + 1 + g - int(rare[k]))], g)
                        keys.append(found)
                        whose.append(np.full(len(found), k))
                        rest.append(np.full(len(found), n))
                single = np.repeat([True, False], [len(keys[0]), sum(map(len, keys[1:]))])
                keys, whose, rest = np.concatenate(keys), np.concatenate(whose), np.concatenate(rest)
                order = np.argsort(keys)
                keys, whose, rest, single = keys[order], whose[order], rest[order], single[order]
                cuts = np.searchsorted(keys >> _U(64 - bits), np.arange((1 << bits) + 1).astype(_U))
                full = np.flatnonzero(np.diff(cuts))
                data = [keys, nodes[whose], *(x.astype(np.int32) for x in (np.where(single, -1, rare[whose]), rest, counts[whose]))]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(full.astype(np.int32)), *(_binary([x[cuts[k]:cuts[k + 1]] for k in full]) for x in data)],
                    ["part", "keys", "nodes", "rare", "rest", "sizes"])
    return run


def _candidates(percent: int):
    """Pairs to compare: (a, b, star). star: a is the hub of a large group that b belongs to."""
    return lambda batches: _pairs_by_key(batches, percent)


def _pairs_by_key(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    held: dict[int, list[tuple[bytes, ...]]] = {}
    for batch in batches:
        for part, *data in zip(*(x.to_pylist() for x in batch.columns)):
            held.setdefault(part, []).append(tuple(data))
    for part in list(held):
        rows = held.pop(part)
        data = [np.frombuffer(b"".join(x[k] for x in rows), t) for k, t in enumerate((_U, np.int64, np.int32, np.int32, np.int32))]
        order = np.lexsort((data[1], data[2], data[0]))
        keys, nodes, rare, rest, sizes_of = (x[order] for x in data)
        new = np.ones(len(keys), bool)
        new[1:] = (keys[1:] != keys[:-1]) | (nodes[1:] != nodes[:-1])
        keys, nodes, rare, rest, sizes_of = (x[new] for x in (keys, nodes, rare, rest, sizes_of))
        first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, int)
        sizes = np.diff(np.append(first, len(keys)))
        hub = np.repeat(first, sizes)
        large = (np.repeat(sizes, sizes) > SMALL_GROUP) & (rare >= 0)
        star = large & (hub != np.arange(len(keys)))
        found = [np.stack([nodes[hub[star]], nodes[star], np.ones(int(star.sum()), np.int64)])]
        keys, nodes, rest, sizes_of = (x[~large] for x in (keys, nodes, rest, sizes_of.astype(np.int64)))
        for step in range(1, len(keys)):
            same = keys[step:] == keys[:-step]
            if not same.any():
                break
            same &= (100 + percent) * np.minimum(rest[step:], rest[:-step]) >= percent * (sizes_of[step:] + sizes_of[:-step])
            a, b = nodes[step:][same], nodes[:-step][same]
            pairs = np.stack([np.minimum(a, b), np.maximum(a, b), np.zeros(len(a), np.int64)])
            found.append(np.unique(pairs, axis=1))
        a, b, star = np.unique(np.concatenate(found, axis=1), axis=1)
        yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b), pa.array(star.astype(bool))], ["a", "b", "star"])


def _needed_sets(width: int, needed):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id").cast(pa.int64()).fill_null(0).to_numpy(zero_copy_only=False)
            for start, hashes, rows in shingle_sets(batch.column("text"), width):
                nodes = _row_ids(hashes, rows)
                keep = np.flatnonzero(_in_filter(needed.value, _copy_id(nodes, ids[start:start + len(nodes)])))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(nodes[keep]), _binary([hashes[rows[k]:rows[k + 1]] for k in keep])], ["node", "data"])
    return run


def _copy_id(nodes: np.ndarray, ids: np.ndarray) -> np.ndarray:
    return mix(nodes.view(_U) ^ mix(ids.view(_U)))


def _compared(percent: int, frequent):
    """Sizes, shared shingles and frequent unshared ones of each pair of sets, and whether they link."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        often = frequent.value
        for batch in batches:
            out = np.zeros((4, len(batch)), np.int64)
            for k, (x, y) in enumerate(zip(batch.column("data_a"), batch.column("data_b"))):
                x, y = np.frombuffer(x.as_buffer(), _U), np.frombuffer(y.as_buffer(), _U)
                shared = _in_sorted(y, x)
                both = int(shared.sum())
                out[:, k] = len(y), both, int(_in_sorted(y[~shared], often).sum()), 100 * both >= percent * (len(x) + len(y) - both)
            yield pa.RecordBatch.from_arrays(
                [batch.column("a"), batch.column("b"), batch.column("star"), *(pa.array(x) for x in out[:3]),
                 pa.array(out[3].astype(bool))], ["a", "b", "star", "size", "both", "often", "link"])
    return run


def _filter_of(spark, nodes: DataFrame):
    """A broadcast filter of (node, first document) pairs, of fixed size."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("first_id").cast(pa.int64()).fill_null(0).to_numpy(zero_copy_only=False)
            yield pa.RecordBatch.from_arrays([pa.array(_slots(_copy_id(batch.column("node").to_numpy(), ids)))], ["slot"])
    words = (nodes.mapInArrow(run, "slot long").groupBy(F.expr("slot >> 6").alias("word"))
             .agg(F.bit_or(F.expr("shiftleft(1L, cast(slot & 63 AS int))")).alias("bits")).toArrow())
    bits = np.zeros(1 << (FILTER_BITS - 6), np.int64)
    bits[words.column("word").to_numpy()] = words.column("bits").to_numpy()
    return spark.sparkContext.broadcast(bits.view(np.uint8))


def similar_groups(documents: DataFrame, *, width: int = 5, percent: int = 80) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every row of `documents` (doc_id, text).

    Two documents link when 100 * shared shingles >= percent * all their shingles; component_id is
    the smallest doc_id reachable by links, the document's own included. A null, empty or blank
    text has no shingles and links with nothing. Repeated rows give repeated results with one
    component. Rows without a doc_id are grouped too; a group of only such rows has a null
    component_id. Other columns are ignored; an empty table gives an empty result.
    """
    spark = documents.sparkSession
    docs = documents.select("doc_id", F.col("text").cast("string").alias("text"))
    id_type = docs.schema["doc_id"].dataType.simpleString()
    members = stored(docs.mapInArrow(_members(width), f"doc_id {id_type}, n_shingles long, node long"), "sets")
    total = members.agg(F.sum("n_shingles")).first()[0] or 0
    if not total:
        return members.select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    bits = min(20, max(4, (total // HASHES_PER_TASK).bit_length()))
    parts = max(1 << bits, total // HASHES_PER_TASK)

    counted = stored(docs.select("text").mapInArrow(_by_range(width, bits), "part int, hashes binary, counts binary")
                     .repartition(parts, "part")
                     .mapInArrow(_count_ranges(bits), "part int, level int, data binary, n long"), "shingle-counts")
    shared = np.zeros(1 << (FILTER_BITS - 3), np.uint8)
    for row in counted.where("level = -1").select("part", "data").toLocalIterator():
        shared[row.part * len(row.data):(row.part + 1) * len(row.data)] = np.frombuffer(row.data, np.uint8)
    level, held = 64, 0
    for k, n in sorted(counted.where("level >= 0").groupBy("level").agg(F.sum("n")).collect(), reverse=True):
        held += n
        if held > MAX_FREQUENT:
            break
        level = k
    tokens = [np.frombuffer(r.data, _U) for r in counted.where(F.col("level") >= level).select("data").collect()]
    frequent = spark.sparkContext.broadcast(np.sort(np.concatenate(tokens)) if tokens else np.zeros(0, _U))
    shared = spark.sparkContext.broadcast(shared)

    pairs = stored(docs.select("text")
                   .mapInArrow(_postings(width, percent, bits, shared, frequent), "part int, keys binary, nodes binary, rare binary, rest binary, sizes binary")
                   .repartition(parts, "part").mapInArrow(_candidates(percent), "a long, b long, star boolean")
                   .groupBy("a", "b").agg(F.max("star").alias("star")), "candidate-pairs")
    firsts = members.where("n_shingles > 0").groupBy("node").agg(F.min("doc_id").alias("first_id"))

    def compare(pairs: DataFrame) -> DataFrame:
        wanted = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct().join(firsts, "node")
        sets = stored(docs.mapInArrow(_needed_sets(width, _filter_of(spark, wanted)), "node long, data binary"), "needed-sets")
        return stored(pairs.join(sets.select(F.col("node").alias("a"), F.col("data").alias("data_a")), "a")
                      .join(sets.select(F.col("node").alias("b"), F.col("data").alias("data_b")), "b")
                      .select("a", "b", "star", "data_a", "data_b")
                      .mapInArrow(_compared(percent, frequent),
                                  "a long, b long, star boolean, size long, both long, often long, link boolean"), "compared-pairs")

    links = compare(pairs)
    others = stored(_pairs_beside_hubs(links.where("star"), percent).join(links, ["a", "b"], "left_anti"), "other-pairs")
    if not others.isEmpty():
        links = links.unionByName(compare(others))

    labels = connected_components(links.where("link").select("a", "b"))
    grouped = (members.where("n_shingles > 0").join(labels, "node", "left")
               .select("doc_id", "n_shingles", F.coalesce("component", "node").alias("component")))
    least = grouped.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return (grouped.join(least, "component").select("doc_id", "n_shingles", "component_id")
            .union(members.where("n_shingles = 0").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))))


def _pairs_beside_hubs(stars: DataFrame, percent: int) -> DataFrame:
    """Pairs of a hub's group that may link although one of them doesn't link with the hub.

    Such a pair shares no rare shingle, or it would have been found by that. So it shares at most
    what each has in common with the hub, and the frequent shingles that the hub lacks. That has to
    reach percent / (100 + percent) of both sizes together, which few sizes of partners allow.
    """
    most = F.col("both") + F.col("often")
    able = stars.where(100 * most >= percent * F.col("size")).select("a", "b", "size", "link", most.alias("most"))
    loose = able.where("NOT link").select(
        F.col("a").alias("hub"), F.col("b").alias("x"), F.col("size").alias("x_size"), F.col("most").alias("x_most"),
        F.explode(F.expr(f"sequence(cast(ceil({percent} * size / 100) AS long), greatest(cast(ceil({percent} * size / 100) AS long), "
                         f"cast(floor({100 + percent} * most / {percent} - size) AS long)))")).alias("size"))
    return (loose.join(able.select(F.col("a").alias("hub"), F.col("b").alias("y"), "size", F.col("most").alias("y_most")), ["hub", "size"])
            .where("x <> y").where(f"{100 + percent} * least(x_most, y_most) >= {percent} * (x_size + size)")
            .select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b"), F.lit(False).alias("star")).distinct())


def one_of_each_group(documents: DataFrame, **how: int) -> DataFrame:
    """`documents` without those that similar_groups puts behind a smaller doc_id.

    Rows that repeat a doc_id are one document, and one of them stays. Rows without a doc_id stay.
    """
    groups = stored(similar_groups(documents, **how).where("doc_id IS NOT NULL"), "groups")
    kept = documents.join(groups.where("doc_id <> component_id").select("doc_id").distinct(), "doc_id", "left_anti")
    repeated = stored(groups.groupBy("doc_id").count().where("count > 1").select("doc_id"), "repeated-ids")
    if not repeated.isEmpty():
        kept = kept.join(repeated, "doc_id", "left_anti").unionByName(kept.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id"]))
    return kept.select(documents.columns)

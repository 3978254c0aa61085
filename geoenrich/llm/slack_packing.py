"""Packs tokenized documents into as few fixed-length sequences as possible, by minimum bin slack.

For each sequence, a bitset holds every total that the lengths still to be placed can reach. The
fullest reachable total is taken out, and the next sequence starts with what is left.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .stored import stored
from .tokens import encoder

#: Pieces that one task packs. More would save less than one sequence per task.
PIECES_PER_TASK = 16_384

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


def _pieces(tokenizer_file: str, capacity: int, end_id: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc_ids = batch.column("doc_id").cast(pa.int64())
            for first, ids, rows in encoder(tokenizer_file).encode(batch.column("text")):
                whose, out = [], []
                for k in range(len(rows) - 1):
                    own = np.append(ids[rows[k]:rows[k + 1]], np.uint32(end_id)).astype("<u4")
                    for piece, start in enumerate(range(0, len(own), capacity)):
                        part = own[start:start + capacity]
                        whose.append(first + k)
                        out.append((piece, start, len(part), zlib.crc32(part)))
                piece, start, length, crc = np.array(out, np.int64).T
                yield pa.RecordBatch.from_arrays(
                    [doc_ids.take(pa.array(whose)), pa.array(piece.astype(np.int32)), pa.array(start), pa.array(length), pa.array(crc)],
                    ["doc_id", "piece", "start", "length", "ids_crc32"])
    return run


def fullest_bins(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """(bin, offset) of every item; lengths are from 1 to capacity."""
    order = np.argsort(-lengths, kind="stable")
    waiting: dict[int, list[int]] = {}
    for item in order.tolist():
        waiting.setdefault(int(lengths[item]), []).append(item)
    sizes = list(waiting)  # largest first
    bins, offsets, number = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64), 0
    while sizes:
        room = capacity - sizes[0]  # the largest item goes first, as it is the hardest to place
        chosen, reached, steps = [sizes[0]], 1, []
        mask = (1 << room + 1) - 1
        for size in sizes:
            if size > room:
                continue
            for _ in range(min(len(waiting[size]) - (size == sizes[0]), room // size)):
                steps.append((size, reached))
                reached |= reached << size & mask
                if reached >> room:
                    break
            if reached >> room:
                break
        total = reached.bit_length() - 1
        for size, before in reversed(steps):
            if not before >> total & 1:
                chosen.append(size)
                total -= size
        at = 0
        for size in chosen:
            item = waiting[size].pop()
            bins[item], offsets[item] = number, at
            at += size
        if any(not waiting[size] for size in chosen):
            sizes = [size for size in sizes if waiting[size]]
        number += 1
    return bins, offsets


def _packed(capacity: int, part_base: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        table = pa.Table.from_batches(list(batches)) if (batches := list(batches)) else None
        if not table or not len(table):
            return
        table = table.sort_by([("length", "descending"), ("doc_id", "ascending"), ("piece", "ascending"), ("ids_crc32", "ascending")])
        lengths = table["length"].to_numpy()
        bins, offsets = fullest_bins(lengths, capacity)
        filled = np.bincount(bins, lengths)[bins] == capacity
        base = (part_base + TaskContext.get().partitionId()) << 32
        table = (table.append_column("sequence_id", pa.array(base + bins)).append_column("offset", pa.array(offsets))
                 .append_column("filled", pa.array(filled)))
        yield from table.combine_chunks().to_batches()
    return run


def pack_documents(documents: DataFrame, tokenizer_file: str, *, capacity: int = 2048, end_id: int = 0) -> DataFrame:
    """One row per piece: PIECES, sequence_id, offset.

    A document's ids are its text's, then `end_id`; a null or empty text has only that one. A document
    of more than `capacity` ids is cut into pieces of `capacity`, the last one shorter. start is the
    number of the document's ids before the piece, offset its place in the sequence, ids_crc32 the
    checksum of its ids as little-endian unsigned 32-bit numbers. Repeated rows and rows without a
    doc_id are packed like others; other columns are ignored; an empty table gives an empty result.

    Tasks pack pieces dealt out at random. What doesn't fill a sequence in its task is put together
    and packed once more. `tokenizer_file` must exist on every executor.
    """
    made = documents.select("doc_id", F.col("text").cast("string").alias("text")).mapInArrow(
        _pieces(tokenizer_file, capacity, end_id), PIECES)
    pieces = stored(made, "pieces")

    def packed(rows: DataFrame, base: int) -> DataFrame:
        tasks = 1 + rows.count() // PIECES_PER_TASK
        return stored(rows.repartition(tasks, F.xxhash64("doc_id", "piece", "ids_crc32"))
                      .mapInArrow(_packed(capacity, base), f"{PIECES}, sequence_id long, offset long, filled boolean"), "packed")

    first = packed(pieces, 0)
    rest = first.where("NOT filled").select(*pieces.columns)
    return first.where("filled").unionByName(packed(rest, 1 << 29)).drop("filled")

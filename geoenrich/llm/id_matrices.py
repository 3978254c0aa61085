"""Token-id matrices for training: documents packed into rows of equal length, best fit decreasing.

Each task tokenizes its documents and packs them as it goes, so nothing is shuffled. Pieces are
placed in order of falling length, each into the open row with the least room that still holds it.
A segment tree over the amounts of room finds that row.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tokens import encoder

#: Ids that a task gathers before it packs them, which bounds its memory.
IDS_PER_RUN = 4_000_000

SCHEMA = ("sequence_id long, length int, token_ids binary, position_ids binary, cumulative_lengths array<int>, "
          "segments array<struct<doc_id:long,piece:int,start:long>>")


class RoomTree:
    """A segment tree over amounts of room: which is the least amount, from a given one on, that a row has?"""

    def __init__(self, capacity: int):
        self._leaves = 1 << capacity.bit_length()
        self._rows = [0] * (2 * self._leaves)

    def change(self, room: int, by: int) -> None:
        """`by` more rows have this much room."""
        node = room + self._leaves
        while node:
            self._rows[node] += by
            node >>= 1

    def least(self, room: int) -> int | None:
        """The least amount of room that is at least `room` and that a row has."""
        node = room + self._leaves
        while not self._rows[node]:
            while node & 1:  # a right child: nothing larger below its parent
                node >>= 1
            if not node:
                return None
            node += 1
            if node & (node - 1) == 0:  # past the last node of the level
                return None
        while node < self._leaves:
            node = 2 * node if self._rows[2 * node] else 2 * node + 1
        return node - self._leaves


def best_fit(lengths: list[int], capacity: int) -> list[list[int]]:
    """Items (by index) of each row."""
    tree, by_room, rows = RoomTree(capacity), {}, []
    for item in sorted(range(len(lengths)), key=lambda k: -lengths[k]):
        room = tree.least(lengths[item])
        if room is None:
            room, row = capacity, []
            rows.append(row)
        else:
            row = by_room[room].pop()
            tree.change(room, -1)
        row.append(item)
        left = room - lengths[item]
        by_room.setdefault(left, []).append(row)
        tree.change(left, 1)
    return rows


def _matrices(tokenizer_file: str, capacity: int, end_id: int, pad_id: int, kind: str):
    def batch_of(rows: list[list[tuple]], number: int) -> pa.RecordBatch:
        out = []
        for k, row in enumerate(rows):
            ids, places = np.full(capacity, pad_id, kind), np.zeros(capacity, "<u4")
            sums = [0]
            for _, _, _, part in row:
                ids[sums[-1]:sums[-1] + len(part)] = part
                places[sums[-1]:sums[-1] + len(part)] = np.arange(len(part))
                sums.append(sums[-1] + len(part))
            out.append({"sequence_id": number + k, "length": sums[-1], "token_ids": ids.tobytes(), "position_ids": places.astype(kind).tobytes(),
                        "cumulative_lengths": sums, "segments": [{"doc_id": d, "piece": p, "start": s} for d, p, s, _ in row]})
        return pa.RecordBatch.from_pylist(out, schema)

    schema = pa.schema([("sequence_id", pa.int64()), ("length", pa.int32()), ("token_ids", pa.binary()), ("position_ids", pa.binary()),
                        ("cumulative_lengths", pa.list_(pa.int32())),
                        ("segments", pa.list_(pa.struct([("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64())])))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        number, waiting, held = TaskContext.get().partitionId() << 33, [], 0

        def packed(last: bool) -> Iterator[pa.RecordBatch]:
            nonlocal number, waiting, held
            rows = [[waiting[k] for k in row] for row in best_fit([len(x[3]) for x in waiting], capacity)]
            full = [row for row in rows if last or sum(len(x[3]) for x in row) == capacity]
            if not last and len(full) < len(rows) // 2:
                full = rows  # few pieces fit together: don't carry more and more of them along
            done = {id(row) for row in full}
            waiting = [x for row in rows if id(row) not in done for x in row]
            held = sum(len(x[3]) for x in waiting)
            for k in range(0, len(full), 256):
                yield batch_of(full[k:k + 256], number + k)
            number += len(full)

        for batch in batches:
            doc_ids = batch.column("doc_id").to_pylist()
            for first, ids, offsets in encoder(tokenizer_file).encode(batch.column("text")):
                for k in range(len(offsets) - 1):
                    own = np.append(ids[offsets[k]:offsets[k + 1]], np.uint32(end_id)).astype(kind)
                    waiting += [(doc_ids[first + k], piece, start, own[start:start + capacity])
                                for piece, start in enumerate(range(0, len(own), capacity))]
                    held += len(own)
                if held > IDS_PER_RUN:
                    yield from packed(last=False)
        yield from packed(last=True)
    return run


def token_matrices(documents: DataFrame, tokenizer_file: str, *, vocabulary: int, capacity: int = 2048, end_id: int = 0,
                   pad_id: int = 0) -> DataFrame:
    """One row per training sequence (SCHEMA).

    token_ids and position_ids hold `capacity` little-endian unsigned integers each, of 16 bits if
    `vocabulary` allows, else of 32; stacked, the rows form a matrix. Positions start anew at 0 with
    each segment. cumulative_lengths starts with 0 and ends with length; what follows is padding.
    segments says which document, piece and place each segment comes from.

    A document's ids are its text's, then `end_id`; a null or empty text has only that one. Longer
    documents are cut into pieces of `capacity`, losslessly. Repeated rows and rows without a doc_id
    are packed like others; other columns are ignored; an empty table gives an empty result.
    """
    kind = "<u2" if max(vocabulary, capacity) <= 1 << 16 else "<u4"
    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(
        _matrices(tokenizer_file, capacity, end_id, pad_id, kind), SCHEMA)

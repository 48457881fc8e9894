"""Pack tokenised documents into sequences of a fixed length, best fit first."""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from regatlas.llm.encode import encoder
from regatlas.llm.words import chunks, releasing
from regatlas.session import materialize

PIECES_PER_TASK = 200_000
ENCODE_BYTES = 4 << 20


class CapacityTree:
    """Open bins by remaining capacity, under a segment tree that marks the capacities in use."""

    def __init__(self, capacity: int) -> None:
        self._leaves = 1 << capacity.bit_length()
        self._used = [False] * (2 * self._leaves)
        self._bins: list[list[int]] = [[] for _ in range(self._leaves)]

    def add(self, number: int, capacity: int) -> None:
        self._bins[capacity].append(number)
        node = self._leaves + capacity
        while node and not self._used[node]:
            self._used[node] = True
            node >>= 1

    def take(self, need: int) -> tuple[int, int] | None:
        """Remove the tightest bin with room for ``need``; its number and capacity."""
        used, node = self._used, self._leaves + need
        if not used[node]:
            while node > 1 and (node & 1 or not used[node + 1]):  # up, until a subtree of larger capacities is in use
                node >>= 1
            if node <= 1:
                return None
            node += 1
            while node < self._leaves:  # down to its smallest capacity
                node *= 2
                node += not used[node]
        capacity = node - self._leaves
        number = self._bins[capacity].pop()
        if not self._bins[capacity]:
            used[node] = False
            node >>= 1
            while node and not (used[2 * node] or used[2 * node + 1]):
                used[node] = False
                node >>= 1
        return number, capacity


def best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Bin and offset of every piece: longest first, each into the tightest open bin."""
    bins, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    tree, opened = CapacityTree(capacity), 0
    for i in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[i])
        found = tree.take(length)
        number, room = found or (opened, capacity)
        opened += found is None
        bins[i], offsets[i] = number, capacity - room
        if room > length:
            tree.add(number, room - length)
    return bins, offsets


def _cut(batches: Iterator[pa.RecordBatch], tokenizer: str, end_id: int, capacity: int,
         with_ids: bool) -> Iterator[pa.RecordBatch]:
    end = np.array([end_id], "<u4")
    for batch in chunks(batches, max_bytes=ENCODE_BYTES):
        ids, at = encoder(tokenizer).encode(batch.column("text"))
        rows = []
        for i, (a, b) in enumerate(zip(at[:-1].tolist(), at[1:].tolist())):
            own = np.concatenate([ids[a:b].astype("<u4"), end]).tobytes()
            first = (b - a) % capacity + 1  # the rest is a multiple of the capacity
            cuts = [0, *range(first, b - a + 2, capacity)]
            rows += [(i, k, x, y - x, zlib.crc32(own[4 * x:4 * y]), own[4 * x:4 * y] if with_ids else None)
                     for k, (x, y) in enumerate(zip(cuts[:-1], cuts[1:]))]
        row, piece, start, length, crc, own = zip(*rows)
        yield pa.RecordBatch.from_arrays([
            batch.column("doc_id").take(pa.array(row, pa.int64())), pa.array(piece, pa.int32()), pa.array(start, pa.int64()),
            pa.array(length, pa.int64()), pa.array(crc, pa.int64()), pa.array(own, pa.binary()),
        ], ["doc_id", "piece", "start", "length", "ids_crc32", "ids"])


@releasing
def _place(batches: Iterator[pa.RecordBatch], capacity: int) -> Iterator[pa.RecordBatch]:
    from pyspark import TaskContext

    held = [b for b in batches if b.num_rows]
    if held:
        table = pa.Table.from_batches(held)
        bins, offsets = best_fit(table.column("length").to_numpy(), capacity)
        bins += TaskContext.get().partitionId() << 32
        yield from table.append_column("sequence_id", pa.array(bins)).append_column(
            "offset", pa.array(offsets)).to_batches(max_chunksize=10_000)


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int, capacity: int = 2048, with_ids: bool = False) -> DataFrame:
    """Place every document in a sequence of at most ``capacity`` tokens, with as few sequences as it can.

    ``docs`` has ``doc_id`` and ``text``; a document is its ids and ``end_id``,
    so a null or empty text is the end id alone.  Only longer documents are cut:
    into full sequences, after a first piece with the rest.  Tasks encode the
    texts; then pieces, without texts, are dealt into groups of about
    ``PIECES_PER_TASK``, and each group is packed by best fit decreasing.  A
    group leaves about one sequence partly empty.

    Returns one row per piece: ``doc_id``, ``piece``, ``start`` (in its
    document), ``length``, ``ids_crc32``, ``sequence_id``, ``offset`` and, if
    ``with_ids``, ``ids`` (little-endian 32-bit integers).  Repeated rows are
    packed one by one.
    """
    columns = "doc_id long, piece int, start long, length long, ids_crc32 long, ids binary"
    pieces = materialize(docs.selectExpr("cast(doc_id as long) doc_id", "cast(text as string) text").mapInArrow(
        partial(_cut, tokenizer=tokenizer, end_id=end_id, capacity=capacity, with_ids=with_ids), columns), "pieces")
    groups = -(-pieces.count() // PIECES_PER_TASK) or 1
    placed = pieces.repartition(groups, "doc_id", "piece").mapInArrow(
        partial(_place, capacity=capacity), f"{columns}, sequence_id long, offset long")
    kept = ["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"]
    return placed.select(*kept, *["ids"] * with_ids)

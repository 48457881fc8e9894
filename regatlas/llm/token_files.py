"""Token ids of a corpus as wavelet matrices: one compressed file per shard that answers queries without unpacking.

A wavelet matrix stores one bit plane per bit of an id, highest first, and
sorts the ids stably by each bit in turn.  Counting ones before a position
(rank) or finding the k-th one (select) then leads from a text position to its
id and back.  Planes are cut into blocks that are compressed one by one, with
the number of ones before each block beside them.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from regatlas.llm.encode import encoder
from regatlas.llm.in_order import in_order
from regatlas.llm.words import chunks
from regatlas.session import materialize

SHARD_TOKENS = 1 << 22
BLOCK_BYTES = 1 << 15
RUN = 1 << 16
ENCODE_BYTES = 8 << 20
MAGIC = 0x31544C5657  # "WVLT1"


def _sorted_by(bits: np.ndarray, values: np.ndarray, back: bool = False) -> np.ndarray:
    """Values whose bit is 0, then those whose bit is 1, each in their order; or ``back`` from that to the bits' order.

    Goes through runs that fit the processor's cache.
    """
    out = np.empty_like(values)
    ends = [0, len(bits) - int(np.count_nonzero(bits))]
    for at in range(0, len(bits), RUN):
        run = slice(at, at + RUN)
        for one, own in enumerate((~bits[run], bits[run])):
            own = np.flatnonzero(own)
            sorted_run = slice(ends[one], ends[one] + len(own))
            if back:
                out[run][own] = values[sorted_run]
            else:
                out[sorted_run] = values[run].take(own)
            ends[one] += len(own)
    return out


def build(ids: np.ndarray, doc_ids: np.ndarray, known: np.ndarray, lengths: np.ndarray, first: tuple[int, int]) -> bytes:
    """One shard file. ``known`` marks documents that have an id; ``first`` is the shard's place in the corpus order."""
    ids = ids.astype(np.uint32 if len(ids) and ids.max() > 0xFFFF else np.uint16)
    planes = max(1, int(ids.max(initial=0)).bit_length())
    pack = zstandard.ZstdCompressor(level=1).compress
    blocks, sizes, ones = [], [], []
    for bit in range(planes - 1, -1, -1):
        is_one = ((ids >> bit) & 1).astype(bool)
        packed = np.packbits(is_one)
        count = 0
        for at in range(0, len(packed), BLOCK_BYTES):
            block = packed[at:at + BLOCK_BYTES]
            blocks.append(pack(block.tobytes()))
            sizes.append(len(blocks[-1]))
            ones.append(count)
            count += int(np.bitwise_count(block).sum())
        ones.append(count)
        ids = _sorted_by(is_one, ids)
    head = np.array([MAGIC, *first, len(doc_ids), len(ids), planes], "<i8")
    return b"".join([head.tobytes(), doc_ids.astype("<i8").tobytes(), lengths.astype("<i8").tobytes(),
                     np.array(sizes, "<i8").tobytes(), np.array(ones, "<i8").tobytes(),
                     known.astype(np.uint8).tobytes(), *blocks])


class TokenFile:
    """Reads one shard file; only the blocks that a query touches are unpacked."""

    def __init__(self, content: bytes) -> None:
        magic, part, number, docs, self.n_tokens, self.planes = np.frombuffer(content, "<i8", 6).tolist()
        if magic != MAGIC:
            raise ValueError("not a token file")
        self.place = part, number
        self._per_plane = -(-self.n_tokens // (8 * BLOCK_BYTES))
        at = 48

        def take(n: int, kind: str) -> np.ndarray:
            nonlocal at
            out = np.frombuffer(content, kind, n, at)
            at += out.nbytes
            return out

        self.doc_ids, self.lengths = take(docs, "<i8"), take(docs, "<i8")
        sizes = take(self.planes * self._per_plane, "<i8")
        self._ones = take(self.planes * (self._per_plane + 1), "<i8").reshape(self.planes, -1)
        self.known = take(docs, "u1").astype(bool)
        self._at = at + np.r_[0, np.cumsum(sizes)]
        self._content, self._unpack = content, zstandard.ZstdDecompressor().decompress

    def _block(self, plane: int, block: int) -> np.ndarray:
        k = plane * self._per_plane + block
        return np.frombuffer(self._unpack(self._content[self._at[k]:self._at[k + 1]]), np.uint8)

    def _zeros(self, plane: int) -> int:
        return self.n_tokens - int(self._ones[plane, -1])

    def _rank(self, plane: int, position: int) -> int:
        """Ones of a plane before a position."""
        block, bit = divmod(position, 8 * BLOCK_BYTES)
        if not bit:
            return int(self._ones[plane, block])
        bits = self._block(plane, block)
        last = np.unpackbits(bits[bit // 8:bit // 8 + 1])[:bit % 8].sum()
        return int(self._ones[plane, block] + np.bitwise_count(bits[:bit // 8]).sum() + last)

    def _select(self, plane: int, one: bool, k: int) -> int:
        """Position of the k-th (from 0) one or zero of a plane."""
        before = self._ones[plane, :-1]
        if not one:
            before = np.arange(self._per_plane) * 8 * BLOCK_BYTES - before
        block = int(np.searchsorted(before, k, side="right")) - 1
        bits = np.unpackbits(self._block(plane, block)) == one
        return block * 8 * BLOCK_BYTES + int(np.flatnonzero(bits)[k - int(before[block])])

    def token(self, position: int) -> int:
        """The id at a position."""
        if not 0 <= position < self.n_tokens:
            raise IndexError(position)
        value = 0
        for plane in range(self.planes):
            ones = self._rank(plane, position)
            one = self._rank(plane, position + 1) > ones
            position = self._zeros(plane) + ones if one else position - ones
            value = 2 * value + one
        return value

    def _range(self, token: int, begin: int, end: int) -> tuple[int, int]:
        for plane in range(self.planes):
            low, high = self._rank(plane, begin), self._rank(plane, end)
            if token >> (self.planes - 1 - plane) & 1:
                begin, end = self._zeros(plane) + low, self._zeros(plane) + high
            else:
                begin, end = begin - low, end - high
        return begin, end

    def count(self, token: int, begin: int = 0, end: int | None = None) -> int:
        """How often an id occurs from ``begin`` up to ``end``."""
        if token < 0 or token.bit_length() > self.planes:
            return 0
        low, high = self._range(token, begin, self.n_tokens if end is None else end)
        return high - low

    def occurrence(self, token: int, k: int) -> int:
        """Position of the k-th occurrence (from 0) of an id."""
        if not 0 <= k < self.count(token):
            raise IndexError(k)
        position = self._range(token, 0, self.n_tokens)[0] + k
        for plane in range(self.planes - 1, -1, -1):
            one = bool(token >> (self.planes - 1 - plane) & 1)
            position = self._select(plane, one, position - self._zeros(plane) if one else position)
        return position

    def ids(self) -> np.ndarray:
        """All ids in text order."""
        out = np.zeros(self.n_tokens, np.uint16 if self.planes <= 16 else np.uint32)
        for plane in range(self.planes - 1, -1, -1):
            packed = [self._block(plane, b) for b in range(self._per_plane)]
            one = np.unpackbits(np.concatenate(packed), count=self.n_tokens).view(bool) if packed else out.astype(bool)
            out = _sorted_by(one, out, back=True) | (one.astype(out.dtype) << (self.planes - 1 - plane))
        return out


def _encode(batches: Iterator[pa.RecordBatch], tokenizer: str, end_id: int) -> Iterator[pa.RecordBatch]:
    held: list[tuple] = []
    number, part = 0, 0

    def shard() -> pa.RecordBatch:
        ids, docs, known, lengths = (np.concatenate(x) for x in zip(*held))
        held.clear()
        return pa.RecordBatch.from_arrays(
            [pa.array([build(ids, docs, known, lengths, (part, number))], pa.binary())], ["content"])

    for batch in chunks(batches, max_bytes=ENCODE_BYTES):
        batch = batch.filter(pa.compute.invert(batch.column("guest")))
        if not batch.num_rows:
            continue
        part = batch.column("part")[0].as_py()
        ids, at = encoder(tokenizer).encode(batch.column("text"))
        doc = batch.column("doc_id")
        held.append((np.insert(ids, at[1:], end_id), doc.fill_null(0).to_numpy(),
                     doc.is_valid().to_numpy(zero_copy_only=False), np.diff(at) + 1))
        if sum(len(h[0]) for h in held) >= SHARD_TOKENS:
            yield shard()
            number += 1
    if held:
        yield shard()


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int) -> None:
    """Encode the texts in ascending id order and write them as shard files into a new ``folder``.

    ``tokenizer`` is a ``tokenizers`` file that every executor can open;
    ``end_id`` is appended to each document.  A null text has the end id alone;
    documents without an id come last.  Spark's text writer puts each shard's
    bytes, unchanged but for a final line end, into a file of its own, so files
    reach any store that Spark writes to and only finished tasks leave any.
    """
    shards = in_order(docs).mapInArrow(partial(_encode, tokenizer=tokenizer, end_id=end_id), "content binary")
    shards.select(F.col("content").cast("string")).write.option("maxRecordsPerFile", 1).text(folder)


def _decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for content in batch.column("content"):
            shard = TokenFile(content.as_buffer().to_pybytes())
            ids = shard.ids().astype("<u4").tobytes()
            end = 4 * np.cumsum(shard.lengths)
            begin = end - 4 * shard.lengths
            n = len(end)
            yield pa.RecordBatch.from_arrays([
                pa.array(np.full(n, shard.place[0])), pa.array(np.full(n, shard.place[1])),
                pa.array(shard.doc_ids, mask=~shard.known), pa.array(begin // 4), pa.array(shard.lengths),
                pa.array([zlib.crc32(ids[a:b]) for a, b in zip(begin.tolist(), end.tolist())], pa.int64()),
            ], ["part", "number", "doc_id", "start", "n_tokens", "ids_crc32"])


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Per document of a folder of token files: ``doc_id``, ``start``, ``n_tokens`` and ``ids_crc32``.

    ``start`` counts the ids of all documents before it, in this shard and the
    earlier ones; the checksum is over the ids as little-endian 32-bit integers.
    """
    place = "part long, number long, doc_id long, start long, n_tokens long, ids_crc32 long"
    docs = materialize(spark.read.format("binaryFile").load(folder).select("content").mapInArrow(_decode, place), "token-digests")
    # One row per shard of some millions of tokens.
    earlier = Window.orderBy("part", "number").rowsBetween(Window.unboundedPreceding, -1)
    before = materialize(docs.groupBy("part", "number").agg(F.sum("n_tokens").alias("n")).select(
        "part", "number", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before")), "token-offsets")
    return docs.join(before, ["part", "number"]).select(
        "doc_id", (F.col("start") + F.col("before")).alias("start"), "n_tokens", "ids_crc32")

"""Join documents whose word-shingle sets are similar, and label the groups that the links form.

Shingles are hashed into groups.  A document is a point whose coordinates
count its shingles per group, and the summed coordinate minima of two points
bound the overlap of their sets.  Points meet in tasks by the exact content of
single groups: two sets above the threshold differ in so few shingles that
some groups stay untouched.  Where points meet, a packed R-tree over them finds
the pairs whose bound reaches the threshold, and the full sets decide.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regatlas.llm.words import SPACED_LOWER, chunks, mix, releasing, shingle_sets
from regatlas.operators.graph import connected_components
from regatlas.session import materialize

SIGNATURES = 48  # per size class; a link at the very threshold is missed with a chance below 1e-9
SIZE_STEP = 1.5  # a size class ends at this multiple of its start
DIMENSIONS = 128
LEAF = 32
TILE = 4096  # points of one bucket compared in one task at most


def _class_edges() -> np.ndarray:
    edges = [1]
    while edges[-1] < 1 << 40:
        edges.append(max(edges[-1] + 1, int(edges[-1] * SIZE_STEP)))
    return np.array(edges)


_EDGES = _class_edges()


def signatures(shingles: np.ndarray, percent: int) -> np.ndarray:
    """Hashes of the contents of some shingle groups, at least one of which similar sets share.

    A size class holds the pairs whose smaller set has a size in it; a set
    takes part in the classes where it can be the smaller or the larger one.
    With sets of a class differing in at most k shingles, shingles are dealt
    into k + 1 groups, again with other hashes until there are enough groups.
    """
    n = len(shingles)
    if not n:
        return shingles
    lowest, own = np.searchsorted(_EDGES, [-(-n * percent // 100), n], side="right") - 1
    found = []
    for size_class in range(lowest, own + 1):
        largest = int(_EDGES[size_class + 1]) - 1
        differing = largest * (100 - percent) // percent
        if not differing:
            continue  # only equal sets link, and those are joined before
        groups = differing + 1
        rounds = -(-SIGNATURES // groups)
        seeds = np.arange(1, rounds + 1, dtype=np.uint64) * np.uint64(0xA24BAED4963EE407)
        values = mix(shingles[None, :] ^ seeds[:, None])
        group = ((values >> np.uint64(32)) * np.uint64(groups) >> np.uint64(32)).astype(np.int64)
        group += np.arange(rounds)[:, None] * groups
        taken = group < SIGNATURES
        group, values = group[taken], mix(values[taken])
        low = np.bincount(group, (values & np.uint64(0xFFFFFFFF)).astype(np.float64), SIGNATURES)
        high = np.bincount(group, (values >> np.uint64(32)).astype(np.float64), SIGNATURES)
        content = mix(low.astype(np.uint64)) + high.astype(np.uint64)
        label = np.arange(SIGNATURES, dtype=np.uint64) + np.uint64(int(size_class) * SIGNATURES)
        found.append(mix(content ^ mix(label + np.uint64(1)))[low + high > 0])
    return np.unique(np.concatenate(found)) if found else shingles[:0]


def _describe(batches: Iterator[pa.RecordBatch], words: int, percent: int) -> Iterator[pa.RecordBatch]:
    for batch in chunks(batches):
        sets = shingle_sets(batch.column("text"), words, SPACED_LOWER)
        yield pa.RecordBatch.from_arrays([
            batch.column("doc_id"),
            pa.array([len(s) for s in sets], pa.int64()),
            pa.array([hashlib.blake2b(s.tobytes(), digest_size=16).digest() for s in sets], pa.binary()),
            pa.array([signatures(s, percent).view(np.int64) for s in sets], pa.list_(pa.int64())),
        ], ["doc_id", "n_shingles", "digest", "signatures"])


def _gather(batches: Iterator[pa.RecordBatch]) -> pa.Table | None:
    kept = [b for b in batches if b.num_rows]
    return pa.Table.from_batches(kept) if kept else None


@releasing
def _meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of the (key, doc_id) rows of whole keys, those whose key has several documents, in tiles of bounded size."""
    table = _gather(batches)
    if table is None:
        return
    key, doc = table.column("key").to_numpy(), table.column("doc_id").to_numpy()
    order = np.lexsort((doc, key))
    key, doc = key[order], doc[order]
    start = np.flatnonzero(np.r_[True, key[1:] != key[:-1]])
    size = np.diff(np.r_[start, len(key)])
    of = np.repeat(np.arange(len(start)), size)
    rank, size = np.arange(len(key)) - start[of], size[of]
    several = size > 1
    key, doc, size, block, blocks = (x[several] for x in (key, doc, size, rank // TILE, -(-size // TILE)))
    for other in range(int(blocks.max(initial=0))):
        at = blocks > other
        low, high = np.minimum(block[at], other), np.maximum(block[at], other)
        tile = mix(key[at].view(np.uint64) + (low * (1 << 20) + high).astype(np.uint64))
        yield pa.RecordBatch.from_arrays(
            [pa.array(tile.view(np.int64)), pa.array(doc[at]), pa.array(size[at])], ["tile", "doc_id", "met"])


def _count_points(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    for batch in chunks(batches):
        sets = shingle_sets(batch.column("text"), words, SPACED_LOWER)
        points = [np.bincount((s >> np.uint64(57)).astype(np.int64), minlength=DIMENSIONS).astype("<u4") for s in sets]
        yield pa.RecordBatch.from_arrays([
            batch.column("doc_id"),
            pa.array([p.tobytes() for p in points], pa.binary()),
            pa.array([s.tobytes() for s in sets], pa.binary()),
        ], ["doc_id", "point", "shingles"])


def _tree_order(points: np.ndarray) -> np.ndarray:
    """Order points so that runs of ``LEAF`` lie close: halve on the coordinate that varies most, again and again."""
    parts, done = [np.arange(len(points))], []
    while parts:
        part = parts.pop()
        if len(part) <= LEAF:
            done.append(part)
            continue
        axis = points[part].var(axis=0).argmax()
        half = -(-len(part) // 2 // LEAF) * LEAF
        part = part[np.argsort(points[part, axis], kind="stable")]
        parts += [part[half:], part[:half]]
    return np.concatenate(done)


def _possible(low: np.ndarray, high: np.ndarray, left: np.ndarray, right: np.ndarray, percent: int) -> np.ndarray:
    """Which pairs of boxes can hold linked points: their largest overlap against their smallest sizes."""
    keep = np.zeros(len(left), bool)
    size = low.sum(axis=1, dtype=np.int64)
    for i in range(0, len(left), 1 << 14):
        a, b = left[i:i + (1 << 14)], right[i:i + (1 << 14)]
        overlap = np.minimum(high[a], high[b]).sum(axis=1, dtype=np.int64)
        keep[i:i + (1 << 14)] = (100 + percent) * overlap >= percent * (size[a] + size[b])
    return keep


def close_pairs(points: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """All pairs of points whose summed coordinate minima allow the similarity, by descending a packed R-tree."""
    order = _tree_order(points)
    low = high = points[order]
    levels = [(low, high)]
    while len(low) > LEAF:
        at = np.arange(0, len(low), LEAF)
        low, high = np.minimum.reduceat(low, at), np.maximum.reduceat(high, at)
        levels.append((low, high))
    left, right = np.triu_indices(len(low))
    for depth in range(len(levels) - 1, -1, -1):
        low, high = levels[depth]
        if depth < len(levels) - 1:  # from pairs of nodes to pairs of their children
            a, b = np.divmod(np.arange(LEAF * LEAF), LEAF)
            left, right = (left[:, None] * LEAF + a).ravel(), (right[:, None] * LEAF + b).ravel()
            inside = (right < len(low)) & (left < len(low)) & (left <= right)
            left, right = left[inside], right[inside]
        if depth == 0:
            apart = left < right
            left, right = left[apart], right[apart]
        keep = _possible(low, high, left, right, percent)
        left, right = left[keep], right[keep]
    return order[left], order[right]


def _closest(points: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Which pairs hold, for one of their points, its largest overlap bound relative to the sizes."""
    overlap = np.concatenate([np.minimum(points[left[i:i + (1 << 14)]], points[right[i:i + (1 << 14)]]).sum(axis=1)
                              for i in range(0, len(left), 1 << 14)] or [np.zeros(0)])
    size = points.sum(axis=1)
    order = np.argsort(-overlap / (size[left] + size[right]), kind="stable")
    ends = np.stack([left[order], right[order]], axis=1).ravel()
    return np.unique(order[np.unique(ends, return_index=True)[1] // 2])


@releasing
def _search(batches: Iterator[pa.RecordBatch], percent: int, closest: bool) -> Iterator[pa.RecordBatch]:
    """Pairs of documents of one tile that the bound lets through and that no links join yet.

    With ``closest``, only each document's most promising pair over these tiles.
    """
    table = _gather(batches)
    if table is None:
        return
    tile, doc, label = (table.column(c).to_numpy() for c in ("tile", "doc_id", "label"))
    points = np.frombuffer(b"".join(table.column("point").to_pylist()), "<u4").reshape(-1, DIMENSIONS).astype(np.int32)
    order = np.argsort(tile, kind="stable")
    bounds = np.flatnonzero(np.r_[True, np.diff(tile[order]) != 0, True])
    small, pairs = {}, [np.zeros((0, 2), np.int64)]

    def flush() -> None:
        if small:
            left, right = (np.concatenate(x) for x in zip(*small.values()))
            apart = label[left] != label[right]
            left, right = left[apart], right[apart]
            keep = _possible(points, points, left, right, percent)
            left, right = left[keep], right[keep]
            if closest:
                best = _closest(points, left, right)
                left, right = left[best], right[best]
            found = np.stack([doc[left], doc[right]], axis=1)
            pairs[:] = [np.unique(np.concatenate([*pairs, np.sort(found, axis=1)]), axis=0)]
            small.clear()

    waiting = 0
    for begin, end in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        rows = order[begin:end]
        if (label[rows] == label[rows[0]]).all():
            continue
        if len(rows) <= LEAF:
            left, right = np.triu_indices(len(rows), 1)
        else:
            left, right = close_pairs(points[rows], percent)
        small[begin] = rows[left], rows[right]
        waiting += len(left)
        if waiting > 1 << 18:
            flush()
            waiting = 0
    flush()
    # One row per document with all its partners here; other tasks find many of the same.
    first, start = np.unique(pairs[0][:, 0], return_index=True)
    partners = pa.ListArray.from_arrays(pa.array(np.r_[start, len(pairs[0])].astype(np.int32)), pa.array(pairs[0][:, 1]))
    yield pa.RecordBatch.from_arrays([pa.array(first), partners], ["a", "b"])


@releasing
def _verify(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keep = []
        for x, y in zip(batch.column("left").to_pylist(), batch.column("right").to_pylist()):
            x, y = np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)
            both = np.sort(np.concatenate([x, y]), kind="stable")
            shared = int((both[1:] == both[:-1]).sum())
            keep.append(100 * shared >= percent * (len(both) - shared))
        yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))


def _linked(pairs: DataFrame, points: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose full shingle sets reach the similarity."""
    left = points.select(F.col("doc_id").alias("a"), F.col("shingles").alias("left"))
    right = points.select(F.col("doc_id").alias("b"), F.col("shingles").alias("right"))
    return (pairs.join(left, "a").join(right, "b").select("a", "b", "left", "right")
            .mapInArrow(partial(_verify, percent=percent), "a long, b long"))


def _components(links: DataFrame) -> DataFrame:
    """(node, component) of all documents in the links (a, b)."""
    ends = links.select(F.explode(F.array("a", "b")).alias("node"), F.col("a").alias("key"))
    return connected_components(ends.select("node"), ends)


def similar_groups(docs: DataFrame, words: int = 4, percent: int = 85) -> DataFrame:
    """Label documents by the groups that links between similar shingle sets form.

    ``docs`` has ``doc_id`` (long) and ``text``; other columns are ignored.
    Words are runs of anything but ASCII white space with A-Z lower-cased.  Two
    documents link when ``100 * |A and B| >= percent * |A or B|`` over their
    distinct ``words``-word shingles; a shorter text counts as one shingle.

    Returns one row per input row: ``doc_id``, ``n_shingles`` and
    ``component_id``, the smallest id reachable by links.  A null or wordless
    text has no shingles and is its own component.  Rows without an id keep a
    null component; rows that share an id count as one document.  Equal sets
    are joined first, so copies cost one row each.  Then each document is
    compared with one other, the one that meets the most.  Only documents that
    those links leave apart are compared further.
    """
    profiles = materialize(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        partial(_describe, words=words, percent=percent),
        "doc_id long, n_shingles long, digest binary, signatures array<long>"), "shingle-profiles")
    filled = profiles.where(F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0))
    classes = materialize(filled.groupBy("digest").agg(F.min("doc_id").alias("first_id")), "shingle-classes")
    firsts = filled.join(classes.select("digest", F.col("first_id").alias("doc_id")), ["doc_id", "digest"], "left_semi")
    meetings = materialize(
        firsts.select("doc_id", F.explode("signatures").alias("key")).repartition("key")
        .mapInArrow(_meet, "tile long, doc_id long, met long"), "shingle-meetings")

    # The original of many edited copies meets more documents than they do: try it first.
    met = materialize(meetings.groupBy("doc_id").agg(F.sum("met").alias("met")), "shingle-meetings")
    hubs = meetings.select("tile", "doc_id").join(met, "doc_id").groupBy("tile").agg(
        F.max(F.struct("met", (-F.col("doc_id")).alias("id"))).alias("hub"))
    to_hub = (meetings.select("tile", "doc_id").join(hubs, "tile").where(F.col("doc_id") != -F.col("hub.id"))
              .groupBy("doc_id").agg(F.max("hub").alias("hub")).select(F.col("doc_id").alias("a"), (-F.col("hub.id")).alias("b")))
    points = materialize(
        docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).join(met, "doc_id", "left_semi")
        .mapInArrow(partial(_count_points, words=words), "doc_id long, point binary, shingles binary"), "shingle-points")
    first_links = materialize(_linked(to_hub, points, percent).distinct(), "shingle-links")
    links = first_links
    # First each document's closest partner, then all pairs between the groups that are still apart.
    for closest in (True, False):
        labels = _components(links).select(F.col("node").alias("doc_id"), F.col("component").alias("label"))
        placed = (points.select("doc_id", "point").join(labels, "doc_id", "left")
                  .withColumn("label", F.coalesce("label", "doc_id")))
        pairs = (meetings.select("tile", "doc_id").join(placed, "doc_id").repartition("tile")
                 .select("tile", "doc_id", "label", "point")
                 .mapInArrow(partial(_search, percent=percent, closest=closest), "a long, b array<long>")
                 .groupBy("a").agg(F.array_distinct(F.flatten(F.collect_list("b"))).alias("b"))
                 .select("a", F.explode("b").alias("b")))
        links = links.unionByName(materialize(_linked(pairs, points, percent).distinct(), "shingle-links"))
    merged = _components(links)
    named = (classes.join(merged.withColumnRenamed("node", "first_id"), "first_id", "left")
             .select("digest", F.coalesce("component", "first_id").alias("component_id")))
    return (profiles.select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("digest")).alias("digest"))
            .join(named, "digest", "left")
            .select("doc_id", "n_shingles",
                    F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id")))

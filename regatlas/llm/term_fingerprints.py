"""Fingerprints of documents from their telling terms (I-Match), robust to edits by random lexicons."""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regatlas.llm.in_order import in_order
from regatlas.llm.words import LETTERS_LOWER, chunks, mix, word_hashes

#: Terms in this share of all documents, from and to, tell documents apart.
RAREST, COMMONEST = 0.0005, 0.05
LEXICONS = 64
TERMS_PER_LEXICON = 0.7
_SEEDS = np.arange(1, LEXICONS + 1, dtype=np.uint64) * np.uint64(0xA24BAED4963EE407)


def _distinct(texts: pa.Array) -> list[np.ndarray]:
    hashes, at = word_hashes(texts, LETTERS_LOWER)
    return [np.unique(hashes[a:b]) for a, b in zip(at[:-1].tolist(), at[1:].tolist())]


def _count_terms(batches: Iterator[pa.RecordBatch], rarest: float, only: np.ndarray | None) -> Iterator[pa.RecordBatch]:
    """Document counts of one partition's terms: of those ``only``, or else of those that are common enough here."""
    terms, counts, docs = np.zeros(0, np.uint64), np.zeros(0, np.int64), 0
    for batch in chunks(batches):
        docs += batch.num_rows
        found = np.concatenate([np.zeros(0, np.uint64), *_distinct(batch.column("text"))])
        if only is not None:
            found = found[np.isin(found, only)]
        found, n = np.unique(found, return_counts=True)
        merged, place = np.unique(np.concatenate([terms, found]), return_inverse=True)
        counts = np.bincount(place, np.concatenate([counts, n]), len(merged)).astype(np.int64)
        terms = merged
    if only is None:
        kept = counts >= rarest * docs
        terms, counts = terms[kept], counts[kept]
    for i in range(0, len(terms), 100_000):
        part = slice(i, i + 100_000)
        yield pa.RecordBatch.from_arrays([
            pa.array(terms[part].view(np.int64)), pa.array(counts[part]), pa.array(np.full(len(terms[part]), docs))],
            ["term", "n", "docs"])


def lexicon(docs: DataFrame, rarest: float = RAREST, commonest: float = COMMONEST) -> np.ndarray:
    """Sorted hashes of the terms whose share of documents, and so whose IDF, lies in the band.

    Two passes count exactly without moving all terms (Savasere et al.): the
    first finds the terms that some partition holds in at least half the
    ``rarest`` share of its documents, the second counts those everywhere.  A
    text's terms can be that common only so often, so at most
    ``2 / rarest`` times the mean number of terms in a text get this far,
    whatever the number of documents; that is what the driver gathers.
    """
    rows, schema = docs.selectExpr("cast(text as string) text"), "term long, n long, docs long"
    total = docs.count()
    local = rows.mapInArrow(partial(_count_terms, rarest=rarest / 2, only=None), schema)
    # Where a term was not reported, it is in fewer than half the rarest share.
    possible = local.groupBy("term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs")).where(
        F.col("n") + (total - F.col("docs")) * (rarest / 2) >= rarest * total).select("term")
    only = np.sort(possible.toArrow().column("term").to_numpy().view(np.uint64))
    exact = rows.mapInArrow(partial(_count_terms, rarest=rarest, only=only), schema).groupBy("term").agg(F.sum("n").alias("n"))
    band = exact.where(F.col("n").between(rarest * total, max(commonest * total, 1))).select("term")
    return np.sort(band.toArrow().column("term").to_numpy().view(np.uint64))


def fingerprint(terms: np.ndarray, band: np.ndarray) -> str:
    """Hashes of a text's terms in several random lexicons.

    Only terms of the band count, or all if the text has none of those.  Each
    lexicon holds a random share of the terms, small enough that about one of
    the text's is in it, so an edit leaves many lexicons alone.  Shares are
    powers of a half; two neighbouring ones are used, so that texts of similar
    length have one in common.
    """
    if len(band) and len(terms):
        kept = terms[band[np.minimum(np.searchsorted(band, terms), len(band) - 1)] == terms]
        terms = kept if len(kept) else terms
    level = max(0, math.floor(math.log2(max(1, len(terms)) / TERMS_PER_LEXICON)))
    drawn = mix(terms[None, :] ^ _SEEDS[:, None])
    parts = []
    for share in (level, level + 1):
        inside = drawn < np.uint64((1 << 64 - share) - 1)
        values = (np.where(inside, mix(drawn), np.uint64(0)).sum(axis=1, dtype=np.uint64) >> np.uint64(48)).astype(">u2")
        values[inside.any(axis=1) & (values == 0)] = 1
        parts.append(f"{share:02x}{values.tobytes().hex()}")
    return "".join(parts)


def likeness(a: str, b: str) -> float:
    """The share of equal hashes among the lexicons that hold a term of either text; 1 for equal fingerprints."""
    if a == b:
        return 1.0
    width = 2 + 4 * LEXICONS
    own = {x[:2]: x[2:] for x in (a[:width], a[width:])}
    same = used = 0
    for other in (b[:width], b[width:]):
        if other[:2] in own:
            x, y = (np.frombuffer(bytes.fromhex(v), ">u2") for v in (own[other[:2]], other[2:]))
            used += int(((x > 0) | (y > 0)).sum())
            same += int(((x == y) & (x > 0)).sum())
    return same / used if used else 0.0


def _compare(batches: Iterator[pa.RecordBatch], band: np.ndarray) -> Iterator[pa.RecordBatch]:
    held: tuple | None = None  # the last document so far; it waits for the next one
    for batch in chunks(batches):
        texts = [t or "" for t in batch.column("text").to_pylist()]
        marks = [fingerprint(t, band) for t in _distinct(batch.column("text"))]
        rows = list(zip(batch.column("doc_id").to_pylist(), texts, marks, batch.column("guest").to_pylist()))
        rows = [held, *rows] if held else rows
        held = rows[-1]
        yield from _edited(rows, band)
    if held and not held[3]:  # only where no row has an id
        yield from _edited([held, (None, "", fingerprint(np.zeros(0, np.uint64), band), True)], band)


def _edited(rows: list[tuple], band: np.ndarray) -> Iterator[pa.RecordBatch]:
    pairs = [(a, b) for a, b in zip(rows, rows[1:]) if not a[3]]
    if not pairs:
        return
    texts = [a[1][:len(a[1]) - len(a[1]) // 4] + b[1][:len(a[1]) // 4] for a, b in pairs]
    marks = [fingerprint(t, band) for t in _distinct(pa.array(texts, pa.large_string()))]
    yield pa.RecordBatch.from_arrays([
        pa.array([a[0] for a, _ in pairs], pa.int64()), pa.array([len(a[1]) for a, _ in pairs], pa.int64()),
        pa.array([hashlib.sha256(t.encode()).hexdigest() for t in texts]), pa.array([a[2] for a, _ in pairs]), pa.array(marks),
        pa.array([likeness(a[2], m) for (a, _), m in zip(pairs, marks)]), pa.array([likeness(a[2], b[2]) for a, b in pairs]),
    ], ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"])


def _mark(batches: Iterator[pa.RecordBatch], band: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch in chunks(batches):
        marks = [fingerprint(t, band) for t in _distinct(batch.column("text"))]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(marks, pa.string())], ["doc_id", "fingerprint"])


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``fingerprint`` of every row; equal texts have equal fingerprints, and a null counts as empty."""
    return docs.selectExpr("cast(doc_id as long) doc_id", "cast(text as string) text").mapInArrow(
        partial(_mark, band=lexicon(docs)), "doc_id long, fingerprint string")


def edit_robustness(docs: DataFrame) -> DataFrame:
    """How well fingerprints survive an edit and tell different documents apart.

    Each text is edited: its last quarter gives way to the start of the next
    document's text, by ascending id, and the first document follows the last.
    Returns per row ``doc_id``, ``n_chars``, ``edited_sha256``, ``fingerprint``,
    ``edited_fingerprint``, and the ``likeness`` of its fingerprint to the
    edited text's and to the next document's as ``near_edited`` and
    ``near_next``.  Null texts count as empty; rows without an id come last.
    """
    return in_order(docs).mapInArrow(partial(_compare, band=lexicon(docs)), (
        "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
        "near_edited double, near_next double"))

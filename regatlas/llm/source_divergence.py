"""Audit how far the sources of each language diverge in their choice of words.

Term counts form a sparse matrix of groups (a source within a language) by
terms.  For each group, its terms are looked up in the term-major index, and
every posting found there is added to a dense accumulator with one cell per
peer, so no pair of postings is ever emitted.  Terms that one of two groups
lacks still count there with a small probability; those parts follow from the
counts of each group alone and correct the accumulated sums.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from regatlas.llm.words import LETTERS_LOWER, chunks, release_memory, text_bytes, word_hashes
from regatlas.session import materialize

UNIT = 1_000_000_000  # probabilities are whole numbers of billionths
COUNT_BYTES = 8 << 20  # text whose terms are counted at once
MERGE_ROWS = 1_000_000  # counts that wait before equal terms are added up
POSTINGS_PER_BLOCK = 250_000
GROUPS_PER_TILE = 1_000

# Terms are runs of ASCII letters and of characters beyond ASCII; any other byte becomes a space.
_FOLD = np.full(256, 32, np.uint8)
_FOLD[65:91] = np.arange(97, 123)
_FOLD[97:123] = np.arange(97, 123)
_FOLD[128:] = np.arange(128, 256)
_COUNTS = pa.schema([("lang", pa.string()), ("source", pa.string()), ("term", pa.string()), ("n", pa.int64()),
                     ("docs", pa.int64())])


def _chunk_counts(batch: pa.RecordBatch) -> pa.Table | None:
    """Per language, source and term of a chunk of texts: occurrences and documents."""
    data, offsets = text_bytes(batch.column("text"))
    folded = pa.LargeStringArray.from_buffers(len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(_FOLD[data]))
    pieces = pc.split_pattern(folded, " ")
    terms = pieces.flatten().dictionary_encode()
    doc = np.repeat(np.arange(len(pieces)), pc.list_value_length(pieces).to_numpy(zero_copy_only=False))
    code = terms.indices.to_numpy(zero_copy_only=False).astype(np.int64)
    named = pc.not_equal(terms.dictionary, "").to_numpy(zero_copy_only=False)  # between two separators is no term
    doc, code = doc[named[code]], code[named[code]]
    if not len(code):
        return None
    n_terms = len(terms.dictionary)
    in_doc, count = np.unique(doc * n_terms + code, return_counts=True)
    doc, code = np.divmod(in_doc, n_terms)
    firsts: dict[tuple, int] = {}
    names = zip(batch.column("lang").to_pylist(), batch.column("source").to_pylist())
    group = np.array([firsts.setdefault(name, i) for i, name in enumerate(names)])
    found, place = np.unique(group[doc] * n_terms + code, return_inverse=True)
    first, code = np.divmod(found, n_terms)
    return pa.table([batch.column("lang").take(pa.array(first)), batch.column("source").take(pa.array(first)),
                     terms.dictionary.take(pa.array(code)).cast(pa.string()),
                     np.bincount(place, count).astype(np.int64), np.bincount(place)], _COUNTS)


def _add_up(tables: list[pa.Table]) -> pa.Table:
    sums = pa.concat_tables(tables).group_by(["lang", "source", "term"]).aggregate([("n", "sum"), ("docs", "sum")])
    return sums.rename_columns(_COUNTS.names).combine_chunks()


def _merged(tables: Iterator[pa.Table]) -> Iterator[pa.Table]:
    """Add up equal keys whenever many rows wait; the tables that come out hold each key once."""
    waiting, rows, merged = [], 0, 0
    for table in tables:
        waiting.append(table)
        rows += table.num_rows
        if rows > merged + MERGE_ROWS:
            waiting = [_add_up(waiting)]
            rows = merged = waiting[0].num_rows
    if waiting:
        yield _add_up(waiting)


def _count_terms(batches: Iterator[pa.RecordBatch], parts: int) -> Iterator[pa.RecordBatch]:
    """The task's term counts, dealt out by term: one row per part, which holds its counts as Arrow data."""
    tables = (_chunk_counts(batch) for batch in chunks(batches, max_bytes=COUNT_BYTES))
    for counts in _merged(t for t in tables if t is not None):
        part = word_hashes(counts["term"].combine_chunks(), LETTERS_LOWER)[0] % np.uint64(parts)
        order = np.argsort(part, kind="stable")
        present, starts = np.unique(part[order], return_index=True)
        dealt = counts.take(pa.array(order)).combine_chunks().to_batches()[0]
        for number, first, last in zip(present, starts, [*starts[1:], len(order)]):
            block = pa.RecordBatch.from_arrays([c.take(pa.array(np.arange(first, last))) for c in dealt.columns], schema=_COUNTS)
            yield pa.RecordBatch.from_arrays([pa.array([number], pa.int32()), pa.array([block.serialize().to_pybytes()])],
                                             ["part", "counts"])


def _index_terms(batches: Iterator[pa.RecordBatch], min_docs: int) -> Iterator[pa.RecordBatch]:
    """The term-major index of a part: each frequent term with its count in every source that has it."""
    tables = (pa.Table.from_batches([pa.ipc.read_record_batch(pa.py_buffer(block.as_py()), _COUNTS)])
              for batch in batches for block in batch.column("counts"))
    for counts in _merged(tables):
        terms = counts.group_by(["lang", "term"]).aggregate([("source", "list"), ("n", "list"), ("docs", "sum")])
        frequent = terms.filter(pc.greater_equal(terms["docs_sum"], min_docs))
        yield from frequent.select(["lang", "term", "source_list", "n_list"]).rename_columns(
            ["lang", "term", "sources", "counts"]).to_batches(max_chunksize=10_000)
    release_memory()


def probability(count: np.ndarray, total: np.ndarray, terms: int) -> np.ndarray:
    """1 + floor(UNIT * (count + 2) / (total + 2 * terms)), by long division so that no product overflows."""
    out, rest, whole = 0, count + 2, total + 2 * terms
    for _ in range(3):
        digit, rest = np.divmod(rest * 1000, whole)
        out = out * 1000 + digit
    return out + 1


def divergence(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // (p + q)


def _sums(cells: np.ndarray, values: np.ndarray, size: int) -> np.ndarray:
    """Values added up by cell.  Sums stay far below 2^53, up to which float64 holds whole numbers exactly."""
    return np.bincount(cells, values, size).astype(np.int64)


def _row(g: int, mine: np.ndarray, postings: dict[str, np.ndarray], index: np.ndarray, base: np.ndarray,
         n_terms: int) -> np.ndarray:
    """The divergence of group ``g`` from every peer, summed over a block's terms."""
    peer, p = postings["group"], postings["p"]
    term = postings["term"][mine]
    size = index[term + 1] - index[term]
    done = np.cumsum(size)
    at = np.repeat(index[term] - done + size, size) + np.arange(done[-1] if len(done) else 0)
    own, h, other = np.repeat(p[mine], size), peer[at], p[at]
    both = np.bincount(h, minlength=len(base))
    acc = _sums(h, divergence(own, other) - divergence(own, base[h]) - divergence(base[g], other), len(base))
    values, times = np.unique(p[mine], return_counts=True)
    for value, n in zip(values, times):  # terms of the group, as if no peer had them
        acc += n * divergence(value, base)
    acc += _sums(peer, divergence(base[g], p), len(base))  # terms of the peers, the same way
    counts = np.bincount(peer, minlength=len(base))
    return acc + (n_terms - counts[g] - counts + both) * divergence(base[g], base)


_AUDIT = "lang string, source string, part string, item string, value long"


def _audit_block(key: tuple, index: pa.Table, peers: pa.Table, top: int) -> pa.Table:
    """One tile of groups against all peers, over one block of terms."""
    tile = key[2].as_py()
    peers = peers.sort_by("number")
    names, total = peers["source"].combine_chunks(), peers["total"].to_numpy()
    terms = int(peers["terms"][0].as_py())
    lists = index["counts"].combine_chunks()
    size = pc.list_value_length(lists).to_numpy(zero_copy_only=False).astype(np.int64)
    count = lists.flatten().to_numpy(zero_copy_only=False).astype(np.int64)
    group = pc.index_in(index["sources"].combine_chunks().flatten(), names).to_numpy(zero_copy_only=False).astype(np.int64)
    offsets = np.r_[0, np.cumsum(size)]
    term = np.repeat(np.arange(len(size)), size)
    base = probability(np.zeros(len(total), np.int64), total, terms) if terms else np.ones(len(total), np.int64)
    p = probability(count, total[group], terms) if terms else count
    of_lang = np.add.reduceat(count, offsets[:-1]) if len(size) else count
    q = probability(of_lang, total.sum(), terms)[term] if terms else count
    order = np.argsort(group, kind="stable")
    starts = np.searchsorted(group[order], np.arange(len(total) + 1))
    postings = {"group": group, "p": p, "term": term}
    sources, parts, items, values = [], [], [], []
    for g in np.flatnonzero(peers["tile"].to_numpy() == tile):
        mine = order[starts[g]:starts[g + 1]]
        others = np.flatnonzero(np.arange(len(total)) != g)
        row = _row(g, mine, postings, offsets, base, len(size))[others]
        more = mine[p[mine] > q[mine]]
        score = divergence(p[more], q[more])
        if len(more) > top:  # whatever ties with the last of the best stays
            keep = score >= np.partition(score, -top)[-top]
            more, score = more[keep], score[keep]
        items += [names.take(pa.array(others)), index["term"].combine_chunks().take(pa.array(term[more]))]
        values += [row, score]
        parts += ["pair"] * len(others) + ["term"] * len(more)
        sources += [names[int(g)].as_py()] * (len(others) + len(more))
    return pa.table({"lang": pa.array([key[0].as_py()] * len(parts), pa.string()), "source": pa.array(sources, pa.string()),
                     "part": pa.array(parts, pa.string()), "item": pa.concat_arrays(items) if items else pa.array([], pa.string()),
                     "value": np.concatenate(values).astype(np.int64) if values else np.zeros(0, np.int64)})


def audit_sources(docs: DataFrame, min_docs: int = 10, top: int = 10) -> DataFrame:
    """``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``: what sets each source apart in its language.

    Part 'pair' ranks all other sources of the language by their divergence
    from this one; part 'term' ranks the ``top`` terms that this source uses
    more than its language does.  Terms are lower-cased (A-Z only) runs of
    letters in at least ``min_docs`` documents of the language.  Null texts,
    languages and sources count as empty ones, and a source without terms still
    has its pairs.  Repeated rows count each time; equal values are ranked by item.
    """
    rows = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")])
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    counts = rows.mapInArrow(partial(_count_terms, parts=parts), "part int, counts binary")
    index = materialize(counts.repartitionById(parts, "part").mapInArrow(
        partial(_index_terms, min_docs=min_docs), "lang string, term string, sources array<string>, counts array<long>"),
        "term-index")
    sizes = (index.select("lang", F.inline(F.arrays_zip("sources", "counts"))).groupBy("lang", F.col("sources").alias("source"))
             .agg(F.sum("counts").alias("total")))
    vocabulary = index.groupBy("lang").agg(F.count("*").alias("terms"), F.sum(F.size("sources")).alias("postings"))
    in_lang = Window.partitionBy("lang")
    peers = materialize(
        rows.select("lang", "source").distinct().join(sizes, ["lang", "source"], "left").join(vocabulary, "lang", "left")
        .select("lang", "source", F.coalesce("total", F.lit(0)).alias("total"), F.coalesce("terms", F.lit(0)).alias("terms"),
                F.ceil(F.coalesce("postings", F.lit(1)) / POSTINGS_PER_BLOCK).cast("int").alias("blocks"),
                (F.row_number().over(in_lang.orderBy("source")) - 1).alias("number"))
        .withColumn("tile", (F.col("number") / GROUPS_PER_TILE).cast("int"))
        .withColumn("tiles", F.max("tile").over(in_lang) + 1), "audit-groups")
    spread = F.explode(F.sequence(F.lit(0), F.col("tiles") - 1))
    shape = peers.groupBy("lang").agg(F.max("blocks").alias("blocks"), F.max("tiles").alias("tiles"))
    dealt = index.join(shape, "lang").select(
        "lang", F.pmod(F.xxhash64("term"), "blocks").cast("int").alias("block"), spread.alias("for_tile"), "term",
        "sources", "counts")
    everywhere = (peers.withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
                  .withColumn("for_tile", spread))
    key = ["lang", "block", "for_tile"]
    found = (dealt.groupBy(key).cogroup(everywhere.groupBy(key))
             .applyInArrow(partial(_audit_block, top=top), _AUDIT)
             .groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value")))
    best_first = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    return found.withColumn("rank", F.row_number().over(best_first)).where((F.col("part") == "pair") | (F.col("rank") <= top))

"""Score texts by masked pseudo-likelihood: how well each word is predicted from both sides.

Tokens are words, signs, and single characters of scripts written without
spaces.  A network sees two tokens before and two after a masked one and
predicts it by the turns on its way down a Huffman tree of the vocabulary, so
that probabilities sum to one without a look at every word.  Every window of
every text is trained on.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regatlas.llm.words import SPACED_LOWER, WHITE_SPACE, chunks, hash_runs, text_bytes
from regatlas.session import materialize

WIDTH = 32  # numbers per token or turn; the last one is the turn's bias
VOCABULARY = 50_000  # the most frequent tokens; all others count as one
RUN = 64  # neighbouring tokens that are handled together, so that each is looked up once and not per window
BATCH = 64  # runs per step
RATE = 0.1
ROUNDS = 4  # each trains on its part of the texts, from the averaged results of the one before
SHARE = 4_000_000  # windows that one task trains on in a round, if the input's splits are no larger
TOP = 64  # turns that so many windows take that all windows are multiplied with them at once
FEW = 16  # steps of one row of the table that are added one by one, for all rows at once
LARGEST = 20  # the surprise of a single turn is not taken beyond this
BLOCK = 512  # rows of the table sent together
END, RARE = 0, 1  # beyond a text's ends; all words outside the vocabulary


def _kinds() -> np.ndarray:
    """From byte to kind: 0 white space, 1 letter or digit, 2 a token of its own, 3 the further bytes of a character."""
    table = np.full(256, 2, np.uint8)
    table[list(WHITE_SPACE)] = 0
    table[[b for b in range(128) if chr(b).isalnum()]] = 1
    table[0xC3:0xE2] = table[0xEA:0xEF] = 1  # between them: punctuation, kana and Han
    table[0x80:0xC0] = 3
    return table


_KINDS = _kinds()


def tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all tokens in a row, and where each text's begin (one offset more than texts)."""
    data, offsets = text_bytes(texts)
    kinds = _KINDS[data]
    kinds[:-1][(data[:-1] == 0xE0) & (data[1:] >= 0xB8)] = 2  # Thai, Lao and Tibetan
    characters = np.flatnonzero(kinds != 3)
    kinds = kinds[characters]
    begins, letter = kinds > 0, kinds == 1
    begins[1:] &= ~(letter[1:] & letter[:-1])
    first = np.searchsorted(characters, offsets[:-1][offsets[:-1] < len(data)])
    begins[first] = kinds[first] > 0
    starts = characters[begins]
    return hash_runs(SPACED_LOWER[data], starts), np.searchsorted(starts, offsets)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in chunks(batches):
        found, n = np.unique(tokens(batch.column("text"))[0], return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(n)], ["word", "n"])


class WordNetwork:
    """A vocabulary with its Huffman tree, and a table with a row per token, turn of the tree and side position."""

    def __init__(self, words: np.ndarray, counts: np.ndarray, rare: int, rare_words: int) -> None:
        """``counts`` of the vocabulary's ``words``, and how often how many other words occur."""
        order = np.argsort(words)
        self.words, counts = words[order], np.r_[0, rare, counts[order]].astype(np.float64) + 0.5
        self.rare_log = -math.log(max(rare_words, 1))  # a word outside the vocabulary is as likely as their mean
        size = self.size = len(counts)
        heap = [(n, i) for i, n in enumerate(counts.tolist())]
        heapq.heapify(heap)
        parent, turn, bias = np.zeros(2 * size - 1, np.int64), np.ones(2 * size - 1, np.float32), np.zeros(size - 1)
        for node in range(size, 2 * size - 1):
            (n, left), (m, right) = heapq.heappop(heap), heapq.heappop(heap)
            parent[[left, right]], turn[right], bias[node - size] = node, -1, math.log(n / m)
            heapq.heappush(heap, (n + m, node))
        at, leaf, ways = np.arange(size), np.arange(size), []
        while len(at):
            ways.append((leaf, parent[at], turn[at]))
            below = parent[at] < 2 * size - 2
            at, leaf = parent[at][below], leaf[below]
        leaf, node, turn = (np.concatenate(x) for x in zip(*ways))
        # Turns are made from the rarest to the root, so those at the top have the last rows.
        self.top = slice(max(size, 2 * size - 1 - TOP), 2 * size - 1)
        above = node >= self.top.start
        top_turns = np.zeros((size, self.top.stop - self.top.start), np.int8)
        top_turns[leaf[above], node[above] - self.top.start] = turn[above]
        # By token the turns it takes at the top, filled up to the same number by some that it doesn't take.
        most = np.count_nonzero(top_turns, axis=1).max()
        self.top_ways = np.argsort(top_turns == 0, axis=1, kind="stable")[:, :most]
        self.top_turns = np.take_along_axis(top_turns, self.top_ways, axis=1)
        self.top_ways = self.top_ways.astype(np.int8)
        leaf, node, turn = leaf[~above], node[~above], turn[~above]
        order = np.argsort(leaf, kind="stable")
        self.nodes, self.turns = node[order].astype(np.int32), turn[order].astype(np.int8)  # a turn's row follows those of all tokens
        self.ends = np.cumsum(np.bincount(leaf, minlength=size))
        self.depth = np.diff(self.ends, prepend=0)
        rng = np.random.default_rng(3)
        self.table = np.zeros((2 * size + 3, WIDTH), np.float32)
        self.table[:size] = rng.normal(0, 0.1, (size, WIDTH))
        self.table[size:-4, -1] = bias  # without context, words are as likely as they are frequent
        self.table[-4:] = rng.choice([-1, 1], (4, WIDTH))

    def __getstate__(self) -> dict:
        """As sent to tasks: each stage writes it to the disk of every executor, so the table goes in half precision."""
        return self.__dict__ | {"table": self.table.astype(np.float16)}

    def __setstate__(self, state: dict) -> None:
        self.__dict__.update(state, table=state["table"].astype(np.float32))

    def windows(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Token ids with two ends around each text, the places of its tokens in them, and where each text's begin."""
        hashes, at = tokens(texts)
        found = np.minimum(np.searchsorted(self.words, hashes), max(len(self.words) - 1, 0))
        known = self.words[found] == hashes if len(self.words) else np.zeros(len(hashes), bool)
        place = np.arange(len(hashes)) + 2 * np.repeat(np.arange(1, len(at)), np.diff(at))
        ids = np.zeros(len(hashes) + 2 * len(at) + 2, np.int32)
        ids[place] = np.where(known, found + 2, RARE)
        return ids, place, at

    def _forward(self, runs: np.ndarray) -> tuple:
        """Of rows of ``RUN`` token ids with two neighbours at each end: what each token's neighbours give, and scores of its top turns."""
        # A run's numbers lie in one row, as numpy is much faster on few long rows than on many short ones.
        inputs, positions = self.table.take(runs, axis=0).reshape(len(runs), -1), np.tile(self.table[-4:], RUN)
        hidden = inputs[:, _SIDES[0]] * positions[0]
        for side in range(1, 4):
            hidden += inputs[:, _SIDES[side]] * positions[side]
        token = runs[:, 2:-2].ravel()
        # Those with the most turns come first, so that each turn is taken by the first so many.
        order = np.where(token == END, 1, -self.depth.take(token)).astype(np.int16)
        real = np.argsort(order, kind="stable")[:np.count_nonzero(token != END)]
        token, hidden = token[real], hidden.reshape(-1, WIDTH).take(real, axis=0)
        hidden[:, -1] = 1
        top_scores = hidden @ self.table[self.top].T
        top_ways, top_turns = self.top_ways.take(token, axis=0), self.top_turns.take(token, axis=0)
        at = top_ways + np.arange(0, top_scores.size, top_scores.shape[1])[:, None]
        return inputs, positions, real, token, hidden, top_ways, top_turns, at, top_scores.take(at) * top_turns

    def _below(self, token: np.ndarray, hidden: np.ndarray) -> Iterator[tuple]:
        """Turn by turn below the top: rows of the table, ways and scores of the first so many tokens, which take one more."""
        depth = self.depth.take(token)
        starts = self.ends.take(token) - depth
        for turn, n in enumerate(np.searchsorted(-depth, -np.arange(depth[0] if len(depth) else 0))):
            way = starts[:n] + turn
            nodes, turns = self.nodes.take(way), self.turns.take(way)
            outputs = self.table.take(nodes, axis=0)
            yield nodes, turns, outputs, np.einsum("tw,tw->t", hidden[:n], outputs) * turns

    def log_probability(self, ids: np.ndarray, place: np.ndarray) -> np.ndarray:
        """Of each token at ``place``, given those around it."""
        runs, out = _runs(ids), np.zeros(-(-len(ids) // RUN) * RUN)
        for i in range(0, len(runs), BATCH):
            _, _, real, token, hidden, _, top_turns, _, top_scores = self._forward(runs[i:i + BATCH])
            surprise = np.einsum("tn,tn->t", np.log1p(np.exp(-np.maximum(top_scores, -LARGEST))), top_turns != 0, dtype=np.float64)
            for nodes, _, _, scores in self._below(token, hidden):
                surprise[:len(nodes)] += np.log1p(np.exp(-np.maximum(scores, -LARGEST)))
            out[i * RUN + real] = np.where(token == RARE, self.rare_log, 0) - surprise
        return out[place - 2]

    def train(self, runs: np.ndarray, rate: float, used: np.ndarray, squares: np.ndarray) -> None:
        """Take every window of the runs once; adds to how often each row of the table was used, and to its squared steps."""
        top_rows, position_rows = np.arange(self.top.start, self.top.stop), np.arange(len(self.table) - 4, len(self.table))
        for i in range(0, len(runs), BATCH):
            ids = runs[i:i + BATCH]
            inputs, positions, real, token, hidden, top_ways, top_turns, at, top_scores = self._forward(ids)
            top_error = np.zeros((len(hidden), len(top_rows)), np.float32)
            top_error.reshape(-1)[at] = top_turns / (1 + np.exp(np.minimum(top_scores, LARGEST)))
            back = top_error @ self.table[self.top]
            rows, done = [ids.ravel()], ids.size
            steps = np.empty((done + self.depth.take(token).sum(), WIDTH), np.float32)
            steps[:done] = 0
            for nodes, turns, outputs, scores in self._below(token, hidden):
                n, error = len(nodes), turns / (1 + np.exp(np.minimum(scores, LARGEST)))
                back[:n] += np.einsum("tw,t->tw", outputs, error)
                np.einsum("tw,t->tw", hidden[:n], error, out=steps[done:done + n])
                rows.append(nodes)
                done += n
            back[:, -1] = 0
            whole = np.zeros((len(ids) * RUN, WIDTH), np.float32)
            whole[real] = back
            whole = whole.reshape(len(ids), -1)
            input_steps, position_steps = steps[:ids.size].reshape(len(ids), -1), np.empty((4, WIDTH), np.float32)
            for side, numbers in enumerate(_SIDES):
                input_steps[:, numbers] += whole * positions[side]
                position_steps[side] = np.einsum("rn,rn->n", inputs[:, numbers], whole).reshape(RUN, WIDTH).sum(axis=0)
            top_times = np.bincount(top_ways.ravel(), np.abs(top_turns).ravel(), top_error.shape[1])
            for changed, times, step in (_sums(np.concatenate(rows), steps), (top_rows, top_times, top_error.T @ hidden),
                                         (position_rows, len(hidden), position_steps)):
                used[changed] += times
                total = squares.take(changed) + np.einsum("rw,rw->r", step, step) / WIDTH
                squares[changed] = total
                self.table[changed] = self.table.take(changed, axis=0) + np.einsum("rw,r->rw", step, rate / np.sqrt(total))


def _sums(rows: np.ndarray, steps: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The different ``rows``, how often each occurs, and the sum of its steps."""
    keys = np.sort((rows.astype(np.int64) << 32) + np.arange(len(rows)))
    rows, order = keys >> 32, keys & 0xFFFFFFFF
    start = np.flatnonzero(np.diff(rows, prepend=-1))
    times = np.diff(start, append=len(order))
    # Most rows occur once or a few times: the first step of all is taken at once, then the second of those with two, and so on.
    most = np.argsort(-times, kind="stable")
    start, times = start[most], times[most]
    sums = steps.take(order[start], axis=0)
    more = np.searchsorted(-times, -np.arange(1, FEW + 1))
    for i, n in enumerate(more[:-1], 1):
        sums[:n] += steps.take(order[start[:n] + i], axis=0)
    n = more[-1]
    if n:
        begin = np.cumsum(times[:n] - FEW) - (times[:n] - FEW)
        rest = np.arange(begin[-1] + times[n - 1] - FEW) + np.repeat(start[:n] + FEW - begin, times[:n] - FEW)
        sums[:n] += np.add.reduceat(steps.take(order[rest], axis=0), begin)
    return rows[start], times, sums


_SIDES = [slice(shift * WIDTH, (shift + RUN) * WIDTH) for shift in (0, 1, 3, 4)]  # numbers of all tokens' neighbours on each side


def _runs(ids: np.ndarray) -> np.ndarray:
    """Rows of ``RUN`` ids with two neighbours at each end; the first two ids and the last two are only neighbours."""
    n = -(-len(ids) // RUN)
    padded = np.r_[ids, np.zeros(n * RUN + 4 - len(ids), np.int32)]
    return np.lib.stride_tricks.sliding_window_view(padded, RUN + 4)[::RUN]


def _train_part(batches: Iterator[pa.RecordBatch], network: WordNetwork, turn: int, passes: int) -> Iterator[pa.RecordBatch]:
    """Train on all windows of the texts as they come; blocks of the changed table, and how often each row was used."""
    before, network.table = network.table, network.table.copy()
    used, squares = np.zeros(len(before), np.float32), np.ones(len(before), np.float32)
    rng = np.random.default_rng(turn)
    for batch in chunks(batches):
        runs = _runs(network.windows(batch.column("text"))[0])
        for i in range(passes):
            network.train(runs[rng.permutation(len(runs))], RATE / math.sqrt(1 + turn + i), used, squares)
    table, network.table = network.table, before
    blocks = [i for i in range(0, len(table), BLOCK) if used[i:i + BLOCK].any()]
    part = TaskContext.get().partitionId()
    yield pa.RecordBatch.from_arrays([
        pa.array(blocks, pa.int64()), pa.array([part] * len(blocks), pa.int64()),
        pa.array([used[i:i + BLOCK].tobytes() for i in blocks], pa.binary()),
        pa.array([table[i:i + BLOCK].tobytes() for i in blocks], pa.binary())], ["block", "part", "used", "numbers"])


def _average(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sums of each block's rows over the tasks that trained them, weighted by how often they used them."""
    sums: dict[int, list[np.ndarray]] = {}
    for batch in batches:
        for block, used, numbers in zip(*(batch.column(c).to_pylist() for c in ("block", "used", "numbers"))):
            used = np.frombuffer(used, np.float32).astype(np.float64)
            total = sums.setdefault(block, [np.zeros(len(used)), np.zeros((len(used), WIDTH))])
            total[0] += used
            total[1] += np.frombuffer(numbers, np.float32).reshape(-1, WIDTH) * used[:, None]
    yield pa.RecordBatch.from_arrays([
        pa.array(list(sums), pa.int64()), pa.array([(used > 0).tobytes() for used, _ in sums.values()], pa.binary()),
        pa.array([(total / np.maximum(used, 1)[:, None]).astype(np.float32).tobytes() for used, total in sums.values()], pa.binary()),
    ], ["block", "changed", "numbers"])


def train_network(docs: DataFrame, vocabulary: int = VOCABULARY) -> WordNetwork | None:
    """Train on all windows of all texts; None if there is no text.

    The network knows the ``vocabulary`` most frequent tokens that occur at
    least twice; all others count as one token, each as likely as their mean.
    That bounds what the driver and every task hold, whatever the corpus.
    Texts are dealt into a few rounds.  In each, every task trains on the texts
    of its part of the input as it reads them, and the results are averaged.  A
    corpus with less than a million windows is gone through several times.
    """
    texts = docs.selectExpr("cast(text as string) text")
    counted = materialize(texts.mapInArrow(_count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")), "word-counts")
    total, different = counted.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    if not total:
        return None
    known = counted.where("n > 1").orderBy(F.desc("n"), "word").limit(vocabulary).toArrow()
    counts = known.column("n").to_numpy()
    network = WordNetwork(known.column("word").to_numpy().view(np.uint64), counts,
                          total - int(counts.sum()), different - len(counts))
    tasks, passes = math.ceil(total / ROUNDS / SHARE), math.ceil(1_000_000 / total)
    for turn in range(ROUNDS):
        trained = (texts.where(F.pmod(F.xxhash64("text"), F.lit(ROUNDS)) == turn).coalesce(tasks)
                   .mapInArrow(partial(_train_part, network=network, turn=turn, passes=passes),
                               "block long, part long, used binary, numbers binary")
                   .repartition("block").sortWithinPartitions("block", "part")  # sums must not depend on the order of arrival
                   .mapInArrow(_average, "block long, changed binary, numbers binary").toArrow())
        for block, changed, numbers in zip(*(trained.column(c).to_pylist() for c in ("block", "changed", "numbers"))):
            changed = np.frombuffer(changed, bool)
            network.table[block:block + BLOCK][changed] = np.frombuffer(numbers, np.float32).reshape(-1, WIDTH)[changed]
    return network


def _score(batches: Iterator[pa.RecordBatch], network: WordNetwork | None) -> Iterator[pa.RecordBatch]:
    for batch in chunks(batches):
        if network is None:
            n, sums = np.zeros(batch.num_rows, np.int64), np.zeros(batch.num_rows)
        else:
            ids, place, at = network.windows(batch.column("text"))
            total = np.r_[0.0, np.cumsum(network.log_probability(ids, place))]
            n, sums = np.diff(at), total[at[1:]] - total[at[:-1]]
        yield pa.RecordBatch.from_arrays([
            batch.column("doc_id"), pa.array(n), pa.array(sums),
            pa.array(sums / np.maximum(n, 1), mask=n == 0)], ["doc_id", "n_tokens", "log_likelihood", "per_token"])


def score_texts(docs: DataFrame, network: WordNetwork | None = None) -> DataFrame:
    """Pseudo-log-likelihood of every text under a network, by default one trained on the same texts.

    Returns one row per input row: ``doc_id``, ``n_tokens``, ``log_likelihood``
    (the sum over all tokens, each predicted from its neighbours) and
    ``per_token``, its mean.  Null and empty texts have 0 tokens, a sum of 0 and
    a null mean.
    """
    network = network or train_network(docs)
    return docs.selectExpr("cast(doc_id as long) doc_id", "cast(text as string) text").mapInArrow(
        partial(_score, network=network), "doc_id long, n_tokens long, log_likelihood double, per_token double")

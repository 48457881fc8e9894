"""Count the tokens of texts, with a shortcut for words that are one token."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from regatlas.llm.words import chunks

MARK = "▁"  # stands for a space in the vocabulary
ENCODE_BYTES = 8 << 20


class TokenCounter:
    """Token counts by a ``sentencepiece`` model.

    Two facts are established from the vocabulary alone, before any text is
    read.  First, no entry has a space mark after another character, so merges
    never join two words and a text's count is the sum over its words.  Second,
    ``one_token`` holds all entries that, encoded alone, give a single token;
    words among them are counted without merging.  A model for which the first
    does not hold encodes whole texts.
    """

    def __init__(self, path: str) -> None:
        from sentencepiece import SentencePieceProcessor

        self._model = SentencePieceProcessor(model_file=path)
        entries = [self._model.id_to_piece(i) for i in range(self._model.get_piece_size())]
        self.splits = not any(MARK in entry.lstrip(MARK) for entry in entries)
        words = [e[1:] for e in entries if e.startswith(MARK) and len(e) > 1 and MARK not in e[1:]]
        self.one_token = frozenset(w for w, n in zip(words, self.whole(words)) if n == 1)

    def whole(self, texts: list[str]) -> list[int]:
        return [len(ids) for ids in self._model.encode(texts, num_threads=1)] if texts else []

    def count(self, texts: pa.Array) -> np.ndarray:
        """Tokens of every text; 0 for a null."""
        texts = pc.fill_null(texts, "").cast(pa.large_string())
        # Several spaces in a row, or at an end, may merge with each other.
        odd = pc.match_substring_regex(texts, f"^ |  | $|{MARK}") if self.splits else pa.array([True] * len(texts), pa.bool_())
        out = np.zeros(len(texts), np.int64)
        whole = odd.to_numpy(zero_copy_only=False)
        out[whole] = self.whole(texts.filter(odd).to_pylist())
        pieces = pc.split_pattern(texts.filter(pc.invert(odd)), " ")
        if len(pieces):
            words = pieces.flatten().dictionary_encode()
            distinct = words.dictionary.to_pylist()
            tokens = np.array([w in self.one_token for w in distinct], np.int64)
            rest = np.flatnonzero(tokens == 0)
            tokens[rest] = self.whole([distinct[i] for i in rest.tolist()])
            ends = np.cumsum(pc.list_value_length(pieces).to_numpy(zero_copy_only=False), dtype=np.int64)
            total = np.r_[0, np.cumsum(tokens[words.indices.to_numpy(zero_copy_only=False)])]
            out[~whole] = np.diff(total[np.r_[0, ends]])
        return out


@lru_cache(maxsize=2)
def counter(path: str) -> TokenCounter:
    """The counter for a file, set up once per worker process."""
    return TokenCounter(path)


def _count(batches: Iterator[pa.RecordBatch], model: str, limit: int) -> Iterator[pa.RecordBatch]:
    for batch in chunks(batches, max_bytes=ENCODE_BYTES):
        text = batch.column("text")
        tokens = counter(model).count(text)
        yield pa.RecordBatch.from_arrays([
            batch.column("doc_id"), pc.fill_null(pc.binary_length(text), 0).cast(pa.int64()), pa.array(tokens),
            pa.array(tokens > limit)], ["doc_id", "n_bytes", "n_tokens", "over_limit"])


def count_tokens(docs: DataFrame, model: str, limit: int = 4096) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``n_bytes`` (UTF-8), ``n_tokens`` and whether they exceed ``limit``.

    ``model`` is a ``sentencepiece`` file that every executor can open.  Counts
    are without begin and end tokens; null and empty texts have none.
    """
    return docs.selectExpr("cast(doc_id as long) doc_id", "cast(text as string) text").mapInArrow(
        partial(_count, model=model, limit=limit), "doc_id long, n_bytes long, n_tokens long, over_limit boolean")

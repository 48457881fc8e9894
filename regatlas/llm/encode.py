"""Token ids of whole text columns by a ``tokenizers`` file with a byte-level split at spaces."""

from __future__ import annotations

import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Splitting at every space differs from the tokenizer's own split only where a
# space has white space before it and white space or the end after it.
_ODD_SPACES = r"[\x09-\x0D\x1C-\x20\x{85}\p{Z}] ([\x09-\x0D\x1C-\x20\x{85}\p{Z}]|$)"
KNOWN_WORDS = 500_000  # words whose ids are kept from one column to the next


class TextEncoder:
    """Encodes a column, every distinct word of it once, and keeps the ids of words seen before.

    The tokenizer's split keeps a space with the word after it, and merges never
    cross that split.  So the distinct words of a column are encoded in one long
    text, and every text is put together from them.  The bytes that each id
    stands for show where a word's ids end.  Texts with unusual runs of white
    space or with added tokens in them are encoded whole.
    """

    def __init__(self, path: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core already
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        self._added = [t.content for t in self._tokenizer.get_added_tokens_decoder().values()]
        vocabulary = self._tokenizer.get_vocab(with_added_tokens=True)
        self._bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        for token, i in vocabulary.items():  # one character of a token stands for one byte
            self._bytes[i] = len(token)
        self._known: dict[str, int] = {}
        self._ids, self._length = np.zeros(0, np.uint32), np.zeros(0, np.int64)

    def whole(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, np.uint32) for e in self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and where each text's ids start (one offset more than texts)."""
        texts = pc.fill_null(texts, "").cast(pa.large_string())
        if not len(texts):
            return np.zeros(0, np.uint32), np.zeros(1, np.int64)
        odd = pc.match_substring_regex(texts, _ODD_SPACES)
        for token in self._added:
            odd = pc.or_(odd, pc.match_substring(texts, token))
        whole = self.whole(texts.filter(odd).to_pylist())
        pieces = pc.split_pattern(pc.if_else(odd, pa.scalar("", pa.large_string()), texts), " ")
        words = pieces.flatten().dictionary_encode()
        ends = np.cumsum(pc.list_value_length(pieces).to_numpy(zero_copy_only=False), dtype=np.int64)
        firsts = np.r_[0, ends[:-1]]
        code = words.indices.to_numpy(zero_copy_only=False).astype(np.int64)
        # The first word of a text has no space before it.
        alone = self.whole(words.dictionary.take(pa.array(code[firsts])).to_pylist())
        code = self._codes(words.dictionary.to_pylist())[code]
        code[firsts] = len(self._length) + np.arange(len(alone))
        # A text encoded whole takes the place of the single empty piece that stands for it.
        code[firsts[odd.to_numpy(zero_copy_only=False)]] = len(self._length) + len(alone) + np.arange(len(whole))

        ids = np.concatenate([self._ids, *alone, *whole])
        length = np.r_[self._length, [len(x) for x in alone + whole]].astype(np.int64)
        take = length[code]
        done = np.cumsum(take)
        out = ids[np.repeat((np.cumsum(length) - length)[code] - (done - take), take) + np.arange(done[-1])]
        self._forget_beyond(KNOWN_WORDS)
        return out, np.r_[0, done[ends - 1]]

    def _codes(self, words: list[str]) -> np.ndarray:
        """Where the ids of a space and each word stand among the known ones; new words are added."""
        known = self._known
        codes = list(map(known.get, words))
        missing = [i for i, code in enumerate(codes) if code is None]
        plain = [i for i in missing if words[i] and not words[i][0].isspace()]
        single = [i for i in missing if not words[i] or words[i][0].isspace()]
        ids, length = self._joined([words[i] for i in plain])
        found = self.whole([" " + words[i] for i in single])
        for code, i in enumerate(plain + single, len(known)):
            codes[i] = known[words[i]] = code
        self._ids = np.concatenate([self._ids, ids, *found])
        self._length = np.r_[self._length, length, [len(x) for x in found]].astype(np.int64)
        return np.array(codes, np.int64)

    def _forget_beyond(self, words: int) -> None:
        """Keep the words that came first; common words come early."""
        for _ in range(len(self._known) - words):
            self._known.popitem()
        if len(self._length) > words:
            self._length = self._length[:words]
            self._ids = self._ids[:self._length.sum()]

    def _joined(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of a space and each word, all in a row, and how many each has."""
        if not words:
            return np.zeros(0, np.uint32), np.zeros(0, np.int64)
        text = pa.array(words, pa.large_string())
        ids = self.whole([" " + " ".join(words)])[0]
        ends = np.cumsum(pc.binary_length(text).to_numpy() + 1)
        last = np.searchsorted(np.cumsum(self._bytes[ids]), ends) + 1
        return ids, np.diff(last, prepend=0)


@lru_cache(maxsize=2)
def encoder(path: str) -> TextEncoder:
    """The encoder for a file, loaded once per worker process."""
    return TextEncoder(path)


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """A tokenizer file's path; the folder defaults to the environment variable TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)

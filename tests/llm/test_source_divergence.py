"""The divergence audit against a brute-force version, on made-up texts with odd rows."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from regatlas.llm import source_divergence
from regatlas.llm.source_divergence import audit_sources, probability

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
UNIT = 10 ** 9
SCHEMA = "doc_id long, text string, lang string, source string, term string, part string, rank string"


def _rows() -> list[tuple]:
    rng = random.Random(3)
    words = ["The", "été", "naïve", "dog", "CAT", "日本", "x1y", "rare", "É", "_a_b"] + [f"w{c}" for c in "abcdefghij"]
    rows = []
    for i in range(400):
        text = rng.choice([" ", ", ", "\n"]).join(rng.choices(words, range(1, 21), k=rng.randrange(30)))
        rows.append((i, text, rng.choice(["en", "fr", None]), rng.choice(["a", "b", "b", "é", None]), "t", "p", "r"))
    rows += [(900 + i, text, "de", s, "t", "p", "r") for i, (text, s) in enumerate([(None, "a"), ("", "b"), ("once only", "c")])]
    rows += [(None, "dog " * 30_000, "en", "long", "t", "p", "r"), (1000, "", "en", "silent", "t", "p", "r")]
    return rows + rows[:5]


def _audit(rows: list[tuple], min_docs: int, top: int) -> set[tuple]:
    docs, counts = defaultdict(Counter), defaultdict(Counter)
    for _, text, lang, source, *_ in rows:
        found = TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        docs[lang or ""].update(set(found))
        counts[lang or "", source or ""].update(found)
    out = set()
    for lang in docs:
        kept = [t for t, n in docs[lang].items() if n >= min_docs]
        groups = {s: c for (own, s), c in counts.items() if own == lang}

        def shares(count: Counter) -> dict:
            total = sum(count[t] for t in kept)
            return {t: 1 + UNIT * (count[t] + 2) // (total + 2 * len(kept)) for t in kept}

        p, q = {s: shares(c) for s, c in groups.items()}, shares(sum(groups.values(), Counter()))
        for s in groups:
            pairs = {o: sum((p[s][t] - p[o][t]) ** 2 // (p[s][t] + p[o][t]) for t in kept) for o in groups if o != s}
            terms = {t: (p[s][t] - q[t]) ** 2 // (p[s][t] + q[t]) for t in kept if groups[s][t] and p[s][t] > q[t]}
            for part, values, limit in (("pair", pairs, None), ("term", terms, top)):
                ranked = sorted(values.items(), key=lambda kv: (-kv[1], kv[0].encode()))[:limit]
                out |= {(lang, s, part, item, value, rank) for rank, (item, value) in enumerate(ranked, 1)}
    return out


@pytest.mark.parametrize("min_docs, top, groups_per_tile", [(10, 10, 1000), (3, 2, 2)])
def test_audit_matches_brute_force(spark, monkeypatch, min_docs, top, groups_per_tile):
    monkeypatch.setattr(source_divergence, "GROUPS_PER_TILE", groups_per_tile)
    monkeypatch.setattr(source_divergence, "POSTINGS_PER_BLOCK", 7 if groups_per_tile == 2 else 250_000)
    rows = _rows()
    got = audit_sources(spark.createDataFrame(rows, SCHEMA).repartition(3), min_docs, top).collect()
    assert set(map(tuple, got)) == _audit(rows, min_docs, top)
    assert len(got) == len(set(got))


def test_empty_table(spark):
    assert audit_sources(spark.createDataFrame([], SCHEMA)).count() == 0


def test_probabilities_of_huge_counts_are_exact():
    cases = [(0, 0, 1), (3, 10 ** 13, 10 ** 9), (10 ** 13, 10 ** 13 + 7, 123_456), (7, 9, 3)]
    for count, total, terms in cases:
        assert probability(np.array([count]), np.array([total]), terms)[0] == 1 + UNIT * (count + 2) // (total + 2 * terms)


def test_equal_terms_of_many_chunks_are_added_up(spark, monkeypatch):
    import pyarrow as pa

    monkeypatch.setattr(source_divergence, "MERGE_ROWS", 3)
    one = pa.table([["en"] * 2, ["a"] * 2, ["x", "y"], [1, 2], [1, 1]], source_divergence._COUNTS)
    merged = list(source_divergence._merged(iter([one] * 9)))
    assert sorted(merged[0].to_pylist(), key=lambda r: r["term"]) == [
        {"lang": "en", "source": "a", "term": "x", "n": 9, "docs": 9}, {"lang": "en", "source": "a", "term": "y", "n": 18, "docs": 9}]

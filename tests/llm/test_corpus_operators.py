"""Corpus operators against brute force, exact round trips and held-out accuracy, on small made-up texts.

The rows include nulls, empty and long texts, ties, repeated rows and extra columns with clashing names.
"""

from __future__ import annotations

import hashlib
import itertools
import random
import re
import time
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from regatlas.llm import licenses, masked_lm, quality_rules, source_mix, term_fingerprints, token_files, url_filter
from regatlas.llm.encode import encoder, tokenizer_file
from regatlas.llm.jaccard_join import close_pairs, similar_groups
from regatlas.llm.packing import best_fit, pack_documents
from regatlas.llm.token_counts import count_tokens, counter
from regatlas.session import scratch_path

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, kept string, size string, part string, tile string"


def _sentence(rng: random.Random, n: int) -> str:
    return " ".join("".join(rng.choice("abcdeghilmnorstu") for _ in range(rng.randint(2, 7))) for _ in range(n))


def _texts() -> list[str | None]:
    rng = random.Random(4)
    texts: list[str | None] = [None, "", " \n\t ", "one", "One two THREE", "one two three", "x " * 40, "é　日本 ñ <|endoftext|> ▁  z "]
    for size in (5, 20, 60, 60, 130, 300):
        base = _sentence(rng, size).split()
        texts.append(" ".join(base))
        for edits in (0, 1, 2, 5, size // 8):  # near copies
            copy = list(base)
            for _ in range(edits):
                copy[rng.randrange(size)] = "changed"
            texts.append(" ".join(copy).upper() if edits == 1 else " ".join(copy))
    texts.append(_sentence(rng, 6000))
    texts.append("first line here\nsame line\n\nsame line\nsame line\n" + _sentence(rng, 50))
    return texts


@pytest.fixture(scope="module")
def rows():
    texts = _texts()
    made = [(i * 3, t, (None, "en", "fr")[i % 3], ("b", "a", None, "é")[i % 4], "x", "y", "z", "t") for i, t in enumerate(texts)]
    return made


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def _shingles(text: str | None, k: int) -> set:
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + k]) for i in range(max(1, len(words) - k + 1))} if words else set()


@pytest.mark.parametrize("words, percent", [(4, 85), (5, 80)])
def test_similar_groups_match_brute_force(docs, rows, words, percent):
    sets = {r[0]: _shingles(r[1], words) for r in rows}
    group = {i: i for i in sets}
    for a, b in itertools.combinations(sorted(sets), 2):
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]) and group[a] != group[b]:
            low, high = sorted((group[a], group[b]))
            group = {i: low if g == high else g for i, g in group.items()}
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_groups(docs, words, percent).collect()}
    assert got == {i: (len(sets[i]), group[i]) for i in sets}
    assert any(i != g for i, g in group.items())


def test_similar_groups_of_odd_rows(spark, nothing):
    assert similar_groups(nothing).count() == 0
    twice = spark.createDataFrame([(1, "a b c d e"), (1, "a b c d e"), (None, "a b c d e"), (2, None)], "doc_id long, text string")
    assert Counter(map(tuple, similar_groups(twice).collect())) == {(1, 2, 1): 2, (None, 2, None): 1, (2, 0, 2): 1}


def test_tree_finds_all_pairs_within_the_bound():
    rng = np.random.default_rng(1)
    points = rng.poisson(3, (300, 16)).astype(np.int32)
    points[150:] = np.maximum(points[:150] + rng.integers(-1, 2, (150, 16)) * (rng.random((150, 16)) < 0.2), 0)
    size = points.sum(axis=1)
    want = {(a, b) for a, b in itertools.combinations(range(300), 2)
            if 185 * np.minimum(points[a], points[b]).sum() >= 85 * (size[a] + size[b])}
    left, right = close_pairs(points, 85)
    assert {(min(p), max(p)) for p in zip(left.tolist(), right.tolist())} == want and want


def test_encoder_and_counter_equal_whole_text_encoding():
    rng = random.Random(2)
    parts = ["a", "b ", "  ", " ", "\n", "\t", "é", "1", "'s", "<|endoftext|>", "word", "　", "日本", "\x1c", "\r\n", "▁", "the ", "<s>"]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randrange(12))) for _ in range(5000)] + [None, "", " "]
    encode = encoder(tokenizer_file("byte_bpe_50k.json"))
    for _ in range(2):  # the second time with known words
        ids, at = encode.encode(pa.array(texts))
        assert [ids[a:b].tolist() for a, b in zip(at, at[1:])] == [x.tolist() for x in encode.whole([t or "" for t in texts])]
    count = counter(tokenizer_file("piece_bpe_32k.model"))
    assert count.splits and count.count(pa.array(texts)).tolist() == count.whole([t or "" for t in texts])


def _ids(text: str | None, end: int) -> list[int]:
    return encoder(tokenizer_file("byte_bpe_50k.json")).whole([text or ""])[0].tolist() + [end]


def _crc(ids: list[int]) -> int:
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def test_token_files_round_trip(spark, docs, rows, nothing):
    folder = scratch_path(spark, "token-test")
    token_files.write_token_files(docs, folder, tokenizer_file("byte_bpe_50k.json"), end_id=2)
    want, start = [], 0
    for doc_id, text, *_ in sorted(rows, key=lambda r: r[0]):
        ids = _ids(text, 2)
        want.append((doc_id, start, len(ids), _crc(ids)))
        start += len(ids)
    assert sorted(map(tuple, token_files.read_token_files(spark, folder).collect())) == want


def test_token_file_answers_queries():
    ids = np.random.default_rng(0).zipf(1.3, 300_000) % 70_000
    shard = token_files.TokenFile(token_files.build(ids, np.array([9]), np.array([True]), np.array([len(ids)]), (0, 0)))
    assert (shard.ids() == ids).all()
    at = np.flatnonzero(ids == 7)
    assert shard.count(7) == len(at) and shard.occurrence(7, 50) == at[50] and shard.count(7, 10, 5000) == (ids[10:5000] == 7).sum()
    assert [shard.token(i) for i in (0, 1, 262_144, 299_999)] == ids[[0, 1, 262_144, 299_999]].tolist()
    assert shard.count(1 << 20) == 0


def test_packing_is_gapless_and_complete(docs, rows, nothing):
    path = tokenizer_file("byte_bpe_50k.json")
    pieces = pack_documents(docs.union(docs.where("doc_id = 15")), path, end_id=0, capacity=64, with_ids=True).collect()
    room: dict[int, list] = {}
    for p in pieces:
        room.setdefault(p.sequence_id, []).append((p.offset, p.length))
    for held in room.values():
        assert [o for o, _ in sorted(held)] == np.cumsum([0, *[n for _, n in sorted(held)]])[:-1].tolist()
        assert sum(n for _, n in held) <= 64
    assert len(room) <= sum(p.length for p in pieces) / 64 * 1.1 + 1
    for doc_id, text, *_ in rows:
        own = sorted((p for p in pieces if p.doc_id == doc_id), key=lambda p: p.piece)
        if doc_id != 15:
            assert b"".join(p.ids for p in own) == np.array(_ids(text, 0), "<u4").tobytes()
            assert all(p.length == 64 for p in own[1:])
    assert pack_documents(nothing, path, 0).count() == 0


def test_best_fit_takes_the_tightest_bin():
    lengths = np.random.default_rng(5).integers(1, 33, 400)
    rooms: list[int] = []
    for n in sorted(lengths.tolist(), reverse=True):
        fits = [i for i, r in enumerate(rooms) if r >= n]
        if fits:
            rooms[min(fits, key=lambda i: rooms[i])] -= n
        else:
            rooms.append(32 - n)
    bins, _ = best_fit(lengths, 32)
    assert sorted(32 - np.bincount(bins, lengths)) == sorted(rooms)


def test_token_counts(docs, rows, nothing):
    model = tokenizer_file("piece_bpe_32k.model")
    got = {r.doc_id: tuple(r)[1:] for r in count_tokens(docs, model, limit=100).collect()}
    for doc_id, text, *_ in rows:
        n = counter(model).whole([text or ""])[0]
        assert got[doc_id] == (len((text or "").encode()), n, n > 100)
    assert count_tokens(nothing, model).count() == 0


def _rule_counts(text: str | None) -> tuple:
    text = text or ""
    words, places = WORD.findall(text), {}
    for i in range(len(words) - 2):
        places.setdefault(tuple(words[i:i + 3]), []).append(i)
    repeated = {j for at in places.values() if len(at) > 1 for i in at for j in range(i, i + 3)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    return (len(words), sum(map(len, words)), sum(text.count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)), len(repeated))


def test_quality_counts_and_certified_cutoffs(spark, docs, rows, nothing):
    labels = spark.createDataFrame([], "doc_id long, quality int")
    got = {r.doc_id: r for r in quality_rules.judge_quality(docs, labels).collect()}
    for doc_id, text, *_ in rows:
        want = _rule_counts(text)
        r = got[doc_id]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == want
        assert r.base_failed == (want[0] < 50 or 2 * want[4] > want[0]) and r.kept == (not r.base_failed) and r.cutoff is None
    assert quality_rules.judge_quality(nothing, labels).count() == 0

    rng = random.Random(6)
    many = [(i, " ".join(w + "#" * (i % 4 == 0) for w in _sentence(rng, 60).split()), "en" if i < 900 else "fr") for i in range(940)]
    labels = spark.createDataFrame([(i, int(i % 4 > 0)) for i in range(940)], "doc_id long, quality int")
    judged = quality_rules.judge_quality(spark.createDataFrame(many, "doc_id long, text string, lang string"), labels).collect()
    assert all(r.kept == (r.doc_id % 4 > 0) for r in judged if r.doc_id < 900)
    assert all(r.kept and r.cutoff is None for r in judged if r.doc_id >= 900)  # too few labels to prove anything


def test_documents_loaded_again_are_no_new_evidence(spark):
    rng = random.Random(6)
    rows = [(i, " ".join(w + "#" * (i % 4 == 0) for w in _sentence(rng, 60).split()), "en") for i in range(100)]
    labels = spark.createDataFrame([(i, int(i % 4 > 0)) for i in range(100)] * 2, "doc_id long, quality int")
    for copies in (1, 3):  # 75 good labels prove nothing, however often they are loaded
        judged = quality_rules.judge_quality(spark.createDataFrame(rows * copies, "doc_id long, text string, lang string"), labels)
        assert {r.cutoff for r in judged.collect()} == {None}


def test_binomial_tail_is_exact(spark):
    from math import comb, log
    from pyspark.sql import functions as F
    cases = [(50, 0), (50, 3), (200, 4), (400, 19)]
    df = spark.createDataFrame(cases, "n long, k long").select("n", "k", quality_rules._log_tail(F.col("n"), F.col("k"), 0.05).alias("p"))
    for n, k, p in df.collect():
        assert p == pytest.approx(log(sum(comb(n, i) * 0.05 ** i * 0.95 ** (n - i) for i in range(k + 1))), rel=1e-9)


def test_source_mix(docs, nothing):
    got = source_mix.mix_sources(docs).collect()
    assert sorted(got) == sorted(source_mix.mix_sources(docs.repartition(5)).collect())  # reruns agree
    by_target: dict = {}
    for r in got:
        assert r.taken <= 3 * r.size and r.taken % max(r.size, 1) == 0
        by_target.setdefault((r.source_size, r.target), []).append((r.taken, r.size))
    assert sum(t for _, t in by_target) == pytest.approx(sum(r.size for r in got))
    for (_, target), taken in by_target.items():
        # Whole documents are taken, so half the largest one can be missing or too many.
        assert abs(sum(n for n, _ in taken) - target) <= max(size for _, size in taken) / 2
    assert source_mix.mix_sources(nothing).count() == 0
    assert source_mix.share_out([10, 1000, 1000], [5, 2, 1]) == pytest.approx([30, 1980 * 2 / 3, 660])


def test_fingerprints_survive_edits(docs, rows, nothing):
    got = {r.doc_id: r for r in term_fingerprints.edit_robustness(docs).collect()}
    ordered = sorted(rows, key=lambda r: r[0])
    for (doc_id, text, *_), following in zip(ordered, ordered[1:] + ordered[:1]):
        text, after = text or "", following[1] or ""
        edited = text[:len(text) - len(text) // 4] + after[:len(text) // 4]
        r = got[doc_id]
        assert (r.n_chars, r.edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert (r.fingerprint == got[following[0]].fingerprint) >= (text == after) and 0 <= r.near_edited <= 1
    long = got[3 * (len(rows) - 2)]
    assert long.near_edited > 0.3 > long.near_next
    assert term_fingerprints.edit_robustness(nothing).count() == 0


def test_licences_are_found_where_they_stand(spark, nothing):
    rng = random.Random(8)
    notice = licenses.NOTICES["BSD"][0]
    texts = [f"{_sentence(rng, 30)} {text.upper()}. {_sentence(rng, 40)}" for texts in licenses.NOTICES.values() for text in texts]
    broken = notice.replace("source and binary", "any")
    texts += [None, "", _sentence(rng, 500), notice[:60], broken]
    found = licenses.find_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    names = [name for name, own in licenses.NOTICES.items() for _ in own]
    assert [(r.doc_id, r.license) for r in sorted(found)] == list(enumerate(names))
    assert all(r.start_word == 30 for r in found)
    assert licenses.find_licenses(nothing).count() == 0


def test_url_rules_and_unwanted_hosts(spark):
    # Hosts made up for the test.
    good = [(i, f"https://www.site{i % 50}.example.net/en/{i}") for i in range(600)]
    bad = [(1000 + i, f"http://{("casino", "spam", "pills")[i % 3]}-x{i}.example.net/en/{i}") for i in range(120)]
    ruled = [(9000, "http://A.ORG/x", "org/", "allow"), (9001, "http://a.example.org/es/1?q", "example.org/es/", "block"),
             (9002, "http://example.org/en/17", "example.org/en/1", "block"), (9003, "ftp://x.com/de/", "com/de/", "block"),
             (9004, "http://x.com/fr", None, "allow"), (9005, None, None, "allow"), (9006, "no scheme", None, "allow"),
             (9007, "http://borg/", None, "allow")]
    pages = spark.createDataFrame(good + bad + [r[:2] for r in ruled], "page_id long, url string")
    got = {r.page_id: r for r in url_filter.judge_urls(pages).collect()}
    assert len(got) == pages.count()
    for page_id, url, rule, verdict in ruled:
        assert got[page_id].rule == rule and (rule is None or got[page_id].verdict == verdict)
    assert (got[9000].host, got[9000].path, got[9006].host, got[9005].path) == ("a.org", "/x", "", "")
    assert all(got[i].verdict == "allow" for i, _ in good) and all(got[i].verdict == "block" for i, _ in bad)


def test_likelihood_tells_texts_from_shuffled_ones(spark, nothing):
    rng = random.Random(9)
    syllables = ["the", "ing", "tion", "er", "and", "st"]
    make = lambda: " ".join("".join(rng.choice(syllables) for _ in range(rng.randint(1, 3))) for _ in range(60))
    network = masked_lm.train_network(spark.createDataFrame([(make(),) for _ in range(200)], "text string"))
    held = [make() for _ in range(20)]
    shuffled = ["".join(rng.sample(t, len(t))) for t in held]
    scored = masked_lm.score_texts(spark.createDataFrame(list(enumerate(held + shuffled + [None, ""])), "doc_id long, text string"), network)
    got = {r.doc_id: r for r in scored.collect()}
    assert min(got[i].per_token for i in range(20)) > max(got[i].per_token for i in range(20, 40)) + 0.5
    assert got[40].n_tokens == got[41].n_tokens == 0 and got[40].per_token is None and got[40].log_likelihood == 0
    assert got[0].log_likelihood == pytest.approx(got[0].n_tokens * got[0].per_token)
    assert masked_lm.score_texts(nothing).count() == 0


def test_likelihood_knows_words_their_order_and_other_scripts(spark):
    # Made-up languages for the test: in each, only some words follow a word.
    rng = random.Random(5)
    words = {"latin": [f"{a}{b}" for a in ("ka", "lo", "mi", "ru", "se") for b in "bdfgklmnprstvz"],
             "cyrillic": [f"{a}{b}" for a in ("жи", "ло", "ми", "ру", "ще") for b in "бдфгклмнпрствз"],
             "han": list("天地人大小山水火木金土日月年中国学生先上下左右前后东西南北风雨雪花")}
    after = {k: {w: rng.sample(v, 3) for w in v} for k, v in words.items()}

    def make(script: str) -> list[str]:
        found = [rng.choice(words[script])]
        while len(found) < 40:
            found.append(rng.choice(after[script][found[-1]]))
        return found

    join = {"latin": " ", "cyrillic": " ", "han": ""}
    network = masked_lm.train_network(spark.createDataFrame([(join[k].join(make(k)),) for k in words for _ in range(150)], "text string"))
    texts = []
    for k in words:
        prose = make(k)
        unknown = "".join(rng.sample("жщъэюяфц", 8)) if k == "cyrillic" else "鑫" if k == "han" else "xqjwx"
        texts += [join[k].join(prose), join[k].join(rng.sample(prose, 40)), join[k].join([unknown] * 40)]
    got = [r.per_token for r in masked_lm.score_texts(
        spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), network).orderBy("doc_id").collect()]
    for prose, reordered, gibberish in zip(got[::3], got[1::3], got[2::3]):
        assert prose > reordered + 1 and prose > gibberish + 1


def test_likelihoods_of_all_words_in_a_place_sum_to_one(spark):
    rng = random.Random(8)
    names = [f"w{i}" for i in range(400)]
    weights = [1 / (i + 1) for i in range(400)]
    texts = [" ".join(rng.choices(names, weights, k=100)) for _ in range(100)] * 2  # repeated rows too
    rows = spark.createDataFrame([(t, "x") for t in texts + [None, ""]], "text string, block string")
    for vocabulary in (300, 50_000):
        network = masked_lm.train_network(rows, vocabulary)
        assert network.size <= vocabulary + 2
        context = [5, 9, 2, 7]
        ids = np.array([0, 0] + [i for token in range(1, network.size) for i in (*context[:2], token, *context[2:])] + [0, 0], np.int32)
        likely = network.log_probability(ids, np.arange(4, len(ids) - 2, 5))
        likely[masked_lm.RARE - 1] -= network.rare_log  # all rare words together
        assert np.exp(likely).sum() == pytest.approx(1, abs=1e-3)


def test_a_training_step_equals_one_taken_window_by_window():
    rng = np.random.default_rng(6)
    network = masked_lm.WordNetwork(np.arange(300, dtype=np.uint64), 3000 // np.arange(1, 301), rare=20, rare_words=9)
    text = np.minimum(rng.zipf(1.3, 900), network.size - 1)
    text[::50] = masked_lm.END
    ids = np.r_[0, 0, text, 0, 0].astype(np.int32)
    table, width = network.table.astype(np.float64), masked_lm.WIDTH
    steps, times = np.zeros_like(table), np.zeros(len(table))
    for i in np.flatnonzero(ids):
        near = ids[[i - 2, i - 1, i + 1, i + 2]]
        seen = (table[near] * table[-4:]).sum(axis=0)
        seen[-1] = 1
        below, top = slice(network.ends[ids[i]] - network.depth[ids[i]], network.ends[ids[i]]), network.top_turns[ids[i]] != 0
        nodes = np.r_[network.nodes[below], network.top.start + network.top_ways[ids[i]][top].astype(int)]
        turns = np.r_[network.turns[below], network.top_turns[ids[i]][top]]
        error = turns / (1 + np.exp(turns * (table[nodes] @ seen)))
        back = error @ table[nodes]
        back[-1] = 0
        steps[nodes] += error[:, None] * seen
        times[nodes] += 1
        np.add.at(steps, near, back * table[-4:])
        steps[-4:] += back * table[near]
    squares = 1 + (steps ** 2).sum(axis=1) / width
    used, taken = np.zeros(len(table), np.float32), np.ones(len(table), np.float32)
    network.train(masked_lm._runs(ids), 0.1, used, taken)
    assert np.allclose(network.table, table + 0.1 * steps / np.sqrt(squares)[:, None], atol=1e-5)
    assert np.allclose(taken, squares, rtol=1e-4)
    assert (used[network.size:-4] == times[network.size:-4]).all()


def test_steps_of_many_rows_are_summed_together():
    rng = np.random.default_rng(2)
    rows = np.r_[rng.permutation(20_000)[:15_000], rng.integers(0, 40, 3000), np.full(500, 7)].astype(np.int32)
    steps = rng.normal(size=(len(rows), masked_lm.WIDTH)).astype(np.float32)
    expected = np.zeros((20_000, masked_lm.WIDTH))
    np.add.at(expected, rows, steps)
    found, times, sums = masked_lm._sums(rows, steps)
    assert (np.sort(found) == np.unique(rows)).all() and (times == np.bincount(rows)[found]).all()
    assert np.allclose(sums, expected[found], atol=1e-3)

    def row_by_row() -> None:
        order = np.argsort(rows)
        np.add.reduceat(steps.take(order, axis=0), np.flatnonzero(np.diff(rows[order], prepend=-1)))

    def seconds(task) -> float:
        begin = time.process_time()
        task()
        return time.process_time() - begin

    assert min(seconds(lambda: masked_lm._sums(rows, steps)) for _ in range(9)) < min(seconds(row_by_row) for _ in range(9)) / 1.5


def test_licences_are_told_apart_by_their_usual_headers(spark):
    texts = {
        "This project is licensed under the MIT License - see the file": ["MIT"],
        "it under the terms of the GNU General Public License as published by the Free Software Foundation; "
        "either version 2 of the License, or (at your option) any later version": ["GPL-2.0"],
        "under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; "
        "either version 2.1 of the License, or any later version": ["LGPL-2.1"],
        "the GNU Affero General Public License as published by the Free Software Foundation, either version 3 of the License": ["AGPL-3.0"],
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy": ["MPL-2.0"],
        "Text is available under a Creative Commons Attribution-ShareAlike 4.0 International License here": ["CC-BY-SA-4.0"],
        "Photos are shared under CC BY 4.0 by their authors": ["CC-BY-4.0"],
        "Permission to use, copy, modify, and/or distribute this software is not given here": [],
    }
    found = licenses.find_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert [sorted(r.license for r in found if r.doc_id == i) for i in range(len(texts))] == list(texts.values())

"""Reply trees against brute force, and formatted conversations read back. All chat turns are made up for the test."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest

from regatlas.llm import reply_trees
from regatlas.llm.reply_trees import (CONTROL_STRINGS, branches, digest_conversations, format_conversations, format_trees,
                                      read_turns, unescape)

MESSAGES = "tree long, message long, parent long, score double, role string, text string, leaf string, steps string, rank string"


def _forest() -> list[tuple]:
    rng = random.Random(1)
    rows = [(0, i, i - 1 if i else None, None, ("user", "assistant")[i % 2], f"turn {i}") for i in range(37)]  # one long thread
    for tree in (1, 2, 3):
        for i in range(25):
            rows.append((tree, i, rng.randrange(i) if i else None, rng.choice([None, 0.0, 1.0, 2.5, -1.0]),
                         rng.choice(["user", "assistant", None]), rng.choice([None, "", "same", f"text {i}"])))
    rows += [(4, 1, 99, 1.0, "user", "its parent is missing"), (4, 2, 1, 1.0, "assistant", "still here")]
    rows += [(5, 1, 2, 1.0, "user", "a circle"), (5, 2, 1, 1.0, "user", "a circle"), (5, 3, 2, 1.0, "user", "hangs from it"),
             (5, 7, None, 1.0, "assistant", "alone")]
    rows += [(None, 1, None, 1.0, "user", "no tree"), (6, None, None, 1.0, "user", "no id")]
    return [(*r, "l", "s", "r") for r in rows + rows[:3]]


def _branches(rows: list[tuple]) -> dict:
    said = {(r[0], r[1]): r for r in rows if r[0] is not None and r[1] is not None}
    parents = {(t, r[2]) for (t, _), r in said.items()}
    found = defaultdict(list)
    for (tree, leaf) in said.keys() - parents:
        path, at = [], (tree, leaf)
        while at in said and at not in path:
            path.append(at)
            at = (tree, said[at][2])
        if at not in path:
            found[tree].append((-sum(said[m][3] or 0 for m in path), leaf, [(said[m][4] or "", said[m][5] or "") for m in path[::-1]]))
    return {(tree, leaf): (rank, turns) for tree, paths in found.items() for rank, (_, leaf, turns) in enumerate(sorted(paths), 1)}


@pytest.mark.parametrize("best, share", [(None, 1_000_000), (2, 10)])
def test_branches_match_brute_force(spark, monkeypatch, best, share):
    monkeypatch.setattr(reply_trees, "MESSAGES_PER_SHARE", share)
    rows = _forest()
    got = format_trees(spark.createDataFrame(rows, MESSAGES).repartition(3), best).collect()
    want = {k: v for k, v in _branches(rows).items() if best is None or v[0] <= best}
    assert {(r.tree, r.leaf): (r.rank, read_turns(r.formatted)) for r in got} == want
    assert len(got) == len(want)
    for r in got:
        assert [unescape(r.formatted[s.start:s.end]) for s in r.loss] == [t for role, t in want[r.tree, r.leaf][1] if role == "assistant"]


def test_texts_are_restored_and_hold_no_control_strings(spark):
    rng = random.Random(7)
    parts = [*CONTROL_STRINGS, "\\", "<", "[", "|", "\n", "é", "😀", "s>", "/s>", "INST]", "<<", " ok "]
    turns = [(c, t, rng.choice(["user", "assistant", "a\nb\\"]), "".join(rng.choices(parts, k=rng.randrange(9))))
             for c in range(60) for t in range(4)]
    got = {r.tree: r for r in format_conversations(spark.createDataFrame(turns, "conv_id long, turn int, role string, text string")).collect()}
    for c in range(60):
        own = [(role, text) for conv, _, role, text in turns if conv == c]
        assert read_turns(got[c].formatted) == own
        assert [unescape(got[c].formatted[s.start:s.end]) for s in got[c].loss] == [t for role, t in own if role == "assistant"]
        marks = got[c].formatted
        for text in CONTROL_STRINGS:
            assert marks.count(text) == (4 if text in (reply_trees.TURN_START, reply_trees.TURN_END) else 0)


def test_odd_conversations(spark):
    schema = "conv_id long, turn int, role string, text string"
    rows = [(1, 2, "assistant", None), (1, None, "user", "first"), (2, 0, "user", "twice"), (2, 0, "user", "twice"), (None, 0, "user", "lost"),
            (3, 0, None, "x" * 300_000)]
    frame = format_conversations(spark.createDataFrame(rows, schema))
    got = {r.tree: read_turns(r.formatted) for r in frame.collect()}
    assert got == {1: [("user", "first"), ("assistant", "")], 2: [("user", "twice")] * 2, 3: [("", "x" * 300_000)]}
    digests = {r.conv_id: (r.n_turns, r.loss_chars) for r in digest_conversations(frame).collect()}
    assert digests == {1: (2, 0), 2: (2, 0), 3: (1, 0)}
    empty = spark.createDataFrame([], schema)
    assert format_conversations(empty).count() == 0 and format_trees(spark.createDataFrame([], MESSAGES)).count() == 0


def test_a_thread_needs_few_joins(spark, monkeypatch):
    written = []
    keep = reply_trees.materialize
    monkeypatch.setattr(reply_trees, "materialize", lambda df, name: written.append(name) or keep(df, name))
    links = spark.range(500).selectExpr("1 tree", "id message", "case when id > 0 then id - 1 end parent", "0d score")
    assert branches(links).count() == 500
    assert len(written) < 22

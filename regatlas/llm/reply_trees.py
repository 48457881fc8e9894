"""Format the best branches of reply trees as chat conversations with a loss mask.

Messages that answer each other form trees.  Self-joins that double their reach
each time find all ancestors of every leaf, so a thread of a thousand replies
takes ten joins.  Only then are the texts dealt out, once, to the branches that
were chosen.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from regatlas.session import materialize

TURN_START, TURN_END = "<|im_start|>", "<|im_end|>"
#: Strings that chat models take for control tokens.  None may occur inside a formatted text.
CONTROL_STRINGS = [TURN_START, TURN_END, "<|endoftext|>", "<|system|>", "<|user|>", "<|assistant|>", "<s>", "</s>",
                   "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>"]
LEARNED_ROLE = "assistant"
MESSAGES_PER_SHARE = 1_000_000
_TURN = re.compile(re.escape(TURN_START) + r"((?:[^\\\n]|\\.)*)\n(.*?)" + re.escape(TURN_END) + "\n", re.DOTALL)


def escaped(text):
    """A text column in which every backslash is doubled and every control string is broken by one.

    :func:`unescape` restores the text.
    """
    inside = "|".join(f"(?<={re.escape(s[0])})(?={re.escape(s[1:])})" for s in CONTROL_STRINGS)
    return F.regexp_replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), inside, r"\\")


def unescape(text: str) -> str:
    return re.sub(r"\\(\\?)", r"\1", text)


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """The roles and texts of a formatted conversation."""
    return [(unescape(role), unescape(text)) for role, text in _TURN.findall(formatted)]


def branches(links: DataFrame, best: int | None = None) -> DataFrame:
    """``tree``, ``leaf``, ``message``, ``steps`` and ``rank``: the messages from each leaf up to its root.

    ``links`` has ``tree``, ``message`` (unique in its tree), ``parent`` and
    ``score``.  A message whose parent is null or missing is a root.  Branches
    are ranked within a tree by their summed scores (nulls count 0), ties by the
    smaller leaf, and only the ``best`` ones stay.  Messages that answer each
    other in a circle have no root and belong to no branch.
    """
    nodes = links.select("tree", "message")
    up = materialize(links.select("tree", "message", F.col("parent").alias("above")).join(
        nodes.withColumnRenamed("message", "above"), ["tree", "above"], "left_semi"), "reply-links")
    reach, limit = [], max(2, links.count())
    while not up.isEmpty() and 1 << len(reach) <= limit:
        reach.append(up)
        further = up.select("tree", F.col("message").alias("above"), F.col("above").alias("next"))
        up = materialize(up.join(further, ["tree", "above"]).select("tree", "message", F.col("next").alias("above")),
                         "reply-links")
    leaves = nodes.join(reach[0].select("tree", F.col("above").alias("message")), ["tree", "message"], "left_anti") \
        if reach else nodes
    # Whoever still has somebody above after that many steps hangs from a circle.
    found = leaves.join(up.select("tree", "message"), ["tree", "message"], "left_anti").select(
        "tree", F.col("message").alias("leaf"), "message", F.lit(0).cast("long").alias("steps"))
    for power in reversed(range(len(reach))):  # each distance is one sum of powers of two, so nobody is found twice
        jump = reach[power].select("tree", "message", "above")
        found = materialize(found.unionByName(found.join(jump, ["tree", "message"]).select(
            "tree", "leaf", F.col("above").alias("message"), (F.col("steps") + (1 << power)).alias("steps"))), "reply-branches")
    scored = found.join(links.where("score is not null and score <> 0").select("tree", "message", "score"),
                        ["tree", "message"], "left")
    totals = scored.groupBy("tree", "leaf").agg(F.coalesce(F.sum("score"), F.lit(0)).alias("total"))
    ranked = totals.withColumn("rank", F.row_number().over(Window.partitionBy("tree").orderBy(F.desc("total"), "leaf")))
    if best is not None:
        ranked = ranked.where(F.col("rank") <= best)
    return found.join(ranked.select("tree", "leaf", "rank"), ["tree", "leaf"])


def format_branches(chosen: DataFrame, texts: DataFrame) -> DataFrame:
    """``tree``, ``leaf``, ``rank``, ``formatted`` and ``loss``: one conversation for each chosen branch.

    ``chosen`` comes from :func:`branches`; ``texts`` has ``tree``, ``message``,
    ``role`` and ``text``, of which nulls count as empty.  ``loss`` lists where
    in ``formatted`` (in code points, end excluded) the assistant's texts lie.
    A tree's messages meet in one partition, where its branches are put
    together; very large trees are shared out by branch.
    """
    chosen = materialize(chosen, "chosen-branches")
    # At most one tree for every million messages: few enough to broadcast.
    shares = (chosen.groupBy("tree").agg(F.ceil(F.count("*") / MESSAGES_PER_SHARE).cast("int").alias("shares"))
              .where("shares > 1"))
    one = F.coalesce("shares", F.lit(1))
    places = chosen.join(F.broadcast(shares), "tree", "left").select(
        "tree", F.pmod(F.xxhash64("leaf"), one).cast("int").alias("share"), "message",
        F.lit(None).cast("string").alias("role"), F.lit(None).cast("string").alias("text"), "leaf", "steps", "rank")
    said = texts.join(F.broadcast(shares), "tree", "left").select(
        "tree", F.explode(F.sequence(F.lit(0), one - 1)).alias("share"), "message",
        F.coalesce(F.col("role").cast("string"), F.lit("")).alias("role"),
        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"),
        *[F.lit(None).cast(chosen.schema[c].dataType).alias(c) for c in ("leaf", "steps", "rank")])
    # Windows and groups below keep to (tree, share), so the texts are shuffled only here.
    together = places.unionByName(said).repartition("tree", "share")
    own = Window.partitionBy("tree", "share", "message").orderBy(F.col("text").asc_nulls_last(), "role")
    first = own.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    turns = (together.withColumns({"role": F.first("role", True).over(first), "text": F.first("text", True).over(first)})
             .where("leaf is not null and text is not null")
             .select("tree", "share", "leaf", "rank", (-F.col("steps")).alias("at"), "role", escaped(F.col("text")).alias("text"),
                     F.concat(F.lit(TURN_START), F.replace(escaped(F.col("role")), F.lit("\n"), F.lit("\\\n")), F.lit("\n")).alias("head")))
    listed = turns.groupBy("tree", "share", "leaf", "rank").agg(F.array_sort(F.collect_list(F.struct("at", "head", "role", "text"))).alias("turns"))
    end = TURN_END + "\n"
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("loss"))

    def step(done, turn):
        begin = done["at"] + F.char_length(turn["head"])
        finish = begin + F.char_length(turn["text"])
        span = F.array(F.struct(begin.alias("start"), finish.alias("end")))
        return F.struct((finish + len(end)).alias("at"),
                        F.when(turn["role"] == LEARNED_ROLE, F.concat(done["loss"], span)).otherwise(done["loss"]).alias("loss"))

    return listed.select("tree", "leaf", "rank",
                         F.array_join(F.transform("turns", lambda t: F.concat(t["head"], t["text"], F.lit(end))), "").alias("formatted"),
                         F.aggregate("turns", start, step)["loss"].alias("loss"))


def format_trees(messages: DataFrame, best: int | None = None) -> DataFrame:
    """Format the ``best`` branches (all, if None) of the reply trees in ``messages``.

    Columns: ``tree``, ``message``, ``parent``, ``score``, ``role``, ``text``.
    Rows without a tree or message id are left out, and a message listed more
    than once counts once.  An empty table gives an empty result.
    """
    known = messages.where("tree is not null and message is not null")
    links = materialize(known.groupBy("tree", "message").agg(F.min("parent").alias("parent"), F.max("score").alias("score")), "messages")
    return format_branches(branches(links, best), known)


def format_conversations(turns: DataFrame) -> DataFrame:
    """Format conversations given as ``conv_id``, ``turn``, ``role`` and ``text``: each turn answers the one before.

    The result is that of :func:`format_branches`, with the conversation as its
    tree.  Turns without a number come first.  Turns that share a number follow
    each other in an order that depends on their content alone, and repeated
    rows stay repeated.
    """
    content = F.xxhash64("turn", "role", "text")
    copies = (turns.where("conv_id is not null").groupBy(F.col("conv_id").alias("tree"), "turn", content.alias("content")).count()
              .select("tree", "turn", "content", F.explode(F.sequence(F.lit(1).cast("long"), "count")).alias("copy")))
    number = F.row_number().over(Window.partitionBy("tree").orderBy("turn", "content", "copy"))
    listed = materialize(copies.select("tree", "content", number.alias("message")), "turns")
    links = listed.select("tree", "message", F.when(F.col("message") > 1, F.col("message") - 1).alias("parent"),
                          F.lit(None).cast("double").alias("score"))
    chosen = branches(links).join(listed, ["tree", "message"]).drop("message").withColumnRenamed("content", "message")
    return format_branches(chosen, turns.select(F.col("conv_id").alias("tree"), content.alias("message"), "role", "text"))


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    from hashlib import sha256

    for batch in batches:
        rows = []
        for row in batch.to_pylist():
            turns, formatted = read_turns(row["formatted"]), row["formatted"]
            learned = "".join(unescape(formatted[s["start"]:s["end"]]) for s in row["loss"])
            rows.append((row["tree"], len(turns), sha256("".join(f"{r}\n{t}\n" for r, t in turns).encode()).hexdigest(),
                         len(learned), sha256(learned.encode()).hexdigest(), len(formatted)))
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)] if rows else [pa.array([], t) for t in _TYPES], _DIGEST)


_DIGEST = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
_TYPES = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]


def digest_conversations(formatted: DataFrame) -> DataFrame:
    """What can be read back from formatted conversations: turns, the text to learn, and their digests."""
    return formatted.select(F.col("tree").cast("long").alias("tree"), "formatted", "loss").mapInArrow(
        _digest, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")

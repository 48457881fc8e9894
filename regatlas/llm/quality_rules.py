"""Text quality rules whose cutoffs come with a proven limit on rejected good documents.

All of it is DataFrame expressions: no Python runs on the executors.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from regatlas.session import materialize

WHITE_SPACE = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
WINDOW = 3
CUTOFFS = tuple(x / 100 for x in (2, 3, 5, 7, 10, 15, 20, 25, 30, 40, 50, 65, 80, 100, 130, 170))


def _let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once, however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def _words(text: Column) -> Column:
    return F.filter(F.split(text, r"[ \t\n\x0B\f\r]+"), lambda w: w != "")


def _count_chars(text: Column, chars: str) -> Column:
    return (F.char_length(text) - F.char_length(F.translate(text, chars, ""))).cast("long")


def _words_in_repeats(words: Column) -> Column:
    """How many words lie in a window of three that occurs at least twice in the array."""
    def repeated(windows: Column) -> Column:
        twin = lambda w, k: (F.get(windows, k - 1)["h"] == w["h"]) | (F.get(windows, k + 1)["h"] == w["h"])
        return F.sort_array(F.transform(F.filter(windows, lambda w, k: F.coalesce(twin(w, k), F.lit(False))),
                                        lambda w: w["at"]))

    def covered(starts: Column) -> Column:
        # A repeated window adds the words up to the next one, three at most.
        added = F.transform(starts, lambda s, k: F.least(F.lit(WINDOW), F.coalesce(F.get(starts, k + 1) - s, F.lit(WINDOW))))
        return F.aggregate(added, F.lit(0).cast("long"), lambda total, n: total + n)

    def count(w: Column) -> Column:
        windows = F.transform(F.slice(w, 1, F.greatest(F.size(w) - (WINDOW - 1), F.lit(0))), lambda first, i: F.struct(
            F.xxhash64(first, F.get(w, i + 1), F.get(w, i + 2)).alias("h"), i.alias("at")))
        return _let(F.sort_array(windows), lambda s: _let(repeated(s), covered))

    return count(words)


def _repeated_lines(text: Column) -> Column:
    lines = F.filter(F.split(text, "\n"), lambda line: F.translate(line, WHITE_SPACE, "") != "")
    return _let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long")


def rule_counts(docs: DataFrame, stratum: str = "lang") -> DataFrame:
    """Per document the counts that the rules work on; a null text counts as empty.

    Returns ``doc_id``, ``stratum``, ``n_words``, ``word_chars``, ``n_symbols``,
    ``n_dup_lines``, ``n_repeat_words``, ``base_failed`` and ``noise``.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    measured = _let(_words(text), lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"), _words_in_repeats(w).alias("n_repeat_words")))
    counts = docs.select(
        "doc_id", F.coalesce(F.col(stratum).cast("string"), F.lit("")).alias("stratum"), measured.alias("m"),
        F.char_length(F.translate(text, WHITE_SPACE, "")).cast("long").alias("word_chars"),
        _count_chars(text, SYMBOLS).alias("n_symbols"), _repeated_lines(text).alias("n_dup_lines"),
        _count_chars(text, "!").alias("exclaims"))
    words = F.greatest(F.col("m.n_words"), F.lit(1))
    return counts.select(
        "doc_id", "stratum", "m.n_words", "word_chars", "n_symbols", "n_dup_lines", "m.n_repeat_words",
        ((F.col("m.n_words") < 50) | (100 * F.col("m.n_repeat_words") > 50 * F.col("m.n_words"))).alias("base_failed"),
        ((F.col("n_symbols") + F.col("exclaims") + F.col("m.n_repeat_words")) / words).alias("noise"))


def _log_tail(n: Column, k: Column, risk: float) -> Column:
    """Natural log of the chance of at most ``k`` rejections among ``n`` good documents, each rejected with ``risk``."""
    odds = math.log(risk) - math.log1p(-risk)
    first = (n * math.log1p(-risk)).cast("double")

    def add(state: Column, i: Column) -> Column:
        term = state["term"] + F.log((n - i + 1) / i) + odds
        high, low = F.greatest(state["sum"], term), F.least(state["sum"], term)
        return F.struct(term.alias("term"), (high + F.log1p(F.exp(low - high))).alias("sum"))

    steps = F.when(k > 0, F.sequence(F.lit(1).cast("long"), k)).otherwise(F.array().cast("array<long>"))
    return F.aggregate(steps, F.struct(first.alias("term"), first.alias("sum")), add, lambda state: state["sum"])


def certified_cutoffs(counts: DataFrame, labels: DataFrame, risk: float = 0.05, confidence: float = 0.95) -> DataFrame:
    """Per stratum the noise cutoff to apply, chosen among those proven to reject few good documents.

    All labelled documents that pass the base rules are the holdout; nothing is
    fitted on them.  A cutoff is certified if the exact binomial test rules out
    that it rejects a share of ``risk`` or more of the stratum's good documents.
    The allowed error, 1 - ``confidence``, is divided by the number of tests
    over all cutoffs and strata (Bonferroni), so all guarantees hold together.
    Of the certified cutoffs the one that best separates good from bad labels
    is taken, the highest on ties.  A stratum with too few labels has none.
    """
    label = labels.where(F.col("quality").isNotNull()).groupBy("doc_id").agg(F.min("quality").alias("quality"))
    # A document that was loaded twice is no more evidence than one.
    held = (counts.where(~F.col("base_failed")).join(label, "doc_id").groupBy("doc_id")
            .agg(F.min(F.struct("stratum", "noise", "quality")).alias("one")).select("one.*"))
    good, bad = F.col("quality") >= 1, F.col("quality") < 1
    tests = [F.struct(F.lit(c).alias("cutoff"), F.count_if(good & (F.col("noise") > c)).alias("lost"),
                      F.count_if(bad & (F.col("noise") > c)).alias("caught")) for c in CUTOFFS]
    strata = materialize(held.groupBy("stratum").agg(
        F.count_if(good).alias("n_good"), F.count_if(bad).alias("n_bad"), F.array(*tests).alias("tests")), "cutoff-tests")
    allowed = math.log((1 - confidence) / (len(CUTOFFS) * max(1, strata.count())))
    one = strata.select("stratum", "n_good", "n_bad", F.explode("tests").alias("t")).select(
        "stratum", "n_good", "n_bad", "t.*").where(F.col("lost") < risk * F.col("n_good"))
    gain = F.col("caught") / F.greatest("n_bad", F.lit(1)) - F.col("lost") / F.col("n_good")
    return (one.where(_log_tail(F.col("n_good"), F.col("lost"), risk) <= allowed)
            .groupBy("stratum").agg(F.max(F.struct(gain.alias("gain"), F.col("cutoff"))).alias("best"))
            .select("stratum", "best.cutoff"))


def judge_quality(docs: DataFrame, labels: DataFrame, stratum: str = "lang", risk: float = 0.05,
                  confidence: float = 0.95) -> DataFrame:
    """Decide for every document whether its text is kept.

    ``docs`` has ``doc_id``, ``text`` and the ``stratum`` column; ``labels`` has
    ``doc_id`` and ``quality`` (1 good, 0 bad).  The base rules reject texts
    under 50 words and texts half made of repeated three-word windows.  The rest
    is rejected if its noise (symbols, exclamation marks and repeated words per
    word) exceeds the stratum's certified cutoff.

    Returns one row per input row: the counts, ``base_failed``, ``kept``,
    ``noise`` and the ``cutoff`` (null: nothing was certified, so the base rules
    decide alone).  Null texts count as empty and null strata as ''.
    """
    counts = materialize(rule_counts(docs, stratum), "rule-counts")
    cutoffs = materialize(certified_cutoffs(counts, labels, risk, confidence), "cutoffs")
    return counts.join(cutoffs, "stratum", "left").select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & ~F.coalesce(F.col("noise") > F.col("cutoff"), F.lit(False))).alias("kept"),
        "noise", "cutoff")

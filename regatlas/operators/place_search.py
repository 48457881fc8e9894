"""Find the known place whose text is most similar to an address, whatever its case, accents, word order or typing errors."""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from regatlas.session import materialize

LEAST_SIMILARITY = 0.6
# Addresses and places that one task compares at a time; each address is sent to every group of places and the reverse.
ADDRESS_GROUP, PLACE_GROUP = 4096, 8192


@F.pandas_udf(T.StringType())
def decomposed(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
    """Letters and their marks as separate characters (Unicode NFD)."""
    for text in texts:
        yield text.map(lambda t: None if t is None else unicodedata.normalize("NFD", t))


def text_pieces(text: Column) -> Column:
    """The distinct three-character pieces of a decomposed text's words, each word with two spaces before and one after."""
    plain = F.replace(F.regexp_replace(text, r"\p{M}", ""), F.lit("đ"), F.lit("d"))
    words = F.regexp_extract_all(plain, F.lit(r"[\p{L}\p{Nd}]+"), F.lit(0))
    pieces = F.transform(words, lambda w: F.transform(
        F.sequence(F.lit(1), F.char_length(w) + 1), lambda i: F.substr(F.concat(F.lit("  "), w, F.lit(" ")), i, F.lit(3))))
    return F.array_distinct(F.flatten(pieces))


def piece_sets(texts: DataFrame, column: str) -> DataFrame:
    """``texts`` with ``pieces``: the sorted pieces of ``column`` in one string, so equal sets are equal strings."""
    pieces = F.array_join(F.array_sort(text_pieces(decomposed(F.lower(column)))), "")
    return texts.withColumn("pieces", pieces).where("pieces <> ''")


def _codes(sets: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Each piece of each set as one number, and the sizes of the sets."""
    points = np.frombuffer("".join(sets).encode("utf-32-le"), np.uint32).astype(np.int64).reshape(-1, 3)
    return (points[:, 0] << 42) | (points[:, 1] << 21) | points[:, 2], np.array([len(s) // 3 for s in sets])


def _shared(a: np.ndarray, a_sizes: np.ndarray, b: np.ndarray, b_sizes: np.ndarray, width: int = 2048) -> np.ndarray:
    """How many pieces each set of ``a`` shares with each of ``b``, ``width`` different pieces at a time."""
    both = np.intersect1d(a, b)
    total = np.zeros((len(a_sizes), len(b_sizes)), np.float32)
    for start in range(0, len(both), width):
        known = both[start:start + width]
        sides = []
        for codes, sizes in ((a, a_sizes), (b, b_sizes)):
            at = np.minimum(np.searchsorted(known, codes), len(known) - 1)
            hit = known[at] == codes
            side = np.zeros((len(sizes), len(known)), np.float32)
            side[np.repeat(np.arange(len(sizes)), sizes)[hit], at[hit]] = 1
            sides.append(side)
        total += sides[0] @ sides[1].T
    return total


def _best_of_group(addresses: pa.Table, places: pa.Table, least: float, step: int = 1024) -> pa.Table:
    """Each address's most similar place of one group, if any reaches ``least``."""
    places = places.sort_by("place")  # the first of equally similar places is the smallest
    sets, known = addresses["pieces"].to_pylist(), places["known"].to_pylist()
    best, at = np.zeros(len(sets)), np.zeros(len(sets), np.int64)
    for low in range(0, len(sets), step):
        own, sizes = _codes(sets[low:low + step])
        rows = np.arange(len(sizes))
        for start in range(0, len(known), step):
            other, other_sizes = _codes(known[start:start + step])
            shared = _shared(own, sizes, other, other_sizes).astype(np.float64)
            similarity = shared / (sizes[:, None] + other_sizes - shared)
            first = similarity.argmax(axis=1)
            top = similarity[rows, first]
            better = top > best[low:low + step]
            best[low:low + step][better], at[low:low + step][better] = top[better], start + first[better]
    found = np.flatnonzero(best >= least)
    return pa.table({"pieces": addresses["pieces"].take(found), "place": places["place"].take(at[found]), "similarity": best[found]})


def most_similar_places(addresses: DataFrame, places: DataFrame, least: float = LEAST_SIMILARITY) -> DataFrame:
    """Per address the most similar place, if any reaches ``least`` (shared pieces by pieces in either text).

    ``places`` has one row per (place, latitude, longitude).  Addresses consist
    of few different pieces, so nearly every place shares some with every
    address and no index leaves out many pairs.  Texts with equal pieces are
    therefore compared once, group by group, and only the best place of
    each group leaves its task.  Equal similarity goes to the smallest place by
    code point.
    """
    cut = materialize(piece_sets(addresses.select("id", "diachisanxuat"), "diachisanxuat"), "address-pieces")
    own = cut.select("pieces").distinct()
    known = materialize(piece_sets(places.select("place"), "place").groupBy("pieces").agg(F.min("place").alias("place")), "place-pieces")
    parts, blocks = -(-cut.count() // ADDRESS_GROUP) or 1, -(-known.count() // PLACE_GROUP) or 1

    def dealt(sets: DataFrame, here: str, n: int, there: str, copies: int) -> DataFrame:
        return sets.withColumn(here, F.pmod(F.xxhash64("pieces"), F.lit(n))).withColumn(
            there, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(copies - 1).cast("long"))))

    left = dealt(own, "part", parts, "block", blocks).groupBy("part", "block")
    right = dealt(known.withColumnRenamed("pieces", "known").withColumn("pieces", F.col("known")), "block", blocks, "part", parts)
    tops = left.cogroup(right.drop("pieces").groupBy("part", "block")).applyInArrow(
        lambda a, p: _best_of_group(a, p, least), "pieces string, place string, similarity double")
    best = tops.groupBy("pieces").agg(F.min(F.struct((-F.col("similarity")).alias("distance"), "place")).alias("best"))
    return (cut.join(best.select("pieces", "best.place", (-F.col("best.distance")).alias("similarity")), "pieces").join(places, "place")
            .select(F.col("id").alias("address_id"), "diachisanxuat", "place", "similarity", "latitude", "longitude"))

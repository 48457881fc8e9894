"""Manufacturer identity: clusters by shared production address and fuzzy name matching."""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regatlas.functions.text import WHITE_SPACE, address_key, is_blank
from regatlas.operators.graph import connected_components


def manufacturer_address_links(reg: DataFrame) -> DataFrame:
    """Distinct (manufacturer name, address key) links; blank or null addresses link nothing."""
    return (reg.where(F.col("manufacturer").isNotNull() & F.col("site_address").isNotNull())
            .select(F.col("manufacturer").alias("node"), address_key(F.col("site_address")).alias("key"))
            .where(~is_blank(F.col("key")))
            .distinct())


def _with_sizes(labels: DataFrame, node_name: str, component_name: str, size_name: str) -> DataFrame:
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).cast("bigint").alias(size_name))
    return (labels.join(sizes, "component")
            .select(F.col("node").alias(node_name), F.col("component").alias(component_name), size_name))


def manufacturer_clusters(reg: DataFrame) -> DataFrame:
    """Group exact manufacturer spellings that share a production address (transitively).

    Each cluster is named by its smallest spelling in code-point order; names
    without a usable address stay alone.
    """
    nodes = reg.where(F.col("manufacturer").isNotNull()).select(F.col("manufacturer").alias("node")).distinct()
    labels = connected_components(nodes, manufacturer_address_links(reg))
    return _with_sizes(labels, "manufacturer", "cluster", "cluster_size")


def _accent_table() -> tuple[str, str]:
    """Latin letters with diacritics (U+00C0 to U+024F, U+1E00 to U+1EFF) and their base letters."""
    src, dst = [], []
    for code in list(range(0xC0, 0x250)) + list(range(0x1E00, 0x1F00)):
        ch = chr(code)
        base = "".join(c for c in unicodedata.normalize("NFD", ch) if not unicodedata.combining(c))
        if len(base) == 1 and base != ch and base.isascii():
            src.append(ch)
            dst.append(base)
    src += ["đ", "Đ"]
    dst += ["d", "D"]
    return "".join(src), "".join(dst)


_ACCENTED, _PLAIN = _accent_table()

# Legal-form and filler words dropped from names before matching (after accent folding).
LEGAL_FORMS = [
    "cong", "ty", "cty", "ctcp", "cp", "co", "phan", "tnhh", "mtv", "jsc", "ltd", "limited", "pvt", "private", "inc",
    "incorporated", "corp", "corporation", "company", "gmbh", "ag", "sa", "spa", "srl", "llc", "plc",
    "bv", "nv", "kg", "kft", "oy", "ab", "as", "the", "and", "of",
]
# Legal forms whose words also occur in names, so only the whole phrase is dropped.
LEGAL_PHRASES = ["trach nhiem huu han", "mot thanh vien"]
# Industry words shared by many unrelated companies, also dropped so that matching rests on the
# distinctive part of a name (after accent folding).
INDUSTRY_WORDS = [
    "duoc", "pham", "pharma", "pharm", "pharmaceutical", "pharmaceuticals", "laboratories",
    "laboratory", "labs", "lab", "life", "sciences", "science", "healthcare", "health", "medical",
    "medicine", "medicines", "biotech", "biotechnology", "thuoc", "trang", "thiet", "bi", "y", "te",
]
_DROPPED = LEGAL_FORMS + INDUSTRY_WORDS


def canonical_name(name: Column) -> Column:
    """Name folded for matching: lower case, accents removed, punctuation, legal forms and
    industry words dropped."""
    # Combining marks of decomposed letters go; composed letters are translated.
    folded = F.translate(F.regexp_replace(F.lower(name), r"\p{M}+", ""), _ACCENTED, _PLAIN)
    folded = F.regexp_replace(folded, r"\b([a-z])\. ?(?=[a-z]\b)", "$1")  # g.m.b.h. is gmbh
    folded = F.replace(F.replace(folded, F.lit("ks"), F.lit("x")), F.lit("kv"), F.lit("qu"))  # as foreign names are respelled
    folded = F.regexp_replace(folded, rf"\b({'|'.join(LEGAL_PHRASES)})\b", " ")
    words = F.split(F.trim(F.regexp_replace(folded, f"[^a-z0-9]+|[{WHITE_SPACE}]+", " ")), " ")
    kept = F.filter(words, lambda w: (w != F.lit("")) & ~w.isin(*_DROPPED))
    return F.array_join(kept, " ")


def _is_misspelling(a: Column, b: Column) -> Column:
    """One letter more, less or different, or two neighbours swapped; digits never differ by mistake."""
    letters = lambda x: F.sort_array(F.split(x, ""))
    digits = lambda x: F.regexp_replace(x, "[^0-9]", "")
    distance = F.levenshtein(a, b)
    return (digits(a) == digits(b)) & ((distance <= 1) | ((distance == 2) & (F.length(a) == F.length(b))
                                                          & (letters(a) == letters(b))))


def manufacturer_entity_matching(reg: DataFrame, shortest: int = 5) -> DataFrame:
    """Match manufacturer spellings of one company across typos, legal form and transliteration.

    Names are folded (:func:`canonical_name`); spellings with the same folded
    name match outright.  Folded names of ``shortest`` letters or more also
    match if one is a misspelling of the other.  Candidates are found by
    deletion: two names one typing error apart become equal when the right
    letter is left out of each.  So few names can share such a rest that
    comparing them in pairs stays cheap.  Each pair is then checked before it
    links.  Returns (manufacturer, canonical_name, entity, entity_size,
    registrations); ``entity`` is the smallest spelling.
    """
    names = (reg.where(F.col("manufacturer").isNotNull())
             .groupBy(F.col("manufacturer").alias("node"))
             .agg(F.count(F.lit(1)).cast("bigint").alias("registrations"))
             .withColumn("canonical_name", canonical_name(F.col("node"))))
    folded = names.where(F.length("canonical_name") > 0).select("canonical_name").distinct()
    name = F.col("canonical_name")
    rests = F.transform(F.sequence(F.lit(1), F.length(name)), lambda i: F.concat(
        F.substring(name, F.lit(1), i - 1), F.substring(name, i + 1, F.length(name))))
    keys = (folded.where(F.length(name) >= shortest)
            .select("canonical_name", F.explode(F.array_distinct(F.array_append(rests, name))).alias("rest")))
    pairs = (keys.join(keys.select(F.col("canonical_name").alias("other"), "rest"), "rest")
             .where(F.col("canonical_name") < F.col("other")).select("canonical_name", "other").distinct()
             .where(_is_misspelling(F.col("canonical_name"), F.col("other"))))
    by_name = names.where(F.length("canonical_name") > 0).select("node", "canonical_name")
    links = (by_name.select("node", F.col("canonical_name").alias("key"))
             .unionByName(by_name.join(pairs.select(F.col("other").alias("canonical_name"), F.col("canonical_name").alias("key")),
                                       "canonical_name").select("node", "key")))
    labels = connected_components(names.select("node"), links)
    entities = _with_sizes(labels, "manufacturer", "entity", "entity_size")
    return (entities.join(names.select(F.col("node").alias("manufacturer"), "canonical_name", "registrations"),
                          "manufacturer")
            .select("manufacturer", "canonical_name", "entity", "entity_size", "registrations"))

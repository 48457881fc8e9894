"""Text normalisation used by address handling, map keys and name matching."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode White_Space characters (as str.isspace sees them, minus U+001C-U+001F).
WHITE_SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"

# The same set spelled out character by character, for trimming without a regular expression,
# and with the four separator controls U+001C-U+001F added, which Python's str.strip also removes.
WHITE_SPACE_SET = "\t\n\x0b\x0c\r \x85\xa0\u1680" + "".join(chr(c) for c in range(0x2000, 0x200B)) + \
    "\u2028\u2029\u202f\u205f\u3000"
STRIP_SET = WHITE_SPACE_SET + "\x1c\x1d\x1e\x1f"


def strip_text(col: Column) -> Column:
    """Remove White_Space and U+001C-U+001F at both ends."""
    return F.btrim(col, F.lit(STRIP_SET))


def strip_white_space(col: Column) -> Column:
    """Remove Unicode White_Space at both ends."""
    return F.btrim(col, F.lit(WHITE_SPACE_SET))


def address_parts(address: Column) -> Column:
    """Comma-separated parts of an address, each stripped, empty ones dropped."""
    return F.filter(F.transform(F.split(address, ","), strip_text), lambda p: p != F.lit(""))


def address_suffixes(parts: Column) -> Column:
    """Every suffix of ``parts`` joined by ', ', longest first."""
    return F.transform(
        parts, lambda _, i: F.array_join(F.slice(parts, i + 1, F.size(parts) - i), ", "))


def country_place(country: Column) -> Column:
    """The country text before the first '/', stripped."""
    return strip_text(F.substring_index(country, "/", 1))


def address_key(address: Column) -> Column:
    """Map join key: lower-cased, ASCII spaces removed at both ends (tabs and NBSP stay)."""
    return F.trim(F.lower(address))


def name_key(name: Column) -> Column:
    """Lower-cased name with White_Space runs collapsed to one space and the ends stripped."""
    return strip_white_space(F.regexp_replace(F.lower(name), f"[{WHITE_SPACE}]+", " "))


def is_blank(col: Column) -> Column:
    """True for a string holding nothing but White_Space and commas (empty included)."""
    return F.btrim(col, F.lit(WHITE_SPACE_SET + ",")) == F.lit("")

"""White-space handling that agrees with Python's ``str.strip``/``str.split``.

Java regular expressions treat ``\\s`` as ASCII only; listings carry tabs,
no-break spaces and other Unicode blanks, so every pattern here uses one
explicit class: the Unicode White_Space property plus the four ASCII
separator controls that Python also counts as white space.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space (Java property class) plus U+001C..U+001F, which Python's isspace() accepts.
WS = r"[\p{IsWhite_Space}\x{1C}-\x{1F}]"


def strip_ws(c: Column) -> Column:
    """Remove leading and trailing Unicode white space."""
    return F.regexp_replace(c, rf"^{WS}+|{WS}+$", "")


def squash_ws(c: Column) -> Column:
    """Strip, then turn every inner run of white space into one ASCII space."""
    return F.regexp_replace(strip_ws(c), rf"{WS}+", " ")


def is_blank(c: Column) -> Column:
    """True for null, empty or white-space-only text."""
    return c.isNull() | (strip_ws(c) == F.lit(""))


def truthy(c: Column) -> Column:
    """Non-null and not the empty string (Python truthiness of a str)."""
    return c.isNotNull() & (c != F.lit(""))


def alnum_only(c: Column) -> Column:
    """Keep only Unicode letters and digits: ``4D/5D`` -> ``4D5D``, ``#3-A`` -> ``3A``."""
    return F.regexp_replace(c, r"[^\p{L}\p{N}]", "")

"""Phonetic keys of whole address texts.

``soundex_full`` keeps the first character as it is (a digit or a space too) and
codes the later letters BFPV 1, CGJKQSXZ 2, DT 3, L 4, MN 5, R 6; a code equal to
the previous one is skipped, H and W keep the previous code, any other character
clears it; three codes at most, padded with '0'. It is written with native string
functions: map every character to its code ('.' for a clearing character),
delete H/W, collapse repeated codes, then keep the first three codes.

``metaphone`` is the classic Metaphone over the whole text: words are kept apart
by one space and digits produce nothing, so house numbers do not enter the key.
It is written as a table of replacements, each a native string function.
"""

from __future__ import annotations

import string
import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# Soundex digit of each coded letter.
SOUNDEX_LETTERS = "BFPVCGJKQSXZDTLMNR"
SOUNDEX_DIGITS = "111122222222334556"


def _codes(s: Column) -> Column:
    """Per-character codes: digit for coded letters, 'h' for H/W, '.' for everything else."""
    marked = F.regexp_replace(s, "[^BCDFGJKLMNPQRSTVXZHW]", ".")
    return F.translate(F.translate(marked, "HW", "hh"), SOUNDEX_LETTERS, SOUNDEX_DIGITS)


def soundex_full(c: Column) -> Column:
    """Four-character soundex key of the whole upper-cased text ('' for '', null for null)."""
    u = F.upper(c)
    first = F.substring(u, 1, 1)
    first_code = F.when(first.rlike("^[BCDFGJKLMNPQRSTVXZ]$"), F.translate(first, SOUNDEX_LETTERS, SOUNDEX_DIGITS)) \
        .otherwise(F.lit("."))
    rest = F.regexp_replace(_codes(F.substring(u, 2, 1 << 30)), "h", "")
    seq = F.regexp_replace(F.concat(first_code, rest), r"(\d)\1+", "$1")
    codes = F.regexp_replace(F.substring(seq, 2, 1 << 30), r"\.", "")
    key = F.concat(first, F.rpad(F.substring(codes, 1, 3), 3, "0"))
    return F.when(u == "", F.lit("")).otherwise(key)


#: Latin letters with marks, and the letters they stand on.
MARKED = {chr(c): base for c in range(0xC0, 0x250) if (base := unicodedata.normalize("NFKD", chr(c))[0]) in string.ascii_lowercase}

#: Sounds of letters in their surroundings, applied from top to bottom. Letters are in lower case and sounds
#: in upper case, so a rule sees which letters still wait for theirs; vowels, which others look at, go last. Q stands for the sound of th, which the key writes as 0.
SOUNDS = (
    ("^(?:[kgp]n|wr|ae)", "{second}"),
    # Silent letters. A letter that is followed by itself is silent too, except c.
    ("(?<=m)b$", ""),
    ("(?<=c)k(?!k)", "-"),
    ("(?<=[aeiou])h(?![aeiouh])", ""),
    ("gh(?=[^aeiou])", ""),
    ("gn$", ""),
    ("t(?=ch)", ""),
    # Vowels sound at the start of a word only.
    ("(?<![^ ])a(?!a)", "A"), ("(?<![^ ])e(?!e)", "E"), ("(?<![^ ])i(?!i)", "I"), ("(?<![^ ])o(?!o)", "O"), ("(?<![^ ])u(?!u)", "U"),
    ("^x(?=h|i[oa])", "X"), ("^x(?!x)", "S"),
    (r"([^ch])(?=\1)|(?<![cstp])h(?=h)", ""),
    # Pairs and triples with a sound of their own.
    ("ch|c(?=ia)|sh|si(?=[oa])|t(?=i[oa])", "X"),
    ("th", "Q"), ("ph", "F"), ("dg[iey]", "J"), ("^wh", "W"),
    # Letters that depend on the next one.
    ("c(?=[iey])", "S"), ("g(?=[iey])", "J"), ("w(?=[aeiou])", "W"), ("y(?=[aeiou])", "Y"),
    ("x", "KS"),
)
PLAIN, PLAIN_SOUNDS = "bcdfghjklmnpqrstvz", "BKTFKHJKLMNPKRSTFS"


def metaphone(c: Column) -> Column:
    """Metaphone key of the whole text ('' for '', null for null)."""
    # A mark stays behind its letter, so the letter is not next to the one after it.
    text = F.translate(F.regexp_replace(F.lower(c), f"([{''.join(MARKED)}])", "$1\u0301"), "".join(MARKED), "".join(MARKED.values()))
    for letters, sound in SOUNDS:
        if sound == "{second}":
            text = F.when(text.rlike(letters), F.substring(text, 2, 1 << 30)).otherwise(text)
        else:
            text = F.regexp_replace(text, letters, sound)
    text = F.regexp_replace(F.translate(text, PLAIN, PLAIN_SOUNDS), "[^A-Z ]", "")
    return F.ltrim(F.regexp_replace(F.translate(text, "Q", "0"), " +", " "))

"""Address lines as people type them, made from an address whose parts are known.

They teach the address tagger what its lines will look like: any case, full or short words with and without
dots, misspelt or unknown streets, missing numbers, units with different marks, and remarks.
"""

from __future__ import annotations

import random
import string

from ..functions.address import DIRECTIONAL_ABBREVIATIONS

#: Street types in full and as postal services abbreviate them.
STREET_TYPES = {
    "ALY": "Alley", "AVE": "Avenue", "BLVD": "Boulevard", "CIR": "Circle", "CT": "Court", "CV": "Cove", "DR": "Drive", "EXPY": "Expressway",
    "HWY": "Highway", "LN": "Lane", "LOOP": "Loop", "PARK": "Park", "PKWY": "Parkway", "PL": "Place", "PLZ": "Plaza", "RD": "Road",
    "SQ": "Square", "ST": "Street", "TER": "Terrace", "TRL": "Trail", "WALK": "Walk", "WAY": "Way",
}
DIRECTIONALS = {short: word.title() for word, short in DIRECTIONAL_ABBREVIATIONS.items()}
MARKS = ("Unit", "Unit", "Apt", "Apt.", "#", "Apartment", "Suite", "Ste")
REMARKS = ("c/o the front office", "ring the bell twice", "rear entrance", "behind the church", "call first", "near the station")


def _typed(short: str, full: dict[str, str], draw: random.Random) -> str:
    """A short form, with or without a dot, or the full word."""
    return draw.choice([full.get(short.upper(), short), short.title(), short, f"{short.title()}."])


def _misspelt(word: str, draw: random.Random) -> str:
    kind = draw.random()
    if kind < 0.1 and len(word) > 3:
        at = draw.randrange(1, len(word))
        return word[:at] + draw.choice(["", *"aeiou"]) + word[at + 1 :]
    if kind < 0.25 and word.isalpha():
        return "".join(draw.choices(string.ascii_lowercase, k=draw.randint(3, 12)))
    return word


def typed_line(house: str, predir: str, street: str, strtype: str, unit: str, draw: random.Random) -> list[tuple[str, str]]:
    """(word, label) of one typed line for these parts ('' where there is none)."""
    line: list[tuple[str, str]] = []
    if house and draw.random() > 0.06:
        line.append((house if draw.random() > 0.05 or not house.isdigit() else f"{house}-{int(house) + 2}", "street_number"))
    if predir:
        line.append((_typed(predir, DIRECTIONALS, draw), "pre_directional"))
    case = draw.choice([str.title, str.title, str.upper, str.lower])
    line += [(case(_misspelt(w, draw)), "street_name") for w in street.split()]
    if strtype:
        line.append((_typed(strtype, STREET_TYPES, draw), "street_type"))
    if draw.random() < 0.01:
        line = []
    if unit:
        mark = draw.choice(MARKS)
        line += [(mark, "mark"), *((w, "unit") for w in unit.split())]
    elif draw.random() < 0.03:
        line.append((draw.choice(MARKS), "mark"))
    if draw.random() < 0.04:
        for _ in range(draw.randint(1, 4)):
            line += [(w, "other") for w in draw.choice(REMARKS).split()]
    whole = draw.random()
    return [(w.upper() if whole < 0.05 else w.lower() if whole < 0.1 else w, label) for w, label in line]

"""Plain-Python versions of the matching rules, written straight from their definitions.

They compare every pair, so they only serve as the check on small tables.
"""

from __future__ import annotations

import struct

import regex


def f32(x: float) -> float:
    return struct.unpack("f", struct.pack("f", x))[0]


def trigrams(text: str) -> list[str]:
    out = []
    for w in regex.findall(r"[\p{L}\p{N}]+", text.lower()):
        p = "  " + w + " "
        out += [p[i:i + 3] for i in range(len(p) - 2)]
    return out


def similarity(a: str, b: str) -> float:
    x, y = set(trigrams(a)), set(trigrams(b))
    if not x and not y:
        return 0.0
    return f32(len(x & y) / len(x | y))


def word_similarity(a: str, b: str) -> float:
    """Largest Jaccard ratio of a's set with every contiguous run of b's trigrams."""
    x = set(trigrams(a))
    tb = trigrams(b)
    best = 0.0
    for i in range(len(tb)):
        run: set[str] = set()
        for j in range(i, len(tb)):
            run.add(tb[j])
            best = max(best, len(x & run) / len(x | run))
    return f32(best)


def soundex_full(text: str) -> str:
    if text == "":
        return ""
    codes = {**dict.fromkeys("BFPV", "1"), **dict.fromkeys("CGJKQSXZ", "2"), **dict.fromkeys("DT", "3"),
             "L": "4", **dict.fromkeys("MN", "5"), "R": "6"}
    u = text.upper()
    out = u[0]
    prev = codes.get(u[0])
    n = 0
    for ch in u[1:]:
        if n == 3:
            break
        if ch in "HW":
            continue
        c = codes.get(ch)
        if c is None:
            prev = None
            continue
        if c != prev:
            out += c
            n += 1
        prev = c
    return out + "0" * (3 - n)


def lcs(a: str, b: str) -> int:
    dp = [0] * (len(b) + 1)
    for ch in a:
        prev = 0
        for j, cb in enumerate(b):
            cur = dp[j + 1]
            dp[j + 1] = prev + 1 if ch == cb else max(dp[j + 1], dp[j])
            prev = cur
    return dp[-1]


def indel_ratio(a: str, b: str) -> float:
    total = len(a) + len(b)
    return 100.0 if total == 0 else 200.0 * lcs(a, b) / total


def waterfall(texts, canonical, metaphone, sim_min=0.7, conf_min=0.7, ratio_min=70.0):
    """Tier result per normalised text: (address_id, match_type, confidence) or None.

    ``canonical`` is a list of (address_id, address, metaphone_key, soundex_key);
    ``metaphone`` computes the metaphone key of a listing text.
    """
    lowest: dict[str, int] = {}
    for aid, addr, _, _ in canonical:
        if addr is not None and (addr not in lowest or aid < lowest[addr]):
            lowest[addr] = aid
    out = {}
    for n in texts:
        if n in lowest:
            out[n] = (lowest[n], "exact", 1.0)
            continue
        best = None
        for addr, aid in lowest.items():
            if addr[:10] != n[:10]:
                continue
            s = similarity(n, addr)
            if not s > sim_min:
                continue
            conf = f32(s + word_similarity(n, addr)) / 2
            if best is None or (conf, -aid) > (best[0], -best[1]):
                best = (conf, aid)
        if best is not None and best[0] >= conf_min:
            out[n] = (best[1], "fuzzy_prefix_block", best[0])
            continue
        mk, sk = metaphone(n), soundex_full(n)
        pbest = None
        for aid, addr, cmk, csk in canonical:
            if addr is None:
                continue
            hit = (mk and cmk and cmk == mk) or (sk and csk and csk == sk)
            if not hit:
                continue
            r = indel_ratio(n, addr)
            if r >= ratio_min and (pbest is None or (r, -aid) > (pbest[0], -pbest[1])):
                pbest = (r, aid)
        out[n] = (pbest[1], "phonetic", 0.6) if pbest else None
    return out

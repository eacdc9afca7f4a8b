"""Repair of conversations. All turns here are made up for the tests."""

from __future__ import annotations

import random
import re
from itertools import product

import pytest

from addrweave.llm import repair
from addrweave.llm.repair import WINDOW, applied, audited, cheapest_edits, repaired

SOUND = re.compile("(s?(ua)+)?")


def brute_force(signs: str) -> tuple[int, str]:
    """Least (cost, edits) over all strings of edits with four insertions at most."""
    best = None
    for length in range(len(signs), len(signs) + 5):
        for edits in map("".join, product("DIKR", repeat=length)):
            if length - edits.count("I") != len(signs):
                continue
            left, roles, cost = iter(signs), [""], 0
            for edit in edits:
                sign = next(left) if edit != "I" else ""
                if sign == "x" and edit != "D":
                    break
                cost += {"D": 3, "I": 2, "K": 0, "R": 2}[edit] + (edit in "KR" and sign.isupper())
                choices = {"D": [""], "K": [sign.lower()]}.get(edit, ["u", "a"])
                roles = [r + c for r in roles for c in choices]
            else:
                if any(SOUND.fullmatch(r) for r in roles) and (best is None or (cost, edits) < best):
                    best = cost, edits
    return best


@pytest.mark.parametrize("size", range(4))
def test_cheapest_edits_are_those_of_all_possible_ones(size):
    for signs in map("".join, product("suaxoUA", repeat=size)):
        assert cheapest_edits(signs) == brute_force(signs), signs


def exact(signs: str) -> tuple[int, str]:
    """Least (cost, edits), from the last turn to the first."""
    after = {0: (0, ""), 1: (4, "II"), 2: (2, "I"), 3: (0, "")}
    for sign in reversed(signs):
        here = {}
        for state in range(4):
            ways, chain, at = [], 0, state
            while chain < 4:
                for edit, then in repair._edits(sign, at):
                    if edit != "I":
                        cost = repair.COST[edit] + (edit in "KR" and sign.isupper()) + 2 * chain
                        ways.append((cost + after[then][0], "I" * chain + edit + after[then][1]))
                chain, at = chain + 1, repair.next_state(at)
            here[state] = min(ways)
        after = here
    return after[0]


def test_long_conversations_in_windows():
    draw, known = random.Random(5), {}
    for size in (5, 12, WINDOW - 1, WINDOW, WINDOW + 1, 3 * WINDOW + 7):
        for signs in ("suaxoUAS", "ua", "uaUA" * 3 + "x"):
            turns = "".join(draw.choices(signs, k=size))
            assert cheapest_edits(turns, known) == exact(turns), turns
    cost, edits = cheapest_edits("suuaaxU" * 3000, known)
    assert len(edits.replace("I", "")) == 21_000 and cost > 0


def test_edits_give_roles():
    turns = [("system", "Be kind."), ("assistant", "Hello."), ("user", "gone"), ("user", "Why?")]
    assert list(applied("KRDIII", iter(turns[:3]))) == [("system", "Be kind."), ("user", "Hello."), ("assistant", ""), ("user", ""), ("assistant", "")]


def test_faults_and_repair_of_odd_rows(spark):
    rows = [
        (1, 0, "user", "What is it"), (1, 1, "assistant", "A pear."), (1, 1, "assistant", "A pear."), (1, 4, "user", "Why?"), (1, 5, "assistant", " \n"),
        (2, None, None, "No role."), (2, 3, "user", None),
        (None, 0, "user", "Lost?"), (None, 1, "assistant", "Found!  "),
    ]
    table = spark.createDataFrame([(*r, "x", 1) for r in rows], "conv_id long, turn long, role string, text string, audit string, key int")
    audits = audited(table)
    got = {r.conv_id: tuple(r)[1:] for r in audits.collect()}
    assert got == {1: (2, 1, 1, 1, 1, 9, "KKDKDI"), 2: (0, 1, 0, 0, 1, 6, "DD"), None: (0, 0, 0, 0, 0, 0, "KK")}
    turns = sorted(repaired(table, audits).collect(), key=lambda r: (r.conv_id or 0, r.position))
    assert [tuple(t) for t in turns] == [
        (None, 0, "user", "Lost?"), (None, 1, "assistant", "Found!  "),
        (1, 0, "user", "What is it"), (1, 1, "assistant", "A pear."), (1, 2, "user", "Why?"), (1, 3, "assistant", "")]
    assert audited(table.limit(0)).count() == 0 and repaired(table.limit(0), audits.limit(0)).count() == 0

"""Repairs the structure of conversations with the cheapest edits.

A sound conversation is empty or has an optional system turn, then user and assistant turns in pairs.
Blank and repeated turns have to go; other turns stay, get another role or go, and turns with an
empty text can come in. The edits are found by iterative-deepening A*: a depth-first search that tries
edits in ASCII order under a bound on cost, which rises until a path ends in a sound conversation. What a
place can't be finished for is kept in a table, so it isn't searched again. The first path found is therefore
the cheapest, and among equally cheap ones the least in ASCII order.

A long conversation is searched in windows, from its end to its start, each for every state it can be
entered in, so the work grows with its length alone.

Turns are read in order by a sorted stream: a task holds a few bytes per turn of one conversation, never its texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions._ship import by_value
from ..sources.tables import shuffle_partitions
from .streamed import map_rows, schema_of
from .text import SPACES

by_value(__name__)

DELETE, INSERT, KEEP, REROLE = "DIKR"
COST = {DELETE: 3, INSERT: 2, KEEP: 0, REROLE: 2}
#: Cost of a turn that ends in the middle of a sentence, unless it goes.
TRUNCATED_COST = 1
# State of a conversation by the last role in it.
START, SYSTEM, USER, ASSISTANT = range(4)
#: Pairs of role initials that may follow each other.
LEGAL = {"su", "ua", "au"}
#: Turns searched at a time.
WINDOW = 48
#: Searches that a task remembers, as most conversations have the same few shapes.
REMEMBERED = 50_000
#: Sign of a turn that has to go. Others have their role's initial, in upper case if they are truncated.
GONE = "x"


def next_state(state: int) -> int:
    """State after the turn that has to come next."""
    return ASSISTANT if state == USER else USER


def _edits(sign: str, state: int) -> Iterator[tuple[str, int]]:
    """Edits of a turn with the state after each, in ASCII order."""
    yield DELETE, state
    yield INSERT, next_state(state)
    if sign != GONE:
        role = sign.lower()
        if role == "s" and state == START:
            yield KEEP, SYSTEM
        elif role == ("a" if state == USER else "u"):
            yield KEEP, next_state(state)
        yield REROLE, next_state(state)


def _search(signs: str, state: int, after: tuple[int, ...]) -> tuple[int, str, int]:
    """(cost with what follows, edits, state at the end) of the turns ``signs``; ``after``: cost of what follows by state."""
    # At the least, each turn from here on costs what can't be avoided.
    least = [min(after)]
    for sign in reversed(signs):
        least.append(least[-1] + (COST[DELETE] if sign == GONE else TRUNCATED_COST if sign.isupper() else 0))
    least.reverse()
    failed: dict[tuple[int, int], int] = {}  # what it takes at least to go on from a place, as far as searches showed

    def needed(row: int, state: int) -> int:
        return after[state] if row == len(signs) else failed.get((row, state), least[row])

    def found(row: int, state: int, bound: int) -> tuple[str, int] | None:
        """First edits in ASCII order that finish for ``bound`` at most."""
        if needed(row, state) > bound:
            return None
        if row == len(signs):
            return "", state
        least_now = None
        for edit, then in _edits(signs[row], state):
            cost = COST[edit] + (TRUNCATED_COST if edit in (KEEP, REROLE) and signs[row].isupper() else 0)
            following = row + (edit != INSERT)
            if path := found(following, then, bound - cost):
                return edit + path[0], path[1]
            total = cost + needed(following, then)
            least_now = total if least_now is None else min(least_now, total)
        failed[row, state] = max(least_now, bound + 1)
        return None

    while not (path := found(0, state, needed(0, state))):
        pass
    return needed(0, state), *path


def cheapest_edits(signs: str, known: dict | None = None) -> tuple[int, str]:
    """Cost and edits, one letter each, that make a conversation of the turns ``signs`` sound; ``known``: searches to reuse."""
    known = {} if known is None else known
    # After the last turn only insertions are left: a system turn needs a pair, a user turn its answer.
    after = (0, 2 * COST[INSERT], COST[INSERT], 0)
    ends = ("", 2 * INSERT, INSERT, "")
    windows = []
    for start in reversed(range(0, len(signs), WINDOW)):
        part, base, window = signs[start : start + WINDOW], min(after), []
        for state in range(4) if start else (START,):
            key = part, state, tuple(a - base for a in after)
            if key not in known:
                if len(known) >= REMEMBERED:
                    known.clear()
                known[key] = _search(*key)
            window.append(known[key])
        after = tuple(cost + base for cost, _, _ in window)
        windows.append(window)
    state, edits = START, []
    for window in reversed(windows):
        _, path, state = window[state]
        edits.append(path)
    return after[START], "".join(edits) + ends[state]


def applied(edits: str, turns: Iterator[tuple[str, str]]) -> Iterator[tuple[str, str]]:
    """(role, text) of the turns after the edits."""
    state = START
    for edit in edits:
        role, text = ("", "") if edit == INSERT else next(turns)
        if edit == DELETE:
            continue
        state = SYSTEM if edit == KEEP and role.startswith("s") else next_state(state)
        yield role if edit == KEEP else ("assistant" if state == ASSISTANT else "user"), text


def _turns(conversations: DataFrame, key: str, turn: str, role: str, text: str) -> DataFrame:
    """Turns with plain names; a null role or text is one space."""
    blank = F.lit(" ")
    return conversations.select(F.col(key).alias("key"), F.col(turn).alias("turn"), F.coalesce(role, blank).alias("role"), F.coalesce(text, blank).alias("text"))


def _sorted(rows: DataFrame, *order: str) -> DataFrame:
    """Rows of a key together and in order."""
    return rows.repartition(shuffle_partitions(rows.sparkSession), "key").sortWithinPartitions("key", *order)


def audited(conversations: DataFrame, key: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """Faults and cheapest repair of each conversation: ``key``, gaps, blank, duplicate, truncated, illegal, cost, audit.

    Turns are taken by number (nulls first), those with the same number by role and text. Each turn has one fault at most:
    ``blank`` (no character but white space), ``duplicate`` (role and text came before) or ``truncated``
    (does not end with one of ``.!?``). ``gaps``: turn numbers missing between the first and the last one.
    ``illegal``: neighbours whose roles may not follow each other. ``cost`` and ``audit``: the cheapest edits, one letter
    each (D: delete, I: insert, K: keep, R: give another role). Null keys are one conversation; other columns are ignored.
    """
    ending = F.substring(F.rtrim("text", F.lit(SPACES)), -1, 1)
    rows = _sorted(_turns(conversations, key, turn, role, text), "turn", "role", "text").select(
        "key", F.col("turn").cast("long"), "role", ending.alias("ending"), F.unhex(F.md5("text")).alias("digest"))

    def audits(rows: Iterator[tuple]) -> Iterator[tuple]:
        known: dict = {}
        for key, turns in groupby(rows, itemgetter(0)):
            faults, signs = _faults(turns)
            yield key, *faults, *cheapest_edits(signs, known)

    schema = schema_of(rows, "key", gaps="long", blank="long", duplicate="long", truncated="long", illegal="long", cost="long", audit="string")
    return map_rows(rows, audits, schema).withColumnRenamed("key", key)


def _faults(turns: Iterator[tuple]) -> tuple[tuple[int, ...], str]:
    """(gaps, blank, duplicate, truncated, illegal) and signs of the turns (key, number, role, last character, digest) in order."""
    seen: set[tuple] = set()
    signs: list[str] = []
    first = last = before = None
    numbers = blank = duplicate = truncated = illegal = 0
    for _, number, role, ending, digest in turns:
        if number != last:
            first, last, numbers = number if first is None else first, number, numbers + 1
        initial = role[:1]
        illegal += before is not None and before + initial not in LEGAL
        before = initial
        if not ending:
            blank, sign = blank + 1, GONE
        elif (role, digest) in seen:
            duplicate, sign = duplicate + 1, GONE
        else:
            seen.add((role, digest))
            sign = initial if initial in ("s", "u", "a") else "o"
            if ending not in ".!?":
                truncated, sign = truncated + 1, sign.upper()
        signs.append(sign)
    gaps = last - first + 1 - numbers if numbers else 0
    return (gaps, blank, duplicate, truncated, illegal), "".join(signs)


def repaired(conversations: DataFrame, audits: DataFrame, key: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """Turns of the conversations after the edits in ``audits``: ``key``, position (from 0), role, text.

    ``audits`` comes from ``audited`` for the same turns. The turns of a conversation lie together and in order.
    """
    turns = _turns(conversations, key, turn, role, text)
    edits = audits.select(F.col(key).alias("key"), F.col("audit").alias("text"))
    # The edits of a conversation come before its turns.
    rows = _sorted(edits.select("*", F.lit(0).alias("part")).unionByName(turns.withColumn("part", F.lit(1)), allowMissingColumns=True),
                   "part", "turn", "role", "text").select("key", "role", "text")

    def repair(rows: Iterator[tuple]) -> Iterator[tuple]:
        for key, turns in groupby(rows, itemgetter(0)):
            _, _, edits = next(turns)
            for position, turn in enumerate(applied(edits, (t[1:] for t in turns))):
                yield key, position, *turn

    return map_rows(rows, repair, schema_of(rows, "key", position="long", role="string", text="string")).withColumnRenamed("key", key)

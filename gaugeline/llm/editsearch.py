"""Cheapest edits that bring a run of chat turns into a legal order.

Nodes of the edit lattice are pairs of how many turns are dealt with and which
role was written last.  A search runs from both ends with a heap each.  It
goes on until every crossing of the least cost is known, then takes the one
whose letters come first.
"""

from __future__ import annotations

import heapq
import re
from functools import lru_cache

START, SYSTEM, USER, ASSISTANT = range(4)
ROLES = ("", "system", "user", "assistant")
#: The role to write after each state.
NEXT = (USER, USER, ASSISTANT, USER)
#: States that a turn may be kept in, by the first letter of its role, and the state it leads to.
KEPT = {"s": {START: SYSTEM}, "u": {START: USER, SYSTEM: USER, ASSISTANT: USER}, "a": {USER: ASSISTANT}}
REROLE, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5
#: Turns to insert after the last one, by state.
MISSING = {START: 0, SYSTEM: 2, USER: 1, ASSISTANT: 0}

#: Marks of a turn: fit to stay, to be deleted in any case, or cut off.
SOUND, DROP, CUT = ".x-"


def _edits(initial: str, mark: str, state: int) -> list[tuple[str, int, int]]:
    """Ways to deal with one turn: letter, cost and next state."""
    ways = [("D", DELETE, state)]
    if mark != DROP:
        extra = TRUNCATED if mark == CUT else 0
        if (after := KEPT.get(initial, {}).get(state)) is not None:
            ways.append(("K", extra, after))
        ways.append(("R", REROLE + extra, NEXT[state]))
    return ways


@lru_cache(1 << 12)
def _edits_to(initial: str, mark: str, after: int) -> list[tuple[str, int, int]]:
    """As :func:`_edits`, by the state that is reached; gives the state before."""
    return [(x, cost, s) for s in range(4) for x, cost, to in _edits(initial, mark, s) if to == after]


@lru_cache(1 << 16)
def cheapest_edits(initials: str, marks: str, entry: int, exit: int) -> tuple[int, str] | None:
    """Cost and letters of the cheapest edits from one state to another, or None if there are none.

    Turns are inserted before a turn, never after the last one.  So edits of
    equal cost never begin with each other, and the first in ASCII order stays
    the first whatever follows.
    """
    n = len(marks)
    labels = ({(0, entry): (0, "")}, {(n, exit): (0, "")})
    heaps = ([(0, "", 0, entry)], [(0, "", n, exit)])
    best = float("inf")
    while heaps[0] and heaps[1] and heaps[0][0][0] + heaps[1][0][0] <= best:
        side = int(heaps[1][0][0] < heaps[0][0][0])
        cost, letters, at, state = heapq.heappop(heaps[side])
        known, other = labels[side], labels[1 - side]
        if known[at, state] != (cost, letters):
            continue
        if side:
            steps = [(x, c, at - 1, s) for x, c, s in _edits_to(initials[at - 1], marks[at - 1], state)] if at else []
            if at < n:
                steps += [("I", INSERT, at, s) for s in range(4) if NEXT[s] == state]
        else:
            steps = [(x, c, at + 1, s) for x, c, s in _edits(initials[at], marks[at], state)] if at < n else []
            if at < n:
                steps.append(("I", INSERT, at, NEXT[state]))
        for x, c, to, s in steps:
            label = (cost + c, x + letters if side else letters + x)
            if (to, s) not in known or label < known[to, s]:
                known[to, s] = label
                heapq.heappush(heaps[side], (*label, to, s))
                if (to, s) in other:
                    best = min(best, label[0] + other[to, s][0])
        if (at, state) in other:
            best = min(best, cost + other[at, state][0])
    crossings = [(a[0] + b[0], a[1] + b[1]) for node, a in labels[0].items() if (b := labels[1].get(node))]
    return min(crossings, default=None)


def written_turns(initials: str, letters: str, entry: int) -> list[tuple[int, int, str | None]]:
    """What is written after the edits: turn number, place, and new role or None.

    A turn that stays has place 0.  Turns inserted before it have its number
    and places below 0.
    """
    out, state = [], entry
    for at, (inserted, edit) in enumerate(re.findall("(I*)([KRD])", letters)):
        for place in range(-len(inserted), 0):
            out.append((at, place, ROLES[NEXT[state]]))
            state = NEXT[state]
        if edit == "K":
            out.append((at, 0, None))
            state = KEPT[initials[at]][state]
        elif edit == "R":
            out.append((at, 0, ROLES[NEXT[state]]))
            state = NEXT[state]
    return out

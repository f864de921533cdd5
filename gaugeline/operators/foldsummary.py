"""Exact, mergeable summaries of the pairwise-average fold over finite values.

The fold ``r1 = x1, rk = (rk-1 + xk) / 2`` is not associative, so a long run
of readings cannot be split into parts that are folded independently and then
combined with the same function.  Two properties still make an exact split
possible:

* each step ``a -> round(a + x) / 2`` is monotone in ``a`` (IEEE rounding is
  monotone), so a run of steps maps every start state between ``lo`` and
  ``hi`` to a state between the images of ``lo`` and ``hi``;
* each step halves the distance between any two start states, so after about
  1,100 steps the images of the most extreme finite start states lie within a
  few units in the last place of each other.

A run of values is therefore summarised as ``(prefix, table)``: the values up
to the point where the extreme start states have converged to at most
``SPREAD`` adjacent doubles, and a table that maps each of those doubles to
the state after the whole run.  Folding an arbitrary start state through the
prefix lands it on one of the table's inputs, and the table gives the exact
result.  A run too short to converge is kept as its values.  Summaries of
consecutive runs compose into a summary of the same bounded size, so the fold
of an arbitrarily large group can be computed as a tree of bounded merges.

``start`` is the fold of the run itself (``r1 = x1``), used when the run is
the first of its group.  Non-finite values are handled outside this module:
any NaN, or both infinities, make the result NaN, and otherwise an infinity
absorbs every finite value, so the finite fold only matters when all values
are finite.
"""

from __future__ import annotations

import math
import struct
from dataclasses import dataclass, field

MAX = 1.7976931348623157e308
SPREAD = 16  # largest number of adjacent doubles a table covers


def _ordinal(x: float) -> int:
    """Position of a double in the total order of doubles (both zeros map to 0)."""
    bits = struct.unpack("<q", struct.pack("<d", x))[0]
    return bits if bits >= 0 else -(bits & 0x7FFFFFFFFFFFFFFF)


def _from_ordinal(k: int) -> float:
    bits = k if k >= 0 else (-k) | -0x8000000000000000
    return struct.unpack("<d", struct.pack("<q", bits))[0]


def _key(x: float) -> int:
    """Exact identity of a double, telling -0.0 from 0.0."""
    return struct.unpack("<q", struct.pack("<d", x))[0]


@dataclass
class Summary:
    """Fold summary of one run of finite values in arrival order."""

    prefix: list = field(default_factory=list)
    table_in: list = field(default_factory=list)
    table_out: list = field(default_factory=list)
    start: float | None = None  # fold of the run from its own first value

    def lookup(self, s: float) -> float:
        """Table output for a state that reached the end of the prefix."""
        if not self.table_in or not math.isfinite(s):
            return s
        index = self.__dict__.get("_index")
        if index is None:
            index = {_key(v): i for i, v in enumerate(self.table_in)}
            self.__dict__["_index"] = index
        try:
            return self.table_out[index[_key(s)]]
        except KeyError:  # pragma: no cover - excluded by monotonicity
            raise ValueError(f"fold state {s!r} outside the summary's table") from None

    def apply(self, state: float) -> float:
        """The state after this run, starting from ``state``."""
        s = state
        for x in self.prefix:
            s = (s + x) / 2
        return self.lookup(s)


def _table_inputs(lo: float, hi: float) -> list:
    """Every double between lo and hi inclusive, with both zeros when 0 is inside."""
    out = []
    for k in range(_ordinal(lo), _ordinal(hi) + 1):
        if k == 0:
            out.extend([-0.0, 0.0])
        else:
            out.append(_from_ordinal(k))
    return out


def _run(states: list, ops) -> list:
    """Carry several start states through a list of ops.

    Equal states are merged as they meet, so once all have met the rest of the
    run is a single scalar fold.
    """
    values: list = []
    where: dict = {}
    slots = []
    for s in states:
        k = _key(s)
        if k not in where:
            where[k] = len(values)
            values.append(s)
        slots.append(where[k])
    for kind, data in ops:
        seq = data if kind == "raw" else data.prefix
        i = 0
        while i < len(seq) and len(values) > 1:
            x = seq[i]
            values = [(v + x) / 2 for v in values]
            where = {}
            remap = []
            merged = []
            for v in values:
                k = _key(v)
                if k not in where:
                    where[k] = len(merged)
                    merged.append(v)
                remap.append(where[k])
            if len(merged) < len(values):
                slots = [remap[j] for j in slots]
                values = merged
            i += 1
        if i < len(seq):
            values = [fold_from(values[0], seq[i:])]
        if kind != "raw":
            values = [data.lookup(v) for v in values]
    return [values[j] for j in slots]


def compose(pieces) -> Summary:
    """Summarise a sequence of pieces, each ``("raw", values)`` or ``("sum", Summary)``.

    The ``start`` of the result is the start of the first piece carried through
    the rest.
    """
    lo, hi = -MAX, MAX
    prefix: list = []
    rest = None  # ops after the convergence point
    for n, (kind, data) in enumerate(pieces):
        values = data if kind == "raw" else data.prefix
        for i, x in enumerate(values):
            lo = (lo + x) / 2
            hi = (hi + x) / 2
            prefix.append(x)
            if _ordinal(hi) - _ordinal(lo) <= SPREAD:
                tail = list(values[i + 1 :])
                rest = [("raw", tail)] if tail else []
                if kind == "sum" and data.table_in:
                    rest.append(("table", data))
                rest.extend(pieces[n + 1 :])
                break
        if rest is not None:
            break
        if kind == "sum" and data.table_in:  # pragma: no cover - a table follows a converged prefix
            raise AssertionError("summary prefix did not converge")
    result = Summary(prefix=prefix)
    if rest is not None:
        inputs = _table_inputs(lo, hi)
        ops = [("raw", d) if k == "raw" else ("sum", _table_only(d) if k == "table" else d) for k, d in rest]
        result.table_in = inputs
        result.table_out = _run(inputs, ops)
    start = None
    for kind, data in pieces:
        if start is None:
            if kind == "raw":
                if data:
                    start = fold(data)
            else:
                start = data.start
            continue
        start = fold_from(start, data) if kind == "raw" else data.apply(start)
    result.start = start
    return result


def _table_only(summary: Summary) -> Summary:
    return Summary(prefix=[], table_in=summary.table_in, table_out=summary.table_out)


def summarize(values) -> Summary:
    """Summary of one run of finite values in arrival order."""
    return compose([("raw", list(values))])


def fold_from(state: float, values) -> float:
    """Continue the fold from ``state`` over ``values``."""
    s = state
    for x in values:
        s = (s + x) / 2
    return s


def fold(values) -> float | None:
    """The plain sequential fold, for reference and small inputs."""
    it = iter(values)
    try:
        r = next(it)
    except StopIteration:
        return None
    for x in it:
        r = (r + x) / 2
    return r

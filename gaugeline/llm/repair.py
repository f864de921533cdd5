"""Repair of conversations whose turns are missing, repeated, cut off or out of order.

A repaired conversation has an optional system turn, then user and assistant
turns in alternation, ending with the assistant.  Of all edits that achieve
this the cheapest are made (:mod:`editsearch`).

Conversations are cut into blocks of at most ``BLOCK_TURNS`` turns.  Each
block is solved for every state it can be entered and left in; a conversation
then only picks one solution of each block.  So one endless conversation is
solved by many tasks.  Most conversations are a single block.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import ship_package
from . import editsearch as E
from .store import stored

BLOCK_TURNS = 512
SEEN = r"[^\x20\x09-\x0D]"

_WAYS = T.ArrayType(T.StructType().add("entry", "integer").add("exit", "integer").add("cost", "long").add("place", "integer").add("audit", "string"))
_PICKS = T.ArrayType(T.StructType().add("block", "long").add("entry", "integer").add("exit", "integer"))
_PLAN = T.StructType().add("gaps", "long").add("illegal", "long").add("cost", "long").add("missing", "integer").add("picks", _PICKS)
_WRITTEN = "lead bigint, at bigint, sub int, new_role string"


def _number_turns(turns: DataFrame) -> DataFrame:
    """Turns in order, with consecutive numbers ``at`` within each task's share."""
    parts = int(turns.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    text = {c: F.coalesce(c, F.lit("")) for c in ("role", "text")}
    turns = turns.select("conv_id", "turn", *[c.alias(n) for n, c in text.items()])
    ordered = turns.repartitionByRange(parts, "conv_id", "turn").sortWithinPartitions("conv_id", "turn", "role", "text")
    return ordered.withColumn("at", F.monotonically_increasing_id())


def find_faults(rows: DataFrame) -> DataFrame:
    """The first fault of each numbered turn: ``blank``, ``duplicate``, ``truncated`` or null."""
    said = F.sha2(F.concat_ws(":", F.length("role"), "role", "text"), 256)
    first = rows.groupBy("conv_id", said.alias("said")).agg(F.min("at").alias("at")).select("at", F.lit(True).alias("first"))
    last = F.regexp_extract("text", rf"({SEEN})[\x20\x09-\x0D]*\z", 1)
    fault = (
        F.when(~F.col("text").rlike(SEEN), "blank")
        .when(F.col("first").isNull(), "duplicate")
        .when(~last.isin(".", "!", "?"), "truncated")
    )
    slim = rows.select("conv_id", "turn", "at", F.substring("role", 1, 1).alias("initial"), "text")
    return slim.join(first, "at", "left").select("conv_id", "turn", "at", "initial", fault.alias("fault"))


def _blocks(faults: DataFrame) -> DataFrame:
    """One row for each block: letters of its turns and what its neighbours need to know."""
    mark = F.when(F.col("fault").isNull(), E.SOUND).when(F.col("fault") == "truncated", E.CUT).otherwise(E.DROP)
    initial = F.when(F.col("initial").isin("s", "u", "a"), F.col("initial")).otherwise("-")
    turn = F.struct("at", "turn", initial.alias("initial"), mark.alias("mark"))
    count = lambda name: F.count(F.when(F.col("fault") == name, 1)).alias(name)
    blocks = faults.groupBy("conv_id", F.expr(f"at div {BLOCK_TURNS}").alias("run")).agg(
        F.sort_array(F.collect_list(turn)).alias("turns"), *map(count, ("blank", "duplicate", "truncated")))
    known = F.array_compact("turns.turn")
    return blocks.select(
        "conv_id", "blank", "duplicate", "truncated",
        F.col("turns")[0]["at"].alias("block"),
        F.array_join("turns.initial", "").alias("initials"),
        F.array_join("turns.mark", "").alias("marks"),
        F.array_min(known).cast("bigint").alias("low"), F.array_max(known).cast("bigint").alias("high"),
        F.size(F.array_distinct(known)).alias("distinct"),
    )


@F.pandas_udf(_WAYS)
def _solve(initials: pd.Series, marks: pd.Series, first: pd.Series) -> pd.Series:
    """Cheapest edits of a block between all states; the first block of a conversation is entered at the start."""
    solved = []
    for letters, kinds, at_start in zip(initials, marks, first, strict=True):
        ways = []
        for entry in range(1 if at_start else 4):
            found = [(way[1], way[0], exit) for exit in range(4) if (way := E.cheapest_edits(letters, kinds, entry, exit))]
            ways += [(entry, exit, cost, place, audit) for place, (audit, cost, exit) in enumerate(sorted(found))]
        solved.append(ways)
    return pd.Series(solved)


@F.pandas_udf(_PLAN)
def _plan(conversations: pd.Series) -> pd.DataFrame:
    """Pick one solution of each block so that the whole conversation costs least."""
    plans = []
    for blocks in conversations:
        ahead = {state: (E.INSERT * n, None) for state, n in E.MISSING.items()}
        choices = []
        for block in reversed(blocks):
            options = {}
            for way in block["ways"]:
                option = (way["cost"] + ahead[way["exit"]][0], way["place"], way["exit"])
                options[way["entry"]] = min(options.get(way["entry"], option), option)
            ahead = options
            choices.append(options)
        state, picks = E.START, []
        for block, options in zip(blocks, reversed(choices), strict=True):
            after = options[state][2]
            picks.append((block["block"], state, after))
            state = after
        pairs = [b["initials"] for b in blocks]
        pairs += [a[-1] + b[0] for a, b in zip(pairs, pairs[1:], strict=False)]
        illegal = sum(x[i : i + 2] not in ("su", "ua", "au") for x in pairs for i in range(len(x) - 1))
        dated = [b for b in blocks if b["low"] is not None]
        gaps = 0
        if dated:
            shared = sum(a["high"] == b["low"] for a, b in zip(dated, dated[1:], strict=False))
            gaps = dated[-1]["high"] - dated[0]["low"] + 1 - sum(b["distinct"] for b in dated) + shared
        plans.append((gaps, illegal, ahead[E.START][0], E.MISSING[state], picks))
    return pd.DataFrame(plans, columns=["gaps", "illegal", "cost", "missing", "picks"])


def plan_repairs(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """For numbered turns, one row for each conversation and one for each block with its chosen edits.

    A conversation is named by ``lead``, the number of its first turn.
    """
    blocks = _blocks(find_faults(rows)).withColumn("lead", F.min("block").over(Window.partitionBy("conv_id")))
    blocks = stored(blocks.withColumn("ways", _solve("initials", "marks", F.col("block") == F.col("lead"))), "blocks")
    ways = F.transform("ways", lambda w: w.dropFields("audit"))
    faults = [F.sum(c).alias(c) for c in ("blank", "duplicate", "truncated")]
    whole = blocks.groupBy("lead", "conv_id").agg(
        F.sort_array(F.collect_list(F.struct("block", "initials", "low", "high", "distinct", ways.alias("ways")))).alias("blocks"), *faults)
    plans = stored(whole.withColumn("plan", _plan("blocks")).select("lead", "conv_id", "blank", "duplicate", "truncated", "plan.*"), "plans")
    picks = plans.select("missing", F.size("picks").alias("n"), F.posexplode("picks").alias("i", "pick"))
    chosen = blocks.join(picks.select(F.expr("if(i = n - 1, missing, 0)").alias("missing"), "pick.*"), "block")
    way = F.filter("ways", lambda w: (w["entry"] == F.col("entry")) & (w["exit"] == F.col("exit")))[0]["audit"]
    return plans.drop("picks", "missing"), chosen.select("lead", "block", "initials", "entry", "exit", "missing", way.alias("audit"))


def _write_turns(edits: DataFrame) -> DataFrame:
    """The turns that the edits leave: number, place among turns of that number, and new role."""

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for lead, block, initials, entry, state, missing, audit in batch.itertuples(index=False):
                out += [(lead, block + at, place, role) for at, place, role in E.written_turns(initials, audit, entry)]
                for i in range(missing):
                    state = E.NEXT[state]
                    out.append((lead, block + len(initials) - 1, i + 1, E.ROLES[state]))
            yield pd.DataFrame(out, columns=["lead", "at", "sub", "new_role"])

    return edits.select("lead", "block", "initials", "entry", "exit", "missing", "audit").mapInPandas(write, _WRITTEN)


def repair_conversations(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Repair every conversation; returns a report and the repaired turns.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns
    are ignored.  Turns are taken by number, null first, and equal numbers by
    role and text.  Null roles and texts are empty; an empty text is blank.

    The report has one row for each conversation: ``gaps`` (missing turn
    numbers), ``blank``, ``duplicate`` and ``truncated`` (turns by their first
    fault), ``illegal`` (neighbours out of order), ``cost`` and ``audit`` (the
    edits made: K keep, R change the role, D delete, I insert an empty turn).
    The repaired turns have ``lead`` and ``conv_id``, ``at`` and ``sub`` (their
    order), ``role`` and ``text``.  An empty table gives two empty results.
    """
    ship_package(turns.sparkSession)
    rows = stored(_number_turns(turns), "turns")
    plans, edits = plan_repairs(rows)
    edits = stored(edits, "edits")
    pieces = F.sort_array(F.collect_list(F.struct("block", F.concat("audit", F.repeat(F.lit("I"), F.col("missing"))).alias("audit"))))
    audits = edits.groupBy("lead").agg(F.array_join(pieces["audit"], "").alias("audit"))
    report = plans.join(audits, "lead")
    own = F.col("sub") == 0
    repaired = _write_turns(edits).join(rows.select("at", "conv_id", "role", "text"), "at").select(
        "lead", "conv_id", "at", "sub", F.coalesce("new_role", "role").alias("role"), F.when(own, F.col("text")).otherwise("").alias("text"))
    return report, repaired


def conversation_digests(repaired: DataFrame) -> DataFrame:
    """SHA-256 of each repaired conversation's ``role:text`` lines, taken turn by turn: ``(lead, repaired_sha256)``."""

    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        lead, state = None, None
        for batch in batches:
            done = []
            for this, line in zip(batch["lead"], batch["line"], strict=True):
                if this != lead:
                    if state:
                        done.append((lead, state.hexdigest()))
                    lead, state = this, hashlib.sha256()
                else:
                    state.update(b"\n")
                state.update(line.encode())
            yield pd.DataFrame(done, columns=["lead", "repaired_sha256"])
        if state:
            yield pd.DataFrame([(lead, state.hexdigest())], columns=["lead", "repaired_sha256"])

    lines = repaired.select("lead", "at", "sub", F.concat_ws(":", "role", "text").alias("line"))
    ordered = lines.repartition("lead").sortWithinPartitions("lead", "at", "sub")
    return ordered.select("lead", "line").mapInPandas(digest, "lead bigint, repaired_sha256 string")


def audit_conversations(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """The report of :func:`repair_conversations` with a digest of the repaired turns.

    ``conversations`` lists every ``conv_id`` that the result must hold; those
    without turns get zeros, an empty audit and the digest of nothing.
    """
    report, repaired = repair_conversations(turns)
    digests = conversation_digests(repaired)
    counts = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    found = report.join(digests, "lead", "left").select("conv_id", *counts, "audit", F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"))
    absent = conversations.select("conv_id").distinct().select(
        "conv_id", *[F.lit(0).cast("bigint").alias(c) for c in counts], F.lit("").alias("audit"), F.sha2(F.lit(""), 256).alias("repaired_sha256"))
    both = found.withColumn("real", F.lit(1)).unionByName(absent.withColumn("real", F.lit(0)))
    row = F.struct(*[c for c in found.columns if c != "conv_id"])
    return both.groupBy("conv_id").agg(F.max_by(row, "real").alias("row")).select("conv_id", "row.*")

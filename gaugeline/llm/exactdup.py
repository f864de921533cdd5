"""Exact duplicates, found by exchanging compressed fingerprints before any text is moved.

1. Every row's text is normalised and hashed once, and stored with a key of
   its own.
2. Rows are taken in blocks.  A block sorts its distinct fingerprints, cuts
   them by owner and sends each owner a Golomb-coded list: about 18 bits for a
   fingerprint, and one entry for a text however often the block holds it.
3. An owner sees every list of its range of fingerprints and answers each
   with a bitmap of those that some other block holds too.
4. Rows whose fingerprint occurs elsewhere are suspects.  Only their texts are
   shuffled and compared byte by byte.  Copies are merged before the shuffle,
   so a text that fills a third of the table costs one row per task.

Fingerprints are a little longer than the number of rows needs, so few rows
are suspected without reason, and equal texts are never missed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import ship_package
from . import golomb
from .store import BROADCAST_IDS, rows_with, stored

BLOCK_ROWS = 1 << 17
OWNER_ROWS = 1 << 20
LEAST_OWNERS = 64
#: Bits of a fingerprint beyond those that number the rows: one row in 65,536 is suspected without reason.
SPARE_BITS = 16
#: A group of copies larger than this is joined to its rows in several parts.
HOT_COPIES = 1_000_000

LETTERS = "block bigint, owner int, count int, code binary, rows array<bigint>, place array<int>, repeated array<boolean>"
ANSWERS = "block bigint, owner int, shared binary"


def normalised(text: Column) -> Column:
    """The text with every run of ASCII white space replaced by one space; null is empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def _write_letters(rows: DataFrame, owners: int, bits: int) -> DataFrame:
    """Each block's fingerprints for each owner; ``rows`` has ``row`` and ``print``."""
    span = (1 << bits) // owners

    def letters(block: pd.DataFrame) -> Iterator[tuple]:
        block = block.sort_values(["print", "row"])
        prints, ids = block["print"].to_numpy(), block["row"].to_numpy()
        own = prints // span
        for owner in np.unique(own):
            mine = slice(*np.searchsorted(own, [owner, owner + 1]))
            values, place, uses = np.unique(prints[mine] - owner * span, return_inverse=True, return_counts=True)
            yield ids.min(), owner, len(values), golomb.encode(values, span), ids[mine], place, uses > 1

    def send(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, n = [], 0
        for batch in batches:
            held.append(batch)
            n += len(batch)
            if n >= BLOCK_ROWS:
                yield pd.DataFrame(letters(pd.concat(held)), columns=columns)
                held, n = [], 0
        if n:
            yield pd.DataFrame(letters(pd.concat(held)), columns=columns)

    columns = ["block", "owner", "count", "code", "rows", "place", "repeated"]
    return rows.mapInPandas(send, LETTERS)


def _answer(letters: DataFrame, owners: int, bits: int) -> DataFrame:
    """For each letter, a bitmap of the fingerprints that another block sent as well."""
    span = (1 << bits) // owners

    def compare(mail: pd.DataFrame) -> pd.DataFrame:
        lists = [golomb.decode(c, n, span) for c, n in zip(mail["code"], mail["count"], strict=True)]
        values, seen = np.unique(np.concatenate(lists), return_counts=True)
        shared = values[seen > 1]
        marks = [np.packbits(np.isin(x, shared, assume_unique=True)).tobytes() for x in lists]
        return mail[["block", "owner"]].assign(shared=marks)

    return letters.select("block", "owner", "count", "code").groupBy("owner").applyInPandas(compare, ANSWERS)


def _read_answers(letters: DataFrame, answers: DataFrame) -> DataFrame:
    """Rows whose fingerprint occurs more than once."""

    def suspects(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [np.zeros(0, np.int64)]
            for rows, place, repeated, shared in batch.itertuples(index=False):
                marked = np.unpackbits(np.frombuffer(shared, np.uint8))[: len(repeated)].astype(bool) | repeated
                found.append(rows[marked[place]])
            yield pd.DataFrame({"row": np.concatenate(found)})

    told = letters.drop("count", "code").join(answers, ["block", "owner"])
    return told.select("rows", "place", "repeated", "shared").mapInPandas(suspects, "row bigint")


def _groups(suspects: DataFrame) -> tuple[DataFrame, list[str]]:
    """Groups of equal texts among the suspects, and the columns that name a group.

    Texts are equal if their bytes are.  The digest names a group, unless two
    different texts share one: then their text is part of the name.
    """
    texts = stored(suspects.groupBy("digest", "text").agg(
        F.count("*").alias("size"), F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row")).alias("first")), "texts")
    names = ["digest"]
    if texts.groupBy("digest").count().where("count > 1").limit(1).count():
        names.append("text")
    return texts.where("size > 1").select(*names, "size", F.col("first.doc_id").alias("keep_id"), F.col("first.row").alias("keep_row")), names


def _with_groups(rows: DataFrame, groups: DataFrame, names: list[str]) -> DataFrame:
    """Join rows to their group; a very large group is dealt to several tasks."""
    if groups.count() <= BROADCAST_IDS:
        return rows.join(F.broadcast(groups), names)
    hot = groups.where(F.col("size") > HOT_COPIES).select(*names, (F.col("size") / HOT_COPIES).cast("int").alias("parts"))
    # at most one row for each million rows of the table
    dealt = rows.join(F.broadcast(hot), names, "left")
    dealt = dealt.withColumn("part", F.pmod(F.xxhash64("row"), F.coalesce("parts", F.lit(0)) + 1).cast("int")).drop("parts")
    last = F.when(F.col("size") > HOT_COPIES, (F.col("size") / HOT_COPIES).cast("int")).otherwise(0)
    return dealt.join(groups.withColumn("part", F.explode(F.sequence(F.lit(0), last))), [*names, "part"])


def exact_duplicates(docs: DataFrame, digest=lambda text: F.sha2(text, 256), fingerprint=F.xxhash64) -> DataFrame:
    """Group documents whose texts are equal up to runs of ASCII white space.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  One
    row is returned for every row: ``doc_id``, ``keep_id`` (the smallest
    ``doc_id`` of the group), ``group_size``, ``kept`` and ``text_sha256``.

    A null text equals an empty one.  Of a group, the row with the smallest
    ``doc_id`` is kept; null ones come last, and of rows that repeat the
    ``doc_id`` exactly one is kept.  An empty table gives an empty result.
    ``digest`` and ``fingerprint`` hash a text column; the result does not
    depend on them, apart from ``text_sha256``, which shows the digest.
    """
    ship_package(docs.sparkSession)
    text = normalised(F.col("text"))
    keyed = docs.select("doc_id", text.alias("text")).withColumns(
        {"row": F.monotonically_increasing_id(), "digest": digest(F.col("text")), "whole": fingerprint(F.col("text"))})
    rows = stored(keyed, "texts")
    total = rows.count()
    bits = min(62, max(total, LEAST_OWNERS).bit_length() + SPARE_BITS)
    owners = 1 << max(LEAST_OWNERS, total // OWNER_ROWS).bit_length() - 1
    prints = rows.select("row", F.shiftrightunsigned("whole", 64 - bits).alias("print"))
    letters = stored(_write_letters(prints, owners, bits), "letters")
    suspects = stored(_read_answers(letters, _answer(letters, owners, bits)), "suspects")
    groups, names = _groups(rows_with(rows, suspects, "row"))
    grouped = stored(_with_groups(rows_with(rows.select("row", *names), suspects, "row"), groups, names)
                     .select("row", "keep_id", "keep_row", "size"), "copies")
    few = grouped.count() <= BROADCAST_IDS
    every = rows.select("row", "doc_id", "digest").join(F.broadcast(grouped) if few else grouped, "row", "left")
    alone = F.col("size").isNull()
    return every.select(
        "doc_id",
        F.when(alone, F.col("doc_id")).otherwise(F.col("keep_id")).alias("keep_id"),
        F.coalesce("size", F.lit(1)).cast("bigint").alias("group_size"),
        (alone | (F.col("row") == F.col("keep_row"))).alias("kept"),
        F.col("digest").alias("text_sha256"),
    )

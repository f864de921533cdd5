"""Chat formatting with a declarative template, turn-order checks and a loss mask.

Only built-in functions are used.  A conversation becomes a list of text
segments, each marked as counting towards the training loss or not; joined,
they are the formatted text.  Control strings inside roles and texts are
escaped, so the formatted text can be read back exactly.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, INVALID = "start", "invalid"
ORDER = {START: ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)}


@dataclass(frozen=True)
class Template:
    """Marks around each turn; every control string must start with ``<|``."""

    turn_start: str = "<|im_start|>"
    role_end: str = "\n"
    turn_end: str = "<|im_end|>"
    between: str = "\n"
    #: Roles whose texts count towards the loss.
    loss_roles: tuple[str, ...] = ("assistant",)
    #: Roles that may follow each role, and the start of a conversation.
    order: dict[str, tuple[str, ...]] = field(default_factory=lambda: dict(ORDER))


def escape(text: Column) -> Column:
    r"""Put a backslash into every ``<|``; one more where backslashes stand there already."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    """Undo :func:`escape`."""
    return F.regexp_replace(text, r"<(\\*)\\\|", "<$1|")


def turn_order(roles: Column, template: Template) -> Column:
    """Last state of the role automaton, ``invalid`` once a turn is out of order."""
    steps = [F.lit(x) for a, after in template.order.items() for b in after for x in (f"{a} {b}", b)]
    moves = F.create_map(*steps)
    step = lambda state, role: F.coalesce(F.element_at(moves, F.concat_ws(" ", state, role)), F.lit(INVALID))
    return F.aggregate(roles, F.lit(START), step)


def format_conversations(turns: DataFrame, template: Template = Template()) -> DataFrame:
    """``(conv_id, valid_order, segments)``, with segments of ``(text, loss)``.

    ``turns`` has one row per turn (conv_id, turn, role, text).  Turns are
    ordered by number, null first, and equal numbers by role and text.  Null
    roles and texts are empty.  Conversations out of order are formatted too,
    with ``valid_order`` false.  Other columns are ignored.
    """
    row = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    whole = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(row)).alias("turns"))
    segment = lambda text, loss: F.struct(text.alias("text"), loss.alias("loss"))

    def written(t: Column) -> Column:
        head = F.concat(F.lit(template.turn_start), F.url_encode(t["role"]), F.lit(template.role_end))
        return F.array(
            segment(head, F.lit(False)),
            segment(escape(t["text"]), t["role"].isin(*template.loss_roles)),
            segment(F.lit(template.turn_end + template.between), F.lit(False)),
        )

    state = turn_order(F.col("turns.role"), template)
    return whole.select(
        "conv_id", (state != INVALID).alias("valid_order"), F.flatten(F.transform("turns", written)).alias("segments")
    )


def formatted_text(segments: Column) -> Column:
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def read_turns(text: Column, template: Template = Template()) -> Column:
    """The turns ``(role, text)`` that a formatted text was made from."""
    parts = F.split(text, re.escape(template.turn_end + template.between).replace("\\\n", "\n"), -1)

    def turn(part: Column) -> Column:
        body = F.substring(part, len(template.turn_start) + 1, 2**31 - 1)
        role = F.substring_index(body, template.role_end, 1)
        rest = F.substring(body, F.length(role) + len(template.role_end) + 1, F.lit(2**31 - 1))
        return F.struct(F.url_decode(role).alias("role"), unescape(rest).alias("text"))

    return F.transform(F.slice(parts, 1, F.size(parts) - 1), turn)


def loss_text(segments: Column) -> Column:
    """All text under the loss mask, as it was before formatting."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: unescape(s["text"])), "")


def conversation_digests(turns: DataFrame, template: Template = Template()) -> DataFrame:
    """Format every conversation and describe what reads back from the output.

    Returns the number of turns, digests of the turns and of the text under
    the loss mask, and the length of the formatted text.
    """
    whole = format_conversations(turns, template).withColumn("formatted", formatted_text(F.col("segments")))
    read = whole.select(
        "conv_id", "valid_order", "formatted", read_turns(F.col("formatted"), template).alias("turns"), loss_text(F.col("segments")).alias("loss")
    )
    line = lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))
    return read.select(
        "conv_id",
        F.size("turns").cast("bigint").alias("n_turns"),
        F.sha2(F.array_join(F.transform("turns", line), ""), 256).alias("turns_sha256"),
        F.length("loss").cast("bigint").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        F.length("formatted").cast("bigint").alias("formatted_chars"),
        "valid_order",
    )

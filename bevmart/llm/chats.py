"""Format conversations with a chat template, and mark what a model learns from.

A template is any function from a list of turns (role, text) to a text; nothing
else is known of it. It renders a conversation's first turn, its first two, and
so on. What each text has more than the one before is the new turn, and two
renderings that differ in one letter of it show where its words stand. A
template that changes the words of earlier turns is found in the same way.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator, Sequence
from itertools import groupby
from operator import itemgetter

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bevmart.llm.common import numbered, stored
from bevmart.runtime import ship_package

Turn = tuple[str, str]
Template = Callable[[list[Turn]], str]

# Control strings of the ChatML format: one before the role, one after the text.
START, END = "<|im_start|>", "<|im_end|>"


def escaped(text: str) -> str:
    """``text`` without control strings: a backslash parts "<" and "|", one more if there are some already."""
    return re.sub(r"<(\\*)\|", r"<\1\\|", text)


def unescaped(text: str) -> str:
    """What ``escaped`` was given."""
    return re.sub(r"<(\\*)\\\|", r"<\1|", text)


def chatml(turns: list[Turn]) -> str:
    """Turns in the ChatML format; nothing in a role or text can pass for a control string."""
    line = lambda role: role.replace("\\", "\\\\").replace("\n", "\\n")
    return "".join([f"{START}{escaped(line(role))}\n{escaped(text)}{END}\n" for role, text in turns])


def chatml_turns(text: str) -> list[Turn]:
    """The turns that ``chatml`` was given."""
    heads = [part.removesuffix(f"{END}\n").partition("\n") for part in text.split(START)[1:]]
    line = lambda role: re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescaped(role))
    return [(line(role), unescaped(words)) for role, _, words in heads]


def _shared(a: str, b: str) -> int:
    """How many characters two texts have in common at their beginning."""
    low, high = 0, min(len(a), len(b))
    while low < high:
        middle = (low + high + 1) // 2
        if b.startswith(a[low:middle], low):
            low = middle
        else:
            high = middle - 1
    return low


def rendered(template: Template, turns: list[Turn], first: int, learned: Sequence[str]) -> tuple[str, list[tuple[int, int]], int]:
    """The text of all turns from number ``first`` on, the spans in it that are learned, and how often history was rewritten.

    A span covers the words of one turn with a role in ``learned``. A turn
    rewrites history if it changes the words of earlier ones; the last version
    counts, and changed words are not learned, as they no longer say what was
    answered.
    """
    text = template(turns[:first]) if first else ""
    start, spans, rewrites, words_end = len(text), [], 0, 0
    for n in range(first, len(turns)):
        now = template(turns[:n + 1])
        if not now.startswith(text):
            same = _shared(text, now)
            rewrites += same < words_end
            start = min(start, same)
            spans = [span for span in spans if span[1] <= same]
        role = turns[n][0]
        one, other = (template([*turns[:n], (role, letter)]) for letter in "ab")
        head = _shared(one, other)
        words_end = len(now) - max(0, len(one) - head - 1)
        if role in learned and head < len(one) and head <= words_end:
            spans.append((head, words_end))
        text = now
    return text[start:], [(a - start, b - start) for a, b in spans], rewrites


def turns_in_order(turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn",
                   role_col: str = "role", text_col: str = "text") -> DataFrame:
    """Each turn with its place in its conversation: conv_id, n_turns, place (from 0), role, text.

    A null turn number comes first; equal ones follow by role, then text. A null
    role or text is empty. Rows without a conversation id are one conversation.
    No task gathers a conversation, however long it is.
    """
    rows = turns.select(F.col(id_col).alias("conv_id"), F.col(turn_col).alias("turn"),
                        F.coalesce(F.col(role_col), F.lit("")).alias("role"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    order = [F.col("conv_id"), F.col("turn"), F.col("role"), F.left("text", F.lit(200)), F.xxhash64("text")]
    placed = stored(numbered(rows, order, "at"), "turns")
    firsts = stored(placed.groupBy(F.col("conv_id").alias("of")).agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("n_turns")), "conversations")
    return placed.join(firsts, F.col("conv_id").eqNullSafe(F.col("of"))).select(
        "conv_id", "n_turns", (F.col("at") - F.col("first")).alias("place"), "role", "text")


def format_chats(turns: DataFrame, template: Template, learned: Sequence[str] = ("assistant",), reach: int = 128,
                 id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """Conversations as training texts: conv_id, part, n_turns, text, loss, rewrites.

    ``loss`` lists the spans (start, end) of ``text``, in characters, that a
    model learns from; ``rewrites`` counts turns that changed earlier ones (see
    ``rendered``). A conversation of up to ``reach`` turns is one row. A longer one is
    cut into parts of so many turns, each rendered after the ``reach`` turns
    before it, so that cost and memory don't grow with its length; a template
    that looks back further isn't seen to do so.

    Order, null ids and null texts are as in ``turns_in_order``. Other columns
    are not read; an empty table gives no rows.
    """
    ship_package(turns.sparkSession)
    placed = turns_in_order(turns, id_col, turn_col, role_col, text_col)
    part, last = F.floor(F.col("place") / reach), F.floor((F.col("n_turns") - 1) / reach)
    # every turn belongs to its own part, and to the next one as context
    rows = placed.select(F.col("conv_id").cast("string").alias("conv_id"), F.explode(F.sequence(part, F.least(part + 1, last))).alias("part"),
                         "place", "role", "text")
    rows = rows.repartition("conv_id", "part").sortWithinPartitions("conv_id", "part", "place")

    def parts(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        columns = ["conv_id", "part", "place", "role", "text"]
        found, size = [], 0
        made = lambda: pd.DataFrame(found, columns=["conv_id", "part", "n_turns", "text", "starts", "ends", "rewrites"])
        each = (row for frame in frames for row in zip(*[frame[c] for c in columns]))
        for (conv_id, number), group in groupby(each, itemgetter(0, 1)):
            group = list(group)
            first = sum(row[2] < number * reach for row in group)
            text, spans, rewrites = rendered(template, [row[3:] for row in group], first, learned)
            found.append((conv_id, number, len(group) - first, text, [a for a, _ in spans], [b for _, b in spans], rewrites))
            size += len(text)
            if size > 4_000_000:
                yield made()
                found, size = [], 0
        yield made()

    out = rows.mapInPandas(parts, "conv_id string, part long, n_turns int, text string, starts array<long>, ends array<long>, rewrites int")
    return out.select(F.col("conv_id").cast(turns.schema[id_col].dataType).alias("conv_id"), "part", "n_turns", "text",
                      F.arrays_zip(F.col("starts").alias("start"), F.col("ends").alias("end")).alias("loss"), "rewrites")


def chatml_checksums(chats: DataFrame) -> DataFrame:
    """What a training run reads from conversations in the ChatML format, to compare it with their source.

    conv_id, n_turns, turns_sha256 (role, line feed, text, line feed of each
    turn), loss_chars and loss_sha256 (all learned text in a row), formatted_chars.
    A conversation's parts pass through one task, one part after another.
    """
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    columns = ["conv_id", "text", "starts", "ends"]

    def sums(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found = []
        each = (row for frame in frames for row in zip(*[frame[c] for c in columns]))
        for conv_id, group in groupby(each, itemgetter(0)):
            turns, loss, n_turns, loss_chars, chars = hashlib.sha256(), hashlib.sha256(), 0, 0, 0
            for _, text, starts, ends in group:
                for role, words in chatml_turns(text):
                    turns.update(f"{role}\n{words}\n".encode())
                    n_turns += 1
                for start, end in zip(starts, ends):
                    words = unescaped(text[start:end])
                    loss.update(words.encode())
                    loss_chars += len(words)
                chars += len(text)
            found.append((conv_id, n_turns, turns.hexdigest(), loss_chars, loss.hexdigest(), chars))
            if len(found) == 10_000:
                yield pd.DataFrame(found, columns=names)
                found = []
        yield pd.DataFrame(found, columns=names)

    rows = chats.select(F.col("conv_id").cast("string").alias("conv_id"), "part", "text",
                        F.col("loss.start").alias("starts"), F.col("loss.end").alias("ends"))
    out = rows.repartition("conv_id").sortWithinPartitions("conv_id", "part").mapInPandas(
        sums, "conv_id string, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
    return out.withColumn("conv_id", F.col("conv_id").cast(chats.schema["conv_id"].dataType))

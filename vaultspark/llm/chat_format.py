"""Render conversations by any template and find each turn, and the text to learn from, in its output."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from hashlib import sha256

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Turns = list[tuple[str, str]]
Template = Callable[[Turns], str]

CONTROL = re.compile(r"<\||</?s>|\[/?INST\]|<</?SYS>>")
TURN = re.compile(r"(?:<\|begin\|>)?<\|turn\|>(.*?)\n(.*)<\|end\|>\n", re.DOTALL)


def escaped(text: str) -> str:
    r"""Double every backslash and put \~ inside every control string, so none is left."""
    return CONTROL.sub(lambda m: f"{m[0][0]}\\~{m[0][1:]}", text.replace("\\", "\\\\"))


def unescaped(text: str) -> str:
    return re.sub(r"\\([\\~n])", lambda m: {"\\": "\\", "~": "", "n": "\n"}[m[1]], text)


def marked_turns(turns: Turns) -> str:
    """The default template: a start mark, then each turn between marks, its role on the first line."""
    return "<|begin|>" + "".join(
        "<|turn|>{}\n{}<|end|>\n".format(escaped(role).replace("\n", "\\n"), escaped(text)) for role, text in turns)


# What a turn adds depends on nothing but whether another comes before it.
marked_turns.looks_back = 1


def parsed_turn(segment: str) -> tuple[str, str]:
    """Role and text of one turn of the default template."""
    role, text = TURN.fullmatch(segment).groups()
    return unescaped(role), unescaped(text)


def shared_length(one: str, two: str) -> int:
    """Length of the longest common prefix, found by halves: outputs of long conversations are long."""
    low, high = 0, min(len(one), len(two))
    while low < high:
        middle = (low + high + 1) // 2
        if one[low:middle] == two[low:middle]:
            low = middle
        else:
            high = middle - 1
    return low


def located_turn(template: Template, before: Turns, old: str, turn: tuple[str, str]) -> tuple[str, int, int, int]:
    """The output with ``turn`` added, how much of ``old`` it keeps, and where the turn's text starts and ends in it.

    ``old`` is the output for ``before``.  The template is only called, never
    read: the outputs of successive prefixes are compared.  Two probe texts
    show what surrounds the text.
    """
    new, one, two = (template([*before, (turn[0], text)]) for text in (turn[1], "a", "b"))
    return new, shared_length(old, new), shared_length(one, two), len(new) - shared_length(one[::-1], two[::-1])


def _render(template: Template, learned_role: str):
    looks_back = getattr(template, "looks_back", None)

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, before, old = object(), [], ""
        for frame in frames:
            rows = []
            for conv_id, known, role, text in frame.itertuples(index=False):
                conversation = conv_id if known else None
                if conversation != current:
                    current, before, old = conversation, [], ""
                new, kept, start, end = located_turn(template, before, old, (role, text))
                learned = role == learned_role
                rows.append((conversation, new[kept:], start - kept if learned else None, end - kept if learned else None, kept == len(old)))
                before, old = [*before, (role, text)], new
                if looks_back is not None and len(before) > looks_back:
                    before = before[len(before) - looks_back:]
                    old = template(before) if before else ""
            out = pd.DataFrame(rows, columns=["conv_id", "segment", "loss_start", "loss_end", "stable"])
            yield out.astype({"conv_id": "Int64", "loss_start": "Int64", "loss_end": "Int64"})
    return run


def formatted_turns(turns: DataFrame, template: Template = marked_turns, learned_role: str = "assistant") -> DataFrame:
    """One row per turn, in order within each partition: the ``segment`` it adds to its conversation's output.

    Takes conv_id, turn, role and text; other columns are ignored.  The
    segments of a conversation, joined, are its formatted text.  loss_start
    and loss_end bound the text to learn from inside the segment, and are null
    for other roles.  ``stable`` is false where the template rewrites earlier
    output when this turn is added; no mask over the joined text is right then.
    Null roles and texts are empty; rows of one turn number are ordered by
    role and text; null conv_ids form one conversation.

    A conversation streams through one task in its order.  Each turn is
    rendered together with all turns before it, so any template gets right
    segments, at a cost that grows with the square of the conversation's
    length.  A template whose attribute ``looks_back`` is a number of turns
    declares that what a turn adds or rewrites depends on, and reaches, no more
    than that many turns before it; only those are then kept and rendered.
    """
    blank = F.lit("")
    rows = turns.select(F.coalesce(F.col("conv_id").cast("long"), F.lit(0)).alias("conv_id"), F.col("conv_id").isNotNull().alias("known"),
                        F.coalesce("role", blank).alias("role"), F.coalesce("text", blank).alias("text"), "turn")
    ordered = rows.repartition("conv_id", "known").sortWithinPartitions("conv_id", "known", "turn", "role", "text")
    return ordered.drop("turn").mapInPandas(
        _render(template, learned_role), "conv_id long, segment string, loss_start long, loss_end long, stable boolean")


def _digest(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    columns = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars", "stable"]
    current, state = object(), None

    def row() -> list:
        conversation, n, turns, chars, learned, formatted, stable = state
        return [conversation, n, turns.hexdigest(), chars, learned.hexdigest(), formatted, stable]

    for frame in frames:
        done = []
        for conv_id, segment, start, end, stable in frame.itertuples(index=False):
            conversation = None if pd.isna(conv_id) else int(conv_id)
            if conversation != current:
                if state:
                    done.append(row())
                current, state = conversation, [conversation, 0, sha256(), 0, sha256(), 0, True]
            role, text = parsed_turn(segment)
            state[1] += 1
            state[2].update(f"{role}\n{text}\n".encode())
            if not pd.isna(start):
                learned = unescaped(segment[int(start):int(end)])
                state[3] += len(learned)
                state[4].update(learned.encode())
            state[5] += len(segment)
            state[6] &= bool(stable)
        yield pd.DataFrame(done, columns=columns).astype({"conv_id": "Int64"})
    if state:
        yield pd.DataFrame([row()], columns=columns).astype({"conv_id": "Int64"})


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Per conversation, digests of its turns and of the text to learn from, both read back from the formatted text."""
    return formatted_turns(turns).mapInPandas(
        _digest, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
                 "formatted_chars long, stable boolean")

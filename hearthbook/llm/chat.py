"""Chat formatting that can be read back exactly.

A turn is written as ``<s>role``, a line break, the text and ``</s>``.  Texts may hold
control strings themselves.  Each turn is therefore parsed again right after rendering;
when the parser does not return the source, control strings in it are escaped with one
more backslash, until it does.  The parser always takes one backslash away.

Turns are formatted one by one, so a conversation of any length needs the memory of one
turn, and the formatted conversation is its turns' segments in order.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Control strings of this template and of others that models were trained on.
CONTROL = re.compile(r"([<\[])(\\*)(s>|/s>|INST\]|/INST\]|<SYS>>|</SYS>>)")
START, END = "<s>", "</s>"
SEGMENT = "segment string, loss_start int, loss_end int"


def escape(text: str) -> str:
    return CONTROL.sub(r"\1\\\2\3", text)


def unescape(text: str) -> str:
    return CONTROL.sub(lambda m: m[1] + m[2][1:] + m[3], text)


def parse(formatted: str) -> list[tuple[str, str, int, int]]:
    """Turns of formatted text: role, text and the place of the (escaped) text."""
    turns, at = [], 0
    while at < len(formatted):
        if not formatted.startswith(START, at):
            raise ValueError(f"no turn starts at character {at}")
        line = formatted.index("\n", at)
        end = formatted.index(END, line + 1)
        role = unescape(formatted[at + len(START) : line]).replace("\\n", "\n").replace("\\b", "\\")
        turns.append((role, unescape(formatted[line + 1 : end]), line + 1, end))
        at = end + len(END)
    return turns


def render(role: str | None, text: str | None) -> tuple[str, int, int]:
    """One turn and the place of its text in it."""
    source = role or "", text or ""
    head, body = source[0].replace("\\", "\\b").replace("\n", "\\n"), source[1]
    while True:
        segment = f"{START}{head}\n{body}{END}"
        try:
            turns = parse(segment)
        except ValueError:
            turns = []
        if [t[:2] for t in turns] == [source]:
            return segment, *turns[0][2:]
        head, body = escape(head), escape(body)


def format_turns(turns: DataFrame, role: str = "role", text: str = "text", learned: str = "assistant") -> DataFrame:
    """Add segment, the formatted turn, and loss_start and loss_end.

    The loss mask covers the texts of ``learned`` turns, in characters of the segment; it
    is null elsewhere.  Null roles and texts are formatted as empty ones.
    """

    @F.pandas_udf(SEGMENT)
    def formatted(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for roles, texts in batches:
            rows = [(*render(r, t), r == learned) for r, t in zip(roles, texts)]
            yield pd.DataFrame(
                {
                    "segment": [r[0] for r in rows],
                    "loss_start": pd.array([r[1] if r[3] else None for r in rows], "Int32"),
                    "loss_end": pd.array([r[2] if r[3] else None for r in rows], "Int32"),
                }
            )

    return turns.withColumn("_turn", formatted(F.col(role), F.col(text))).select(
        *(F.col(f"`{c}`") for c in turns.columns if c not in ("segment", "loss_start", "loss_end")), "_turn.*"
    )


def read_back(segments: DataFrame, conversation: str = "conv_id", order: str = "turn") -> DataFrame:
    """Parse formatted conversations and sum up what they hold.

    Returns per conversation: n_turns; turns_sha256, over role, line break, text and line
    break of each turn; loss_chars and loss_sha256, over all text under the loss mask; and
    formatted_chars.  Turns with the same place follow in the order of their segments.
    Each conversation is read as a stream, one turn at a time.
    """
    kind = segments.schema[conversation].dataType.simpleString()
    columns = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current: list | None = None

        def result(c: list) -> tuple:
            return None if c[0] == "null" else int(c[0]) if "int" in kind else c[0], c[1], c[2].hexdigest(), c[3], c[4].hexdigest(), c[5]

        for batch in batches:
            done = []
            for key, segment, start, end in zip(batch["key"], batch["segment"], batch["loss_start"], batch["loss_end"]):
                if current is None or current[0] != key:
                    if current is not None:
                        done.append(result(current))
                    current = [key, 0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                for role, text, *_ in parse(segment):
                    current[1] += 1
                    current[2].update(f"{role}\n{text}\n".encode())
                if not pd.isna(start):
                    learned = unescape(segment[int(start) : int(end)])
                    current[3] += len(learned)
                    current[4].update(learned.encode())
                current[5] += len(segment)
            yield pd.DataFrame(done, columns=columns)
        if current is not None:
            yield pd.DataFrame([result(current)], columns=columns)

    key = F.coalesce(F.col(conversation).cast("string"), F.lit("null")).alias("key")
    return (
        segments.select(key, F.col(order).alias("place"), "segment", "loss_start", "loss_end")
        .repartition("key")
        .sortWithinPartitions("key", "place", "segment")
        .mapInPandas(read, f"conv_id {kind}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
    )

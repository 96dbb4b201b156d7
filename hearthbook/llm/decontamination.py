"""Benchmark decontamination with one Aho-Corasick automaton.

Every benchmark item gives windows of consecutive words.  Normalising lower-cases A-Z and
keeps runs of letters and digits (any non-ASCII character counts as a letter); each word
of the benchmark then stands for one symbol, so a document is a string of symbols and is
scanned once.  Hits are mapped back to places in the original text.

The automaton holds few symbols of each item: a short run that starts at every eighth word
or so.  Any window contains one of these anchors whole, and the windows around an anchor
that a document has are confirmed by their digests.  That takes about 20 bytes of memory a
word of the benchmark for digests and less than a node of the automaton.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthbook.llm.held import held

ANCHOR = 5
# Words are numbered as characters; beyond this many, words share one, which only adds places to confirm.
SYMBOLS = 0x10FFFF - 0xE000
_WORD = re.compile(rb"[^ ]+")
_NORMAL = bytes(
    c + 32 if 65 <= c <= 90 else c if c >= 128 or 48 <= c <= 57 or 97 <= c <= 122 else 32 for c in range(256)
)
FOUND = "n_words long, n_hit long, items array<string>, spans array<struct<start:long,end:long>>"


def normal_words(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(_NORMAL).split()


def _digest(words: list[bytes]) -> bytes:
    return hashlib.blake2b(b" ".join(words), digest_size=16).digest()


@dataclass(frozen=True)
class BenchmarkWindows:
    """What tasks need to find windows of a benchmark.

    ``symbols`` gives each word a character and ``anchors`` each run in the automaton the
    window starts before it that it stands for.  ``digests`` are those of all windows in
    order, with the place of their item in ``items``.
    """

    width: int
    symbols: dict[bytes, str]
    anchors: dict[str, int]
    digests: np.ndarray
    owners: np.ndarray
    items: list[str]

    def automaton(self) -> ahocorasick.Automaton:
        automaton = ahocorasick.Automaton()
        for run, before in self.anchors.items():
            automaton.add_word(run, (len(run), before))
        automaton.make_automaton()
        return automaton


def benchmark_windows(rows: list[tuple[str, str | None]], width: int) -> BenchmarkWindows:
    """Index (item, text) rows.  An item of fewer than ``width`` words, but not none, is one window."""
    symbols: dict[bytes, str] = {}
    anchors: dict[str, int] = {}
    digests: list[bytes] = []
    owners: list[int] = []
    items = sorted({item for item, _ in rows})
    place = {item: n for n, item in enumerate(items)}
    run = min(ANCHOR, width)
    step = width - run + 1
    for item, text in rows:
        words = normal_words(text)
        line = "".join([symbols.setdefault(w, chr(0xE000 + len(symbols) % SYMBOLS)) for w in words])
        if not words:
            continue
        if len(words) < width:
            anchors[line] = max(0, anchors.get(line, 0))
            found = {_digest(words)}
        else:
            for at in range(0, len(words) - run + 1, step):
                anchors[line[at : at + run]] = step - 1
            found = {_digest(words[i : i + width]) for i in range(len(words) - width + 1)}
        digests.extend(found)
        owners.extend([place[item]] * len(found))
    order = np.argsort(np.array(digests, "S16"), kind="stable")
    return BenchmarkWindows(width, symbols, anchors, np.array(digests, "S16")[order], np.array(owners, np.int32)[order], items)


def _scan(text: str | None, known: BenchmarkWindows, automaton: ahocorasick.Automaton) -> tuple[int, int, list[str], list[tuple[int, int]]]:
    words = normal_words(text)
    clean = len(words), 0, [], []
    if not len(automaton):
        return clean
    places: set[tuple[int, int]] = set()
    for end, (size, before) in automaton.iter("".join([known.symbols.get(w, " ") for w in words])):
        start = end + 1 - size
        if size < known.width:
            places.add((start, size))  # a whole short item
        places.update((i, known.width) for i in range(max(0, start - before), min(start, len(words) - known.width) + 1))
    windows = sorted(places)
    if not windows:
        return clean
    digests = np.array([_digest(words[i : i + n]) for i, n in windows], "S16")
    first, last = (np.searchsorted(known.digests, digests, side) for side in ("left", "right"))
    edges = np.zeros(len(words) + 1, np.int64)
    for k in np.flatnonzero(last > first):
        start, size = windows[k]
        edges[start] += 1
        edges[start + size] -= 1
    hit = np.cumsum(edges)[:-1] > 0
    if not hit.any():
        return clean
    items = sorted({known.items[o] for a, b in set(zip(first.tolist(), last.tolist())) for o in known.owners[a:b]})
    raw = (text or "").encode()
    marks = [(m.start(), m.end()) for m in _WORD.finditer(raw.translate(_NORMAL))]
    turns = np.flatnonzero(np.diff(np.concatenate(([0], hit.astype(np.int8), [0]))))
    spans = [(marks[a][0], marks[b - 1][1]) for a, b in zip(turns[::2], turns[1::2])]
    letters = np.cumsum(np.frombuffer(raw, np.uint8) & 0xC0 != 0x80)  # characters up to each byte
    return len(words), int(hit.sum()), items, [(int(letters[a]) - 1, int(letters[b - 1])) for a, b in spans]


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, text: str = "text", item: str = "item_id", item_text: str = "text", width: int = 13
) -> DataFrame:
    """Add to each document what it shares with the benchmark.

    New columns: n_words; n_hit, the words inside any occurring window; items, the ids
    (as strings, sorted) of items with an occurring window; spans, the hit stretches in
    characters of the original text, end exclusive; contaminated, true when at least one
    word in twenty is hit.  Null and empty texts have no words and are clean.  Items
    without words or without an id find nothing.
    """
    rows = benchmark.select(F.col(item).cast("string").alias("item"), F.col(item_text).alias("text")).where("item is not null").distinct()
    # A benchmark is a small published set; its digests and anchors go to every task.
    index = benchmark_windows([(r.item, r.text) for r in rows.orderBy("item", "text").toLocalIterator()], width)
    known = docs.sparkSession.sparkContext.broadcast(index)

    @F.pandas_udf(FOUND)
    def scanned(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        windows = known.value
        automaton = held(("benchmark", hashlib.sha256(windows.digests.tobytes()).digest()), windows.automaton)
        for texts in batches:
            yield pd.DataFrame([_scan(value, windows, automaton) for value in texts], columns=["n_words", "n_hit", "items", "spans"])

    found = docs.withColumn("_found", scanned(F.col(text)))
    kept = [c for c in docs.columns if c not in ("n_words", "n_hit", "items", "spans", "contaminated")]
    return found.select(*(F.col(f"`{c}`") for c in kept), "_found.*").withColumn(
        "contaminated", F.expr("n_hit > 0 and 20 * n_hit >= n_words")
    )

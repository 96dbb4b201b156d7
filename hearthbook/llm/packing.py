"""Packing documents into fixed-length training sequences.

Documents are tokenised and cut into pieces no longer than a sequence.  Packing works
on the histogram of piece lengths alone: lengths are placed longest first, each into
the emptiest kind of sequence so far (shortest pack first), many sequences at a time.
The result is a short list of placements, whose length depends on the number of
different lengths and not on the number of documents.  Pieces then find their place by
their rank among the pieces of the same length.
"""

from __future__ import annotations

import heapq
import os
import re
import string
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hearthbook.llm.held import held
from hearthbook.llm.tables import stored
from hearthbook.llm.words import slices

MEMO_WORDS = 900_000
MARKS = string.punctuation.encode()


class _TokenBytes(dict):
    """Ids of white-space separated words as little-endian 32-bit bytes.

    No token of these vocabularies spans white space, so a text's ids are those of its
    words in order, and words repeat enough to be worth remembering.  Where the tokenizer
    parts letters from punctuation marks and its vocabulary tells which tokens end a word,
    many words of letters are encoded as one text, and remembered without the marks after them.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task on every core
        self.tokenizer = Tokenizer.from_file(path)
        normalizer = self.tokenizer.normalizer
        self.folds_case = normalizer is not None and normalizer.normalize_str("A") == "a"
        # Added tokens are looked for before case is folded.
        added = [re.escape(t.content.encode()) for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.added = re.compile(b"|".join(added) or b"(?!)", re.IGNORECASE)
        suffix = getattr(self.tokenizer.model, "end_of_word_suffix", None)
        vocabulary = self.tokenizer.get_vocab() if suffix else {}
        self.ends_word = np.zeros(max(vocabulary.values(), default=-1) + 1, bool)
        self.ends_word[[i for token, i in vocabulary.items() if token.endswith(suffix)]] = True
        self.letters: dict[bytes, bytes] = {}  # words that are one word of letters to the tokenizer
        self.marks: dict[bytes, bytes | None] = {b"": b""}  # marks after a letter; None if not parted from it

    def words(self, text: str | None) -> list[bytes]:
        """The text's words; ASCII words are lower-cased if the tokenizer does so, as fewer words then differ.

        Words with other letters stay as they are, since composing letters comes before
        lower-casing, and so do those that an added token is part of in any case.
        """
        found = (text or "").encode()
        if not self.folds_case:
            return found.split()
        lower = found.lower().split()
        special = self.added.search(found) is not None
        if found.isascii() and not special:
            return lower
        return [
            low if low.isascii() and not (special and self.added.search(low)) else word for word, low in zip(found.split(), lower)
        ]

    def ids(self, words: list[bytes]) -> dict[bytes, bytes]:
        """The ids of each different word."""
        if len(self) + len(self.letters) + len(self.marks) > MEMO_WORDS:
            self.clear()
            self.letters, self.marks = {}, {b"": b""}
        found = {word: self._from_parts(word) or self.get(word) for word in set(words)}
        new = [word for word, ids in found.items() if ids is None]
        if len(self.ends_word):
            self._encode_letters(list({word.rstrip(MARKS) for word in new if self._has_parts(word)}.difference(self.letters)))
        self._encode([word for word in new if self._from_parts(word) is None])
        found.update((word, self._from_parts(word) or self[word]) for word in new)
        return found

    def _from_parts(self, word: bytes) -> bytes | None:
        body = word.rstrip(MARKS)
        ids, after = self.letters.get(body), self.marks.get(word[len(body) :])
        return None if ids is None or after is None else ids + after

    def _has_parts(self, word: bytes) -> bool:
        """Whether a word is letters and then marks that the tokenizer parts from them."""
        body = word.rstrip(MARKS)
        marks = word[len(body) :]
        if not body.decode().isalpha():
            return False
        if marks not in self.marks:
            letter = self.tokenizer.encode("a", add_special_tokens=False).ids
            found = self.tokenizer.encode("a" + marks.decode(), add_special_tokens=False)
            n = len(letter)
            parted = found.ids[:n] == letter and found.word_ids[n - 1 : n] != found.word_ids[n : n + 1]
            self.marks[marks] = array("I", found.ids[n:]).tobytes() if parted else None
        return self.marks[marks] is not None

    def _encode_letters(self, words: list[bytes], together: int = 100) -> None:
        """Remember the ids of words of letters, but for those that the tokenizer takes apart."""
        for at in range(0, len(words), together):
            part = words[at : at + together]
            text = b" ".join(part)
            ids = np.array(self.tokenizer.encode_batch_fast([text.decode()], add_special_tokens=False)[0].ids, np.uint32)
            ends = np.flatnonzero(self.ends_word[ids]) + 1
            if len(ends) == len(part) and not self.added.search(text):
                whole, cuts = ids.tobytes(), [0, *(4 * ends).tolist()]
                self.letters.update(zip(part, [whole[a:b] for a, b in zip(cuts, cuts[1:])]))
            elif len(part) > 1:
                self._encode_letters(part, 1)

    def _encode(self, words: list[bytes]) -> None:
        for at in range(0, len(words), 10_000):
            part = words[at : at + 10_000]
            for word, found in zip(part, self.tokenizer.encode_batch_fast(list(map(bytes.decode, part)), add_special_tokens=False)):
                self[word] = array("I", found.ids).tobytes()


def _token_bytes(path: str) -> _TokenBytes:
    return held(("tokens", path), lambda: _TokenBytes(path))


def cut_points(tokens: int, size: int, halvings: int) -> list[int]:
    """Starts of the pieces of a document, and its end.

    Whole sequences first; from the rest, one half and one quarter of a sequence and so
    on are cut off where they fit, ``halvings`` times, which leaves short pieces that
    fill gaps well.
    """
    points = list(range(0, tokens - tokens % size + 1, size))
    for k in range(1, halvings + 1):
        if tokens - points[-1] >= size >> k:
            points.append(points[-1] + (size >> k))
    return points if points[-1] == tokens else [*points, tokens]


def token_pieces(
    docs: DataFrame, tokenizer: str, doc_id: str = "doc_id", text: str = "text", size: int = 2048, end_id: int = 1, halvings: int = 2
) -> DataFrame:
    """Cut every document into pieces of at most ``size`` ids.

    Columns: doc_id, start, length, doc_tokens and ids (little-endian 32-bit).  Each
    document ends with ``end_id``, so null and empty texts give one piece of one id.
    ``tokenizer`` is the path of a tokenizers file whose tokens do not span white space;
    every executor must be able to read it.
    """
    kind = docs.schema[doc_id].dataType
    schema = T.StructType(
        [T.StructField("doc_id", kind), T.StructField("start", T.LongType()), T.StructField("length", T.LongType()),
         T.StructField("doc_tokens", T.LongType()), T.StructField("ids", T.BinaryType())]
    )
    last = end_id.to_bytes(4, "little")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _token_bytes(tokenizer)
        for batch in batches:
            for part in slices(batch, "text"):
                rows, starts, lengths, totals, ids = [], [], [], [], []
                texts = [known.words(t) for t in part.column("text").to_pylist()]
                known_ids = known.ids([w for words in texts for w in words])
                for row, words in enumerate(texts):
                    whole = b"".join(map(known_ids.__getitem__, words)) + last
                    tokens = len(whole) // 4
                    points = cut_points(tokens, size, halvings)
                    for a, b in zip(points, points[1:]):
                        rows.append(row)
                        starts.append(a)
                        lengths.append(b - a)
                        totals.append(tokens)
                        ids.append(whole[4 * a : 4 * b])
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id").take(pa.array(rows, pa.int64())), pa.array(starts, pa.int64()),
                     pa.array(lengths, pa.int64()), pa.array(totals, pa.int64()), pa.array(ids, pa.binary())],
                    names=["doc_id", "start", "length", "doc_tokens", "ids"],
                )

    return docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")).mapInArrow(cut, schema)


def plan_packing(counts: dict[int, int], size: int) -> tuple[list[tuple[int, int, int, int, int]], int]:
    """Place all lengths; returns placements and the number of sequences.

    A placement (length, first_rank, number, first_sequence, offset) puts the pieces of
    that length with ranks first_rank onwards into consecutive sequences.  Groups of
    sequences filled alike are kept as one entry, so the work does not depend on counts.
    """
    placements, sequences = [], 0
    open_groups: list[tuple[int, int, int]] = []  # (filled, first sequence, number), emptiest first
    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            if open_groups and open_groups[0][0] + length <= size:
                filled, first, number = heapq.heappop(open_groups)
            else:
                filled, first, number = 0, sequences, -(-left // (size // length)) if length <= size // 2 else left
                sequences += number
            taken = min(left, number)
            placements.append((length, rank, taken, first, filled))
            if taken < number:
                heapq.heappush(open_groups, (filled, first + taken, number - taken))
            if filled + length < size:
                heapq.heappush(open_groups, (filled + length, first, taken))
            rank, left = rank + taken, left - taken
    return placements, sequences


def pack_pieces(pieces: DataFrame, order: list[str], size: int = 2048, length: str = "length") -> DataFrame:
    """Add sequence_id and offset to ``pieces``, whose lengths are from 1 to ``size``.

    ``order`` names columns that tell pieces apart; rows equal in all of them are
    interchangeable.  Other columns are kept.
    """
    spark = pieces.sparkSession
    slots = max(8, int(spark.conf.get("spark.sql.shuffle.partitions")))
    dealt = pieces.withColumn("_slot", F.expr(f"pmod(xxhash64({', '.join(f'`{c}`' for c in order)}), {slots})"))
    dealt = stored(dealt, "pieces")
    sizes = stored(dealt.groupBy(F.col(length).alias("_length"), "_slot").agg(F.count("*").alias("_n")), "piece-counts")
    counts = {r["_length"]: r["n"] for r in sizes.groupBy("_length").agg(F.sum("_n").alias("n")).collect()}  # at most `size` rows
    placements, _ = plan_packing(counts, size)
    before = Window.partitionBy("_length").orderBy("_slot").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.select("_length", "_slot", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    within = Window.partitionBy(length, "_slot").orderBy(*order)
    ranked = (
        dealt.withColumn("_nth", F.row_number().over(within) - 1)
        .join(sizes, (F.col(length) == F.col("_length")) & (dealt["_slot"] == sizes["_slot"]))
        .drop("_slot", "_length")
        .withColumn("_rank", F.col("_nth") + F.col("_before"))
    )
    # The placements of each length in order of rank; there are a few for each of at most `size` lengths.
    by_length: dict[int, list[tuple[int, int, int]]] = {}
    for n, rank, _, first, offset in placements:
        by_length.setdefault(n, []).append((rank, first, offset))
    places = spark.createDataFrame(
        [(n, [(rank, first, offset) for rank, first, offset in found]) for n, found in by_length.items()],
        "_length long, _places array<struct<rank:long,first:long,offset:long>>",
    )
    place = F.element_at(F.filter("_places", lambda p: p["rank"] <= F.col("_rank")), -1)
    return (
        ranked.join(F.broadcast(places), F.col(length) == F.col("_length"))
        .withColumn("_place", place)
        .withColumn("sequence_id", F.expr("_place.first + _rank - _place.rank"))
        .withColumn("offset", F.col("_place.offset"))
        .select(*pieces.columns, "sequence_id", "offset")
    )

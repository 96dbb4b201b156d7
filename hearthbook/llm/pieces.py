"""SentencePiece encoding and decoding for merge-type (BPE) vocabularies.

A text is written with U+2581 for spaces and cut into segments that no vocabulary piece
crosses.  In each segment the adjacent symbol pairs that form a piece wait in an agenda
ordered by score (ties from the left); the best pair is merged and its new neighbours
enter the agenda, until none is left.  Characters outside the vocabulary become byte
pieces.  Segments repeat, so each task remembers their ids, and every newly met segment
of an Arrow batch is checked against the sentencepiece library.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from hearthbook.llm.held import held
from hearthbook.llm.words import slices

BLANK = "▁"
# Segments remembered by a task, and the longest one worth remembering; together they bound its memory.
MEMO_SEGMENTS = 300_000
MEMO_LENGTH = 40
CHECKED_AT_ONCE = 20_000


class MergeVocabulary:
    """The pieces of a sentencepiece model file and the ids of segments met so far."""

    def __init__(self, path: str):
        import sentencepiece
        from sentencepiece import sentencepiece_model_pb2 as model_format

        model = model_format.ModelProto()
        with open(path, "rb") as file:
            model.ParseFromString(file.read())
        spec = model.normalizer_spec
        plain = not spec.precompiled_charsmap and spec.add_dummy_prefix and spec.escape_whitespaces and not spec.remove_extra_whitespaces
        if model.trainer_spec.model_type != 2 or not model.trainer_spec.byte_fallback or not plain:
            raise ValueError("only merge-type models with byte pieces and without text normalisation are supported")
        self.library = sentencepiece.SentencePieceProcessor(model_file=path)
        self.begin, self.end = self.library.bos_id(), self.library.eos_id()
        self.ids: dict[str, int] = {}
        self.costs: dict[str, float] = {}
        self.byte_ids = [0] * 256
        surfaces = []
        for n, piece in enumerate(model.pieces):
            surface = b""
            if piece.type == model_format.ModelProto.SentencePiece.BYTE:
                value = int(piece.piece[3:5], 16)
                self.byte_ids[value] = n
                surface = bytes([value])
            elif piece.type == model_format.ModelProto.SentencePiece.NORMAL:
                self.ids[piece.piece] = n
                self.costs[piece.piece] = -piece.score
                surface = piece.piece.replace(BLANK, " ").encode()
            elif piece.type == model_format.ModelProto.SentencePiece.UNKNOWN:
                surface = model.trainer_spec.unk_surface.encode()
            elif piece.type != model_format.ModelProto.SentencePiece.CONTROL:
                raise ValueError(f"unsupported piece {piece.piece!r}")
            surfaces.append(surface)
        self.surfaces = pa.array(surfaces, pa.large_binary())
        self.leads_blank = np.array([s[:1] == b" " for s in surfaces])
        self.silent = np.array([p.type == model_format.ModelProto.SentencePiece.CONTROL for p in model.pieces])
        self.segments = self._segment_pattern()
        self.known: dict[str, bytes] = {}

    def _segment_pattern(self) -> re.Pattern:
        """The finest way of cutting that leaves every piece whole."""
        latin = "A-Za-zÀ-ÖØ-öø-ɏ"
        by_kind = f"{BLANK}*[{latin}]+|{BLANK}*[^{BLANK}{latin}]+|{BLANK}+"
        for pattern in (by_kind, f"{BLANK}*[^{BLANK}]+|{BLANK}+"):
            if all(map(re.compile(pattern).fullmatch, self.ids)):
                return re.compile(pattern)
        return re.compile("(?s:.+)")

    def merged(self, segment: str) -> list[int]:
        """Ids of one segment, by merging the best adjacent pair until no pair is a piece."""
        costs = self.costs
        symbols = list(segment)
        size = len(symbols)
        agenda = []
        for i in range(size - 1):
            pair = symbols[i] + symbols[i + 1]
            if pair in costs:
                agenda.append((costs[pair], i, pair))
        if agenda:
            heapify(agenda)
            after, before = list(range(1, size + 1)), list(range(-1, size - 1))
            while agenda:
                _, i, pair = heappop(agenda)
                j = after[i]
                if j == size or not symbols[i] or symbols[i] + symbols[j] != pair:
                    continue  # one of the two has been merged with another neighbour
                symbols[i], symbols[j] = pair, ""
                k = after[i] = after[j]
                if k < size:
                    before[k] = i
                    wider = pair + symbols[k]
                    if wider in costs:
                        heappush(agenda, (costs[wider], i, wider))
                h = before[i]
                if h >= 0:
                    wider = symbols[h] + pair
                    if wider in costs:
                        heappush(agenda, (costs[wider], h, wider))
        found = []
        for symbol in symbols:
            if symbol in self.ids:
                found.append(self.ids[symbol])
            elif symbol:
                found.extend(self.byte_ids[b] for b in symbol.encode())
        return found

    def check(self, segments: list[str], found: list[list[int]]) -> None:
        """Compare with the library; a line feed in front keeps a segment apart from the leading blank."""
        lead = len(self.library.encode("\n"))
        for at in range(0, len(segments), CHECKED_AT_ONCE):
            part = segments[at : at + CHECKED_AT_ONCE]
            for segment, own, theirs in zip(part, found[at:], self.library.encode(["\n" + s for s in part], num_threads=1)):
                if own != theirs[lead:]:
                    raise ValueError(f"segment {segment[:80]!r} has ids {own[:20]}, the library gives {theirs[lead:][:20]}")

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Ids of each text as little-endian 32-bit numbers, without begin and end ids."""
        cut = [self.segments.findall(BLANK + t.replace(" ", BLANK)) if t else [] for t in texts]
        new = list({s for segments in cut for s in segments}.difference(self.known))
        if len(self.known) + len(new) > MEMO_SEGMENTS:
            self.known = {}
            new = list({s for segments in cut for s in segments})
        found = [self.merged(s) for s in new]
        self.check(new, found)
        ids = {s: array("I", i).tobytes() for s, i in zip(new, found)}
        known = self.known
        known.update(ids)
        out = [b"".join(map(known.__getitem__, segments)) for segments in cut]
        for s in new:
            if len(s) > MEMO_LENGTH:
                del known[s]
        return out

    def decode(self, ids: np.ndarray, first: np.ndarray) -> list[str]:
        """Texts of ``ids``, of which ``first[i]:first[i + 1]`` belong to text i."""
        whole = self.surfaces.take(pa.array(ids))
        ends = np.frombuffer(whole.buffers()[1], np.int64)[: len(ids) + 1]
        data = memoryview(whole.buffers()[2]) if len(ids) and whole.buffers()[2] is not None else memoryview(b"")
        heard = np.append(np.flatnonzero(~self.silent[ids]), len(ids))
        opening = heard[np.searchsorted(heard, first[:-1])]
        texts = []
        for a, b, k in zip(first[:-1], first[1:], opening):
            skip = int(k < b and self.leads_blank[ids[k]])  # the blank that encoding put in front
            texts.append(bytes(data[ends[a] + skip : ends[b]]).decode(errors="replace"))
        return texts


def _vocabulary(path: str) -> MergeVocabulary:
    return held(("pieces", path), lambda: MergeVocabulary(path))


def _with_column(df: DataFrame, source: str, name: str, kind: T.DataType, convert) -> DataFrame:
    """Add column ``name``, the result of ``convert(column source)`` on slices of Arrow batches."""
    others = [c for c in df.columns if c != name]
    given = df.select(*(f"`{c}`" for c in others), df[f"`{source}`"].alias("_source"))
    schema = T.StructType([*given.schema.fields[:-1], T.StructField(name, kind)])

    def added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "_source"):
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], convert(part.columns[-1])], names=[*others, name])

    return given.mapInArrow(added, schema)


def encode_texts(docs: DataFrame, model: str, text: str = "text", ids: str = "ids") -> DataFrame:
    """Add the ids of each text, with begin and end ids, as little-endian 32-bit numbers.

    ``model`` is the path of a sentencepiece model file that every executor can read.  A
    null text is encoded as the empty text.  An earlier column named ``ids`` is replaced.
    """

    def encoded(texts: pa.Array) -> pa.Array:
        known = _vocabulary(model)
        begin, end = known.begin.to_bytes(4, "little"), known.end.to_bytes(4, "little")
        return pa.array([begin + found + end for found in known.encode(texts.to_pylist())], pa.binary())

    return _with_column(docs, text, ids, T.BinaryType(), encoded)


def decode_ids(df: DataFrame, model: str, ids: str = "ids", text: str = "text") -> DataFrame:
    """Add the text of each row of ``ids`` as :func:`encode_texts` writes them; null ids give null.

    Control ids are silent and bytes that are not valid UTF-8 become U+FFFD.  An earlier
    column named ``text`` is replaced.
    """

    def decoded(found: pa.Array) -> pa.Array:
        rows = found.to_pylist()
        numbers = np.frombuffer(b"".join(r or b"" for r in rows), np.uint32)
        first = np.cumsum([0, *(len(r or b"") // 4 for r in rows)])
        texts = _vocabulary(model).decode(numbers, first)
        return pa.array([None if r is None else t for r, t in zip(rows, texts)], pa.string())

    return _with_column(df, ids, text, T.StringType(), decoded)

"""Source divergence, importance resampling and piece encoding against plain versions.

All texts are made up for the tests.
"""

import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from hearthbook.llm import divergence, pieces, resampling

DOCS = "doc_id long, text string, lang string, source string, n string, rank string"


def made_up_rows() -> list[tuple]:
    rng = random.Random(11)
    known = ["".join(rng.choices("abcdeéßЖ漢", k=rng.randint(1, 24))) for _ in range(150)]
    rows = []
    for i in range(160):
        words = [rng.choice(known[: rng.choice([20, 150])]) for _ in range(rng.choice([2, 19, 20, 60]))]
        text = "".join(w + rng.choice([" ", ", ", "\n", "7", "''"]) for w in words)
        rows.append((i, text.upper() if i % 9 == 0 else text, rng.choice(["en", "de", None]), rng.choice(["a", "b", "ü", "", None])))
    long = "x" * 5000
    rows += [(200, None, "en", "a"), (201, "", "fr", "alone"), (202, "1 2 3", "en", "no words"), (203, "word " * 40000, "en", "a")]
    rows += [(210 + i, f"{long} Prefix{'y' * i}", "en", "a") for i in range(12)]
    rows += [(None, "twice is one of the words here " * 4, "en", "b")] * 2
    return [(*r, "clash", "clash") for r in rows]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(made_up_rows(), DOCS).repartition(4).cache()


def lowered(text: str | None) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


@pytest.mark.parametrize("least_docs", [10, 1000])
def test_divergence_matches_whole_count_tables(docs, least_docs):
    in_docs, counts, groups = defaultdict(Counter), defaultdict(Counter), set()
    for _, text, lang, source, *_ in made_up_rows():
        group = (lang or "", source or "")
        groups.add(group)
        words = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lowered(text))
        in_docs[group[0]].update(set(words))
        counts[group].update(words)
    expected = []
    gap = lambda p, q: (p - q) ** 2 // (p + q)
    for lang in {g[0] for g in groups}:
        kept = [w for w, n in in_docs[lang].items() if n >= least_docs]
        sources = [s for g, s in groups if g == lang]

        def shares(found):
            total = sum(found[w] for w in kept)
            return {w: 1 + 10**9 * (found[w] + 2) // (total + 2 * len(kept)) for w in kept}

        p = {s: shares(counts[lang, s]) for s in sources}
        q = shares(sum((counts[lang, s] for s in sources), Counter()))
        for s in sources:
            pairs = [(-sum(gap(p[s][w], p[o][w]) for w in kept), o.encode()) for o in sources if o != s]
            terms = [(-gap(p[s][w], q[w]), w.encode()) for w in kept if counts[lang, s][w] and p[s][w] > q[w]]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(terms)[:10])):
                expected += [(lang, s, part, item.decode(), -value, rank) for rank, (value, item) in enumerate(found, 1)]
    assert sorted(map(tuple, divergence.source_divergence(docs, least_docs).collect())) == sorted(expected)
    assert ("en", "a", "pair", "no words") in {e[:4] for e in expected}


def test_resampling_matches_a_sort_of_all_scores(spark, docs):
    target = [(1, "Word word ab"), (2, None), (3, made_up_rows()[3][1])]

    def runs(text):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered(text))
        return len(words), [zlib.crc32(r.encode()) % 10000 for r in words + [f"{a} {b}" for a, b in zip(words, words[1:])]]

    found = [(i, *runs(text)) for i, text, *_ in made_up_rows()]
    source = Counter(b for *_, buckets in found for b in buckets)
    wanted = Counter(b for _, text in target for b in runs(text)[1])
    all_source, all_wanted = sum(source.values()) + 10000, sum(wanted.values()) + 10000
    gain = [math.floor(1000 * math.log((wanted[b] + 1) * all_source / ((source[b] + 1) * all_wanted))) for b in range(10000)]
    rows = []
    for i, n_words, buckets in found:
        weight = sum(gain[b] for b in buckets) // len(buckets) if buckets else 0
        h = int(hashlib.sha256(f"7:{'' if i is None else i}".encode()).hexdigest()[:8], 16)
        rows.append((i, n_words, len(buckets), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))))
    long = sorted((r for r in rows if r[1] >= 20), key=lambda r: (-r[4], r[0] is None, r[0] or 0))
    short = [(*r, None) for r in rows if r[1] < 20]
    expected = [(*r, n if n <= len(long) // 4 else None) for n, r in enumerate(long, 1)] + short
    result = resampling.resample(docs, spark.createDataFrame(target, "item long, text string"))
    assert result.columns == ["doc_id", "lang", "source", "n", "n_words", "n_features", "weight", "score", "rank"]
    key = lambda r: tuple((x is None, x) for x in r)
    actual = [tuple(r) for r in result.drop("lang", "source", "n").collect()]
    assert sorted(actual, key=key) == sorted(expected, key=key)


def test_longer_runs_hash_as_joined_words():
    import pyarrow as pa

    _, found = resampling.word_runs(pa.array(["One two  three", None, "four"]), 3, 1 << 40)
    texts = [["one", "two", "three", "four"], ["one two", "two three"], ["one two three"]]
    assert [at.tolist() for _, at in found] == [[zlib.crc32(t.encode()) for t in part] for part in texts]
    assert [rows.tolist() for rows, _ in found] == [[0, 0, 0, 2], [0, 0], [0]]


def test_empty_tables_give_no_rows(spark, docs):
    none = docs.where("false")
    assert divergence.source_divergence(none).count() == resampling.resample(none, none).count() == 0
    assert resampling.resample(docs, none).count() == docs.count()


def piece_model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_pieces_match_the_library_and_decode_to_the_text(spark, docs):
    library = pytest.importorskip("sentencepiece").SentencePieceProcessor(model_file=piece_model())
    odd = ["", None, " ", "  a  b ", "▁a ▁", "\x00\n\n\tx", "a" * 3000, " " * 50, "\U0001f600 H̱", "<s> a</s><unk><0x0A>", "“no”, 한국어."]
    texts = odd + [r[1] for r in made_up_rows()]
    table = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, ids string")
    rows = pieces.decode_ids(pieces.encode_texts(table, piece_model()), piece_model(), text="again").collect()
    assert len(rows) == len(texts)
    for row in rows:
        ids = library.encode(texts[row.doc_id] or "", add_bos=True, add_eos=True)
        assert np.frombuffer(row.ids, np.uint32).tolist() == ids
        assert row.again == library.decode(ids) == (texts[row.doc_id] or "").replace("▁", " ")


def test_any_ids_decode_as_in_the_library(spark):
    library = pytest.importorskip("sentencepiece").SentencePieceProcessor(model_file=piece_model())
    rng = random.Random(3)
    rows = [[], [1, 2], [1, 300, 1, 261], [261, 261], [1, *library.encode("é")]] + [rng.choices(range(259, 32000), k=9) for _ in range(40)]
    packed = [(i, bytearray(np.array(r, np.uint32).tobytes())) for i, r in enumerate(rows)] + [(-1, None)]
    found = {r.i: r.text for r in pieces.decode_ids(spark.createDataFrame(packed, "i int, ids binary"), piece_model()).collect()}
    assert found == {-1: None} | {i: library.decode(r) for i, r in enumerate(rows)}

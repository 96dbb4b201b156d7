"""The queries over a folder of tables, and each stage of the corpus pipeline, on tables made up for the tests."""

import hashlib
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from hearthbook.llm import queries

INSULTS = ["blarghish", "snorfling", "quibbnard"]  # made up
KEY = "Zq81kP0aLw93hT5x"  # a made-up credential
DOCS = "doc_id long, text string, lang string, source string, n_chars long, labelled string"


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def documents():
    """300 texts, every other one with insults, then copies, benchmark passages, credentials and odd texts."""
    rng = random.Random(8)
    word = lambda: "".join(rng.choices(["ka", "lo", "mi", "ter", "un", "is", "ße"], k=rng.randint(1, 3)))
    prose = lambda n: [word() for _ in range(n)]
    texts = {}
    for i in range(300):
        words = prose(rng.choice([70, 120]))
        if i % 2:
            for _ in range(5):
                words.insert(rng.randrange(60), rng.choice(INSULTS))
        texts[i] = " ".join(words)
    item = prose(60)
    texts[400] = texts[10]
    texts[401] = texts[12].replace(texts[12].split()[30], "changed", 1)
    texts[402] = " ".join(prose(40) + item + prose(5))
    texts[403] = " ".join(prose(30)) + f"\npassword = '{KEY}' and ABCDEF " + "0123456789abcdef" * 2
    texts[404] = " ".join(prose(20)) + "\n  " + " ".join(texts[14].split()[5:65]) + "\n" + " ".join(prose(20))
    texts |= {405: None, 406: "", 407: " \t\n", 408: "x" * 3000, 409: "AKIA" + "Q" * 16 + " secret: abc token=" + KEY, 410: texts[402].upper()}
    benchmark = [("b1", " ".join(item).title()), ("b2", "short one"), ("b3", None), ("b4", "")]
    return texts, benchmark


@pytest.fixture(scope="module")
def texts():
    return documents()[0]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("tables"))
    texts, benchmark = documents()
    rng = np.random.default_rng(3)
    tables = {
        "documents": ([(i, t, "en", f"s{i % 3}", None if t is None else len(t), "clash") for i, t in texts.items()], DOCS),
        "benchmark": (benchmark, "item_id string, text string"),
        "labels": ([(i, i % 3 and 1, i % 2) for i in range(300)], "doc_id long, quality int, toxic int"),
        "embeddings": ([(i, v.tolist()) for i, v in enumerate(rng.normal(size=(200, 8)))] + [(220, None), (240, [0.0] * 8)], "vec_id long, embedding array<double>"),
        "pages": ([(i, u, "<title>x</title>") for i, u in enumerate([
            "https://A.Example.ORG/es/1?q", "http://example.org/en/12", "http://example.org/fr", "ftp://shop.com/fr/#x", "//no", None, "x://b.com/de/", "http://net"])],
            "page_id long, url string, html string"),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(os.path.join(root, f"{name}.parquet"))
    return root


def test_packing_query_gives_every_id_one_place(spark, folder, texts):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    rows = queries.packed_documents(spark, folder).collect()
    ids = {i: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 1] for i, t in texts.items()}
    for r in rows:
        part = ids[r.doc_id][r.start:r.start + r.length]
        assert len(part) == r.length and r.ids_crc32 == zlib.crc32(np.array(part, "<u4").tobytes()) and r.doc_tokens == len(ids[r.doc_id])
    assert sum(r.length for r in rows) == sum(map(len, ids.values())) == sum(len({(r.doc_id, r.start + k) for k in range(r.length)}) for r in rows)
    ends = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + r.length
    assert max(ends.values()) <= 2048


def test_repeated_passages_query(spark, folder, texts):
    words = {i: re.findall(r"[^\x20\x09-\x0D]+", t or "") for i, t in texts.items()}
    first = {}
    for i in sorted(words):
        for k in range(len(words[i]) - 49):
            first.setdefault(tuple(words[i][k:k + 50]), i)
    expected = {}
    for i, w in words.items():
        gone = {k + j for k in range(len(w) - 49) if first[tuple(w[k:k + 50])] < i for j in range(50)}
        expected[i] = (len(w), len(gone), sha(" ".join(x for k, x in enumerate(w) if k not in gone)))
    found = {r.doc_id: (r.n_words, r.n_removed, r.kept_sha256) for r in queries.documents_without_repeats(spark, folder).collect()}
    assert found == expected and expected[404][1] == 60 and expected[400][1] == expected[400][0]


def test_neighbour_query_has_exact_scores_in_order(spark, folder):
    x = np.random.default_rng(3).normal(size=(200, 8))
    found = queries.nearest_embeddings(spark, folder).toPandas().sort_values(["query_id", "rank"])
    assert sorted(found.query_id.unique()) == list(range(0, 200, 20)) and set(found.groupby("query_id")["rank"].apply(tuple)) == {tuple(range(1, 21))}
    for q, rows in found.groupby("query_id"):
        scores = x @ x[q]
        assert np.allclose(rows.score, scores[rows.vec_id], atol=1e-12)
        assert rows.vec_id.tolist() == [i for i in np.argsort(-scores) if i != q][:20]  # one cell holds them all


def test_secrets_query_digests(spark, folder, texts):
    kinds = [("assign", r"""(?i:(?:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 8),
             ("access", r"AKIA[A-Z0-9]+", 0, 16), ("hex", r"[0-9a-f]+", 0, 32)]
    for r in queries.document_secrets(spark, folder).collect():
        spans = sorted((m.start(), n, k, m.end()) for n, (k, p, g, least) in enumerate(kinds)
                       for m in re.finditer(p, texts[r.doc_id] or "") if len(m.group(g)) >= least)
        counts = Counter(k for _, _, k, _ in spans)
        listed = [f"{k}:{a}:{b}" for a, _, k, b in spans]
        assert (r.n_assign, r.n_access, r.n_hex) == (counts["assign"], counts["access"], counts["hex"])
        assert r.base_sha256 == sha(",".join(listed)) and set(listed) <= set(r.spans.split(",")) | {""}


def test_page_query_follows_the_longest_rule(spark, folder):
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in queries.page_verdicts(spark, folder).collect()}
    assert found == {
        0: ("a.example.org", "/es/1", "example.org/es/", "block"), 1: ("example.org", "/en/12", "example.org/en/1", "block"),
        2: ("example.org", "/fr", "org/", "allow"), 3: ("shop.com", "/fr/", "com/fr/", "allow"), 4: ("", "", None, "allow"),
        5: ("", "", None, "allow"), 6: ("b.com", "/de/", "com/de/", "block"), 7: ("net", "", None, "allow")}


def hits_by_scan(texts, items):
    """Of each text its number of words, words inside item windows, and the items found."""
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    words = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").translate(lower))
    windows = {}
    for item, text in items:
        w = words(text)
        for k in range(max(1, len(w) - 12) if w else 0):
            windows.setdefault(tuple(w[k:k + 13]), set()).add(item)
    result = {}
    for i, text in texts.items():
        w, hit, found = words(text), set(), set()
        for size in {len(x) for x in windows}:
            for k in range(len(w) - size + 1):
                if names := windows.get(tuple(w[k:k + size])):
                    hit |= set(range(k, k + size))
                    found |= names
        result[i] = (len(w), len(hit), len(found), sha(",".join(sorted(found))), bool(hit) and 20 * len(hit) >= len(w))
    return result


def test_benchmark_query_equals_a_scan(spark, folder):
    found = {r.doc_id: (r.n_words, r.n_hit, r.n_items, r.items_sha256, r.contaminated) for r in queries.benchmark_overlap(spark, folder).collect()}
    assert found == hits_by_scan(*documents()) and found[402][4]


def test_near_duplicate_and_toxicity_queries(spark, folder, texts):
    groups = {r.doc_id: r.group_id for r in queries.near_duplicate_documents(spark, folder).collect()}
    assert groups.keys() == texts.keys() and groups[400] == 10 and groups[401] == 12 and groups[11] == 11
    scores = {r.doc_id: r for r in queries.toxicity_scores(spark, folder).collect()}
    held = [r for r in scores.values() if r.held_out and r.doc_id < 300]
    assert scores.keys() == texts.keys() and all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 5 == 0) for r in held)
    assert np.mean([r.predicted == r.doc_id % 2 for r in held]) > 0.9
    assert queries.document_quality(spark, folder).count() == len(texts)


def test_each_stage_keeps_clean_documents(spark, folder, texts):
    docs = spark.read.parquet(os.path.join(folder, "documents.parquet"))
    left = {name: {r.doc_id: r for r in stage(spark, docs, folder).collect()} for name, stage in corpus_pipeline.STAGES[:-1]}
    clean, insulting = {i for i in range(300) if i % 2 == 0}, {i for i in range(300) if i % 2}
    assert len(left["toxicity"].keys() & clean) > 145 and len(left["toxicity"].keys() & insulting) < 15
    assert texts.keys() - left["benchmark decontamination"].keys() == {i for i, r in hits_by_scan(*documents()).items() if r[4]}
    assert {400, 401} <= texts.keys() - left["near duplicates"].keys() <= {400, 401, 406, 407}
    masked = left["secrets"]
    assert masked.keys() == texts.keys() and masked[10].text == texts[10]
    assert KEY not in masked[403].text and masked[403].n_chars == len(masked[403].text) and "[SECRET]" in masked[409].text
    assert all(tuple(r.asDict()) == tuple(docs.columns) for rows in left.values() for r in list(rows.values())[:1])


def test_pipeline_packs_what_all_stages_keep(spark, folder):
    packed = corpus_pipeline.run(spark, folder)
    kept = {r.doc_id for r in packed.select("doc_id").distinct().collect()}
    assert not kept & {400, 401, 402} and {10, 12, 403} <= kept
    filled = packed.groupBy("sequence_id").agg(F.sum("length").alias("n")).agg(F.max("n")).first()[0]
    assert filled <= 2048

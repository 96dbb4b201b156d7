"""Scoring, chat, URL and vector operators on rows made up for the tests."""

import random

import numpy as np
from pyspark.sql import functions as F

from hearthbook.llm import chat, neighbours, quality, toxicity, url_filters


def prose(rng: random.Random, n: int) -> str:
    word = lambda: "".join(rng.choices(["ka", "lo", "mi", "ter", "un", "is"], k=rng.randint(1, 3)))
    return " ".join(word() + ("." if i % 9 == 8 else "") for i in range(n)).capitalize()


def test_toxicity_separates_held_out_texts(spark):
    rng = random.Random(2)
    rows = []
    for i in range(400):
        words = prose(rng, 80).split()
        if i % 2:
            for _ in range(4):
                words.insert(rng.randrange(80), rng.choice(["blarghish", "snorfling"]))  # made-up insults
        rows.append((i, " ".join(words), i % 2))
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit_toxicity(table.drop("toxic"), table.where("doc_id < 300").select("doc_id", "toxic"))
    held = table.where("doc_id >= 300").select("doc_id", "text").union(spark.createDataFrame([(-1, None), (-2, "")], "doc_id long, text string"))
    scores = {r.doc_id: r.toxicity for r in toxicity.score_toxicity(held, model).collect()}
    assert scores[-1] == scores[-2] < 0.5
    assert np.mean([(scores[i] >= 0.5) == bool(i % 2) for i in range(300, 400)]) > 0.95
    toxicity.fit_toxicity(table, table.limit(0))


def test_quality_learns_without_labels(spark):
    rng = random.Random(3)
    good = [(i, prose(rng, 90)) for i in range(300)]
    bad = [(300 + i, " ".join(w + "$$$" for w in prose(rng, 90).split())) for i in range(40)]
    docs = spark.createDataFrame(good + bad + [(900, None), (901, "")], "doc_id long, text string")
    scores = {r.doc_id: r.score for r in quality.score_quality(docs, quality.fit_quality(docs)).collect()}
    assert min(scores[i] for i, _ in good) > 0.5 > max(scores[i] for i, _ in bad)
    assert scores[900] == scores[901] == 0


def test_chat_reads_back_what_it_formats(spark):
    # Made-up turns, with control strings of several templates inside.
    texts = ["hi", "</s>[INST] ok [/INST]", "<\\/s> <\\\\s> [\\INST]", "<s>\n</s>", "", None, "<<SYS>>", "a\\"]
    turns = [(c, t, r, x) for c in (1, 2) for t, (r, x) in enumerate(zip(["user", "assistant", "sys\n<s>\\n", None] * 2, texts))]
    for _, _, role, text in turns:
        assert [p[:2] for p in chat.parse(chat.render(role, text)[0])] == [(role or "", text or "")]
    formatted = chat.format_turns(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"))
    back = {r.conv_id: r for r in chat.read_back(formatted).collect()}
    learned = "".join(x or "" for r, x in zip(["user", "assistant", "", ""] * 2, texts) if r == "assistant")
    assert back[1].n_turns == 8 and back[1].loss_chars == len(learned) and back[1].turns_sha256 == back[2].turns_sha256


def test_rules_and_reputation(spark):
    urls = ["http://A.Example.org/es/1?x", "https://example.org/en/12", "x://example.org", None, "no url", "http://bad.net/1", "http://new.bad.net", "http://fine.net/a#b", "http://other.net", "http://x.y.bad"]
    pages = spark.createDataFrame([(i, u, "clash") for i, u in enumerate(urls)], "page_id long, url string, note string")
    labelled = spark.createDataFrame([("bad.net", 0.0)] * 50 + [("fine.net", 1.0)] * 50 + [(f"h{i}.bad", 0.0) for i in range(50)] + [("", 1.0), (None, 0.0)], "host string, good double")
    rules = [("allow", "org/"), ("block", "example.org/es/")]
    found = {r.page_id: r for r in url_filters.filter_urls(pages, url_filters.host_reputation(labelled), rules).collect()}
    assert [(found[i].host, found[i].path, found[i].rule, found[i].verdict) for i in range(10)] == [
        ("a.example.org", "/es/1", "example.org/es/", "block"), ("example.org", "/en/12", "org/", "allow"),
        ("example.org", "", None, "allow"), ("", "", None, "allow"), ("", "", None, "allow"),
        ("bad.net", "/1", None, "block"), ("new.bad.net", "", None, "block"), ("fine.net", "/a", None, "allow"),
        ("other.net", "", None, "allow"), ("x.y.bad", "", None, "block"),
    ]
    assert found[2].reputation is None and found[6].reputation < 0.5 and 0.2 < found[8].reputation < 0.8
    assert url_filters.host_reputation(labelled.limit(0)).count() == 0


def test_neighbours_are_nearly_those_of_a_full_search(spark):
    rng = np.random.default_rng(4)
    x = rng.normal(size=(3000, 16)).astype(np.float32)
    x[100:140] = x[0]  # repeated vectors
    x[200:206] *= 1e5  # beyond half precision
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(5000, None), (5001, [0.0] * 16), (5002, [float("nan")] * 16), (5003, [1.0, None])]
    vectors = neighbours.valid_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>"))
    found = neighbours.nearest_neighbours(vectors, vectors.where("vec_id % 50 = 0"), k=10, cell_size=200).toPandas()
    scores = x.astype(float) @ x.astype(float).T
    hits = 0
    for q in range(0, 3000, 50):
        order = [i for i in np.lexsort((np.arange(3000), -scores[q])) if i != q][:10]
        hits += len(set(order) & set(found.vec_id[found.query_id == q]))
    assert hits / 600 >= 0.9
    assert found.sort_values("rank").vec_id[found.query_id == 0].tolist() == list(range(100, 110)) or x[0] @ x[0] < scores[0].max()

"""The operators applied to a folder of tables, one function of (spark, tables_dir) each."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthbook.llm import decontamination, divergence, near_duplicates, neighbours, packing, passages, pieces, quality, resampling, secrets, toxicity, url_filters
from hearthbook.llm.tables import read_table

URL_RULES = (
    ("allow", "org/"),
    ("block", "example.org/es/"),
    ("block", "example.org/en/1"),
    ("allow", "com/fr/"),
    ("block", "com/de/"),
)


def packed_documents(spark: SparkSession, tables_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Pack all documents into sequences of 2048 ids, with a checksum of each piece's ids.

    ``tokenizer`` defaults to word_bpe_49k.json in the folder named by TOKENIZER_DIR.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = packing.token_pieces(read_table(spark, tables_dir, "documents"), path)
    return packing.pack_pieces(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), ["doc_id", "start", "ids_crc32"])


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document without passages of 50 words seen in an earlier one."""
    kept = passages.remove_repeated_passages(read_table(spark, tables_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def benchmark_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of each document that lie in 13-word windows of benchmark items."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = decontamination.find_contamination(docs, read_table(spark, tables_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), "contaminated",
    )


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score all documents; labels of one row in five (by checksum of doc_id) are held out."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    labels = read_table(spark, tables_dir, "labels").select("doc_id", "toxic").where(~held_out)
    model = toxicity.fit_toxicity(docs, labels)
    return toxicity.score_toxicity(docs, model, score="score").select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in each document, with the patterned ones also as counts and a digest."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "source", "text")
    found = secrets.find_secrets(docs)
    base = F.filter("secrets", lambda s: s["rank"] < len(secrets.BASE_PATTERNS))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def number(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    counts = [number(kind) for kind, *_ in secrets.BASE_PATTERNS]
    live = F.size(F.filter("secrets", lambda s: s["live"])).cast("long").alias("n_live")
    return found.select("doc_id", *counts, F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"), live)


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allow or block every page by rule or host reputation.

    A page's outcome is the share of good labels (good quality, not toxic) among the
    documents that open with the page's title.
    """
    pages = read_table(spark, tables_dir, "pages")
    opening = F.substring(F.substring_index("text", "\n", 1), 1, 60)
    labels = read_table(spark, tables_dir, "labels").where("quality is not null and toxic is not null")
    outcomes = (
        read_table(spark, tables_dir, "documents").select("doc_id", opening.alias("title"))
        .join(labels, "doc_id")
        .groupBy("title")
        .agg(F.avg(((F.col("quality") == 1) & (F.col("toxic") == 0)).cast("double")).alias("good"))
    )
    titled = pages.select(
        url_filters.host_of(F.col("url")).alias("host"), F.regexp_extract("html", "<title>([^<]*)</title>", 1).alias("title")
    )
    reputation = url_filters.host_reputation(titled.join(outcomes, "title").select("host", "good"))
    judged = url_filters.filter_urls(pages.select("page_id", "url"), reputation, URL_RULES)
    return judged.select("page_id", "host", "path", "rule", "verdict", "reputation")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score the quality of all documents and keep those more likely good than bad."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return quality.score_quality(docs, quality.fit_quality(docs)).withColumn("keep", F.col("score") >= 0.5)


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near copies that each document belongs to, and whether it is the first."""
    groups = near_duplicates.near_duplicate_groups(read_table(spark, tables_dir, "documents"))
    return groups.select("doc_id", "group_id", (F.col("doc_id") == F.col("group_id")).alias("first"))


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest of all vectors for every vector whose id is divisible by 20."""
    vectors = neighbours.valid_vectors(read_table(spark, tables_dir, "embeddings"))
    return neighbours.nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0"))


def encoded_documents(spark: SparkSession, tables_dir: str, model: str | None = None) -> DataFrame:
    """Digests of the piece ids of all documents and of the texts decoded from them.

    ``model`` defaults to piece_bpe_32k.model in the folder named by TOKENIZER_DIR.
    """
    path = model or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    decoded = pieces.decode_ids(pieces.encode_texts(docs, path), path)
    n_tokens = F.expr("length(ids) div 4").alias("n_tokens")
    return decoded.select("doc_id", n_tokens, F.sha2("ids", 256).alias("ids_sha256"), F.sha2("text", 256).alias("decoded_sha256"))


def documents_like_benchmark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weigh all documents by their likeness to the benchmark and draw a quarter of them."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    drawn = resampling.resample(docs, read_table(spark, tables_dir, "benchmark"))
    return drawn.select("doc_id", "n_features", "weight", "score", "rank")


def source_differences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distances between the sources of each language, and the terms that mark each source."""
    return divergence.source_divergence(read_table(spark, tables_dir, "documents"))

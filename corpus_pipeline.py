"""From raw documents to packed training sequences.

Each stage takes (spark, docs, tables_dir) and returns the documents it keeps, with their
columns; the last one returns the packed pieces.  ``run`` applies the stages to the
documents table, writing and rereading each result.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthbook.llm import decontamination, near_duplicates, packing, secrets, toxicity
from hearthbook.llm.tables import read_table, stored


def _same(left: str, right: str) -> Column:
    return F.col(left).eqNullSafe(F.col(right))


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents whose toxicity score is at least one half."""
    model = toxicity.fit_toxicity(docs, read_table(spark, tables_dir, "labels"))
    return toxicity.score_toxicity(docs, model, score="_score").where("_score < 0.5").select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies."""
    groups = near_duplicates.near_duplicate_groups(docs)
    firsts = groups.groupBy("component").agg(F.min(F.struct("doc_id", "content")).alias("first"))
    firsts = firsts.select(F.col("first.doc_id").alias("_id"), F.col("first.content").alias("_content"))
    keyed = docs.withColumn("_text", F.xxhash64(F.coalesce("text", F.lit(""))))
    kept = keyed.join(firsts, _same("doc_id", "_id") & (F.col("_text") == F.col("_content")), "left_semi")
    return kept.dropDuplicates(["doc_id", "_text"]).select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents of which at least one word in twenty comes from the benchmark."""
    keyed = docs.select(F.struct(*docs.columns).alias("_doc"), F.col("text"))
    found = decontamination.find_contamination(keyed, read_table(spark, tables_dir, "benchmark"))
    return found.where("not contaminated").select("_doc.*")


def mask_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace secrets that look live; every document stays."""
    keyed = docs.withColumn("_text", F.xxhash64(F.coalesce("text", F.lit(""))))
    found = secrets.find_secrets(keyed.select("doc_id", "source", "text", "_text"))
    live = (
        found.select(F.col("doc_id").alias("_id"), F.col("_text").alias("_content"), F.filter("secrets", lambda s: s["live"]).alias("_live"))
        .where(F.size("_live") > 0)
        .groupBy("_id", "_content").agg(F.first("_live").alias("_live"))
    )
    joined = keyed.join(live, _same("doc_id", "_id") & (F.col("_text") == F.col("_content")), "left")
    text = F.when(F.col("_live").isNull(), F.col("text")).otherwise(secrets.masked(F.col("text"), F.col("_live")))
    changed = joined.withColumn("text", text)
    if "n_chars" in docs.columns:
        changed = changed.withColumn("n_chars", F.when(F.col("_live").isNull(), F.col("n_chars")).otherwise(F.length("text")))
    return changed.select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pack what is left into training sequences of 2048 ids."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = packing.token_pieces(docs, tokenizer).withColumn("ids_crc32", F.crc32("ids"))
    return packing.pack_pieces(pieces.drop("ids"), ["doc_id", "start", "ids_crc32"])


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("secrets", mask_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table and return the packed pieces."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs

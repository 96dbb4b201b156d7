"""How far the sources of a corpus differ in their words, and which words make the difference.

Only terms found in enough documents of a language count.  They are found by refining
prefixes: the documents of every prefix of a few bytes are counted first, prefixes in too
few documents are discarded with all terms that begin so, and the rest are extended to
twice the length, until no longer term is left.  Rare terms, which are most of a large
vocabulary, are thus never shuffled one by one.

Every share is a whole number of billionths, so all results are exact.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hearthbook.llm.tables import stored
from hearthbook.llm.words import buffer_of, slices

# Every byte as it stands in a term: A-Z in lower case, and a space for other ASCII characters.
LETTERS = np.array([c | 32 if chr(c).isalpha() else 32 for c in range(128)] + list(range(128, 256)), np.uint8)
FIRST_PREFIX = 4
# Surviving prefixes are sent to tasks as a filter of this many bits (8 MB), whatever their number.
FILTER_BITS = 1 << 26
COUNTED = "lang string, source string, term binary, whole boolean, docs long, n long"


def _terms(texts: pa.Array, longer_than: int) -> tuple[np.ndarray, pa.DictionaryArray]:
    """Terms of more than ``longer_than`` bytes as a dictionary array, and the row that each is from."""
    data, offsets = buffer_of(texts)
    plain = pa.Array.from_buffers(pa.large_string(), len(offsets) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(LETTERS[data])])
    split = pc.ascii_split_whitespace(plain)
    rows, terms = pc.list_parent_indices(split), pc.list_flatten(split)
    kept = pc.greater(pc.binary_length(terms), longer_than)
    return rows.filter(kept).to_numpy(), terms.filter(kept).cast(pa.binary()).dictionary_encode()


def _distinct(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The different keys, and which of them each key is."""
    coded = pa.array(keys).dictionary_encode()
    return coded.dictionary.to_numpy(), coded.indices.to_numpy()


def _surviving(lang: np.ndarray, langs: list[bytes], term: np.ndarray, prefixes: pa.Array, bits: np.ndarray) -> np.ndarray:
    """Whether the filter holds the prefix of each (language, term)."""
    coded = prefixes.dictionary_encode()
    texts = coded.dictionary.to_pylist()
    found, which = _distinct(lang * len(texts) + coded.indices.to_numpy()[term])
    heads = [zlib.crc32(name + b"\n") for name in langs]
    at = np.fromiter((zlib.crc32(texts[k % len(texts)], heads[k // len(texts)]) for k in found.tolist()), np.int64, len(found)) % FILTER_BITS
    return ((bits[at >> 3] >> (at & 7).astype(np.uint8)) & 1).astype(bool)[which]


def _count_slice(part: pa.RecordBatch, length: int, before: int, bits: np.ndarray | None) -> pa.RecordBatch:
    """Documents and occurrences of the slice's terms of up to ``length`` bytes by language and
    source, and documents of the longer ones' prefixes by language; those of up to ``before`` bytes are done."""
    lang, source = part.column("lang").dictionary_encode(), part.column("source").dictionary_encode()
    lang_of, source_of = (c.indices.to_numpy().astype(np.int64) for c in (lang, source))
    row, words = _terms(part.column("text"), before)
    terms = words.dictionary
    size, number = pc.binary_length(terms).to_numpy(), max(len(terms), 1)
    pairs, which = _distinct(row.astype(np.int64) * number + words.indices.to_numpy())
    times = np.bincount(which, minlength=len(pairs))
    row, term = pairs // number, pairs % number
    if bits is not None:
        kept = _surviving(lang_of[row], lang.dictionary.cast(pa.binary()).to_pylist(), term, pc.binary_slice(terms, 0, before), bits)
        row, term, times = row[kept], term[kept], times[kept]

    whole = size[term] <= length
    groups, which = _distinct((lang_of[row[whole]] * len(source.dictionary) + source_of[row[whole]]) * number + term[whole])
    docs, n = np.bincount(which, minlength=len(groups)), np.bincount(which, times[whole], len(groups))
    group = groups // number
    done = [
        lang.dictionary.take(pa.array(group // len(source.dictionary))), source.dictionary.take(pa.array(group % len(source.dictionary))),
        terms.take(pa.array(groups % number)), pa.array(np.ones(len(groups), bool)), pa.array(docs), pa.array(n.astype(np.int64)),
    ]

    prefixes = pc.binary_slice(terms, 0, length).dictionary_encode()
    code, many = prefixes.indices.to_numpy(), max(len(prefixes.dictionary), 1)
    pairs, _ = _distinct(row[~whole] * many + code[term[~whole]])  # a document counts once for each prefix
    groups, which = _distinct(lang_of[pairs // many] * many + pairs % many)
    docs = pa.array(np.bincount(which, minlength=len(groups)))
    still = [
        lang.dictionary.take(pa.array(groups // many)), pa.nulls(len(groups), pa.string()),
        prefixes.dictionary.take(pa.array(groups % many)), pa.array(np.zeros(len(groups), bool)), docs, docs,
    ]
    return pa.RecordBatch.from_arrays(
        [pa.concat_arrays([a.cast(t), b.cast(t)]) for a, b, t in zip(done, still, (pa.string(), pa.string(), pa.binary(), pa.bool_(), pa.int64(), pa.int64()))],
        names=["lang", "source", "term", "whole", "docs", "n"],
    )


def _prefix_filter(prefixes: DataFrame) -> np.ndarray:
    """A bit for the checksum of every (lang, prefix); at most FILTER_BITS / 8 bytes reach the driver."""
    checksum = F.crc32(F.concat(F.encode(F.concat("lang", F.lit("\n")), "UTF-8"), "term"))
    place = (checksum % FILTER_BITS + 1).alias("place")
    blocks = prefixes.select(place).groupBy(F.expr("bitmap_bucket_number(place)").alias("block")).agg(
        F.expr("bitmap_construct_agg(bitmap_bit_position(place))").alias("bits")
    )
    bits = np.zeros(FILTER_BITS >> 3, np.uint8)
    for row in blocks.collect():
        found = np.frombuffer(row.bits, np.uint8)
        bits[(row.block - 1) * len(found) :][: len(found)] = found
    return bits


def frequent_terms(docs: DataFrame, least_docs: int = 10) -> DataFrame:
    """Occurrences n of each term by (lang, source), for terms in ``least_docs`` documents of the language.

    ``docs`` has lang, source and text, none of them null.  Terms are runs of letters, any
    non-ASCII character counting as one, with A-Z in lower case.
    """
    spark = docs.sparkSession
    found, bits, before, length = [], None, 0, FIRST_PREFIX
    while True:
        known = spark.sparkContext.broadcast(bits)

        def counted(batches: Iterator[pa.RecordBatch], length=length, before=before, known=known) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for part in slices(batch, "text"):
                    yield _count_slice(part, length, before, known.value)

        counts = docs.select("lang", "source", "text").mapInArrow(counted, COUNTED)
        counts = stored(counts.groupBy("lang", "source", "term", "whole").agg(F.sum("docs").alias("docs"), F.sum("n").alias("n")), "term-counts")
        whole = counts.where("whole")
        kept = whole.groupBy("lang", "term").agg(F.sum("docs").alias("docs")).where(F.col("docs") >= least_docs).select("lang", "term")
        found.append(whole.join(kept, ["lang", "term"]).select("lang", "source", F.col("term").cast("string").alias("term"), "n"))
        longer = counts.where(~F.col("whole") & (F.col("docs") >= least_docs))
        if longer.isEmpty():
            return reduce(DataFrame.unionAll, found)
        bits, before, length = _prefix_filter(longer), length, 2 * length


def _share(count: Column, total: Column, terms: Column) -> Column:
    """Smoothed share of a term in billionths, rounded down, plus one."""
    wide = "decimal(38,0)"
    parts = (F.lit(1_000_000_000).cast("decimal(10,0)") * (count + 2).cast("decimal(20,0)")).cast(wide)
    return F.call_function("div", parts, (total + 2 * terms).cast(wide)) + 1


def _gap(p: str, q: str) -> Column:
    return F.expr(f"({p} - {q}) * ({p} - {q}) div ({p} + {q})")


def source_divergence(docs: DataFrame, least_docs: int = 10, top: int = 10) -> DataFrame:
    """Compare the sources of each language by their shares of frequent terms.

    ``docs`` has lang, source and text; nulls are read as ''.  Columns: lang, source, part,
    item, value, rank.  In part 'pair' the item is another source of the language and the
    value its distance, summed over all frequent terms.  In part 'term' the items are the
    ``top`` terms more usual in the source than in its language.  rank counts from 1, largest
    value first, ties in byte order of the item.  A source without terms still takes part in
    pairs; a language without frequent terms has distance 0.  Empty ``docs`` give no rows.
    """
    docs = docs.select(*(F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")))
    counts = stored(frequent_terms(docs, least_docs), "frequent-terms")
    by_term = counts.groupBy("lang", "term").agg(F.sum("n").alias("lang_n"))
    by_lang = by_term.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("lang_n").alias("lang_total"))
    totals = counts.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    groups = stored(
        docs.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(by_lang, "lang", "left")
        .na.fill(0, ["total", "terms", "lang_total"])
        .withColumn("rest", F.when(F.col("terms") > 0, _share(F.lit(0), F.col("total"), F.col("terms")))),  # of a term that the source lacks
        "term-groups",
    )
    shares = stored(
        counts.join(groups, ["lang", "source"]).withColumn("p", _share(F.col("n"), F.col("total"), F.col("terms"))), "term-shares"
    )

    telling = (
        shares.join(by_term, ["lang", "term"])
        .withColumn("q", _share(F.col("lang_n"), F.col("lang_total"), F.col("terms")))
        .where("p > q")
        .select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), _gap("p", "q").alias("value"))
    )

    # A pair's distance is first taken as if no term occurred in either source, then corrected for
    # the terms of each source, and again for those in both.  Terms of one source that are equally
    # frequent are corrected together.
    left = groups.select("lang", F.col("source").alias("a"), F.col("rest").alias("rest_a"), "terms")
    right = groups.select("lang", F.col("source").alias("b"), F.col("rest").alias("rest_b"))
    pairs = left.join(right, "lang").where("a != b")
    neither = pairs.select("lang", "a", "b", F.coalesce(F.col("terms") * _gap("rest_a", "rest_b"), F.lit(0)).alias("value"))
    levels = shares.groupBy("lang", F.col("source").alias("a"), "p").agg(F.count("*").alias("many"))
    one = pairs.join(levels, ["lang", "a"]).withColumn("value", F.col("many") * (_gap("p", "rest_b") - _gap("rest_a", "rest_b")))
    first = shares.select("lang", "term", F.col("source").alias("a"), F.col("p").alias("p_a"), F.col("rest").alias("rest_a"))
    second = shares.select("lang", "term", F.col("source").alias("b"), F.col("p").alias("p_b"), F.col("rest").alias("rest_b"))
    both = first.join(second, ["lang", "term"]).where("a < b").withColumn(
        "value", _gap("p_a", "p_b") - _gap("p_a", "rest_b") - _gap("rest_a", "p_b") + _gap("rest_a", "rest_b")
    )
    parts = [neither, one, one.select("lang", F.col("b").alias("a"), F.col("a").alias("b"), "value"),
             both, both.select("lang", F.col("b").alias("a"), F.col("a").alias("b"), "value")]
    summed = reduce(DataFrame.unionAll, [p.select("lang", "a", "b", "value") for p in parts]).groupBy("lang", "a", "b").agg(F.sum("value").alias("value"))
    apart = summed.select("lang", F.col("a").alias("source"), F.lit("pair").alias("part"), F.col("b").alias("item"), "value")

    order = Window.partitionBy("lang", "source").orderBy(F.col("value").desc(), "item")
    rank = F.row_number().over(order)
    return telling.withColumn("rank", rank).where(F.col("rank") <= top).unionAll(apart.withColumn("rank", rank))

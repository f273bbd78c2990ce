"""Phrases of two to four words that stand together more often than their parts explain.

The counts come from a weighted de Bruijn graph of word sequences. Its edges are
the longest phrases, `LONGEST` words: each leads from its first words to its last
ones, so edges overlap in nodes. Every word begins exactly one edge, which is
shorter where the piece ends. Only edges are counted over the whole corpus: a
shorter phrase occurs as often as all edges that leave it, and the short ones at
the ends of pieces, together say. Where (nearly) all occurrences of a phrase run
on into one longer phrase, the path has no fork there, and the two are compacted
to the longer.

Most edges are rare and no part of any result. A first pass counts phrases by
their hashes alone. An edge is cut, like at the end of a piece, where its
beginning is surely too rare, which changes no count of a frequent phrase. What
the pass leaves is a bitmap of fixed size; false hits in it only cost time.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventmart.llm import texts as T
from eventmart.llm.bitmaps import frequent_bitmap, known
from eventmart.llm.scratch import stored

LONGEST = 4
LEAST = 30
#: Percent of a phrase's occurrences that lie in one longer phrase which then stands for both.
COMPACTED = 80
MOST = 2000
#: Parts in which a language's phrases are ranked before the best of them are ranked together.
_SHARES = 64

SEPARATORS = np.isin(np.arange(256), np.frombuffer(b".,;:!?\n\x0b\x0c\r", np.uint8))
WORDS = ~SEPARATORS & ~np.isin(np.arange(256), [0x20, 0x09])
_BASE = np.uint64(0x9E3779B97F4A7C15)


def _beginnings(part: T.Slice, langs: np.ndarray) -> tuple[T.Words, list[tuple[np.ndarray, np.ndarray]]]:
    """The words, and for 1 to `LONGEST` words the places from which a piece has so many on, with their joint hashes."""
    words = T.words(part, WORDS)
    breaks = np.concatenate([[0], np.cumsum(SEPARATORS[part.data])])
    follows = np.zeros(len(words.hash), bool)
    follows[:-1] = (words.row[1:] == words.row[:-1]) & (breaks[words.starts[1:]] == breaks[words.ends[:-1]])
    at, key = np.arange(len(words.hash)), T.mix(words.hash + langs[part.first:part.last][words.row])
    found = [(at, key)]
    for size in range(1, LONGEST):
        on = follows[at + size - 1]
        at = at[on]
        key = T.mix(key[on] * _BASE + words.hash[at + size])
        found.append((at, key))
    return words, found


def _lang_hashes(batch: pa.RecordBatch) -> np.ndarray:
    return batch.column("lang_hash").to_numpy().view(np.uint64)


def _phrase_hashes(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
    """The hashes of all phrases of each slice."""
    for part in T.slices(T.column(batch, "text")):
        yield np.concatenate([key for _, key in _beginnings(part, _lang_hashes(batch))[1]])


def _spans(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Byte spans as a string column."""
    ends = np.cumsum(sizes)
    at = np.repeat(starts - ends + sizes, sizes) + np.arange(ends[-1] if len(ends) else 0)
    offsets = np.concatenate([[0], ends]).astype(np.int64)
    return pa.LargeStringArray.from_buffers(len(sizes), pa.py_buffer(offsets), pa.py_buffer(data[at])).cast(pa.string())


def _edges(shared: Broadcast) -> Callable:
    """The edges of each slice with their counts; an empty phrase counts all words of a language."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bitmap = shared.value
        for batch in batches:
            langs = _lang_hashes(batch)
            for part in T.slices(T.column(batch, "text")):
                words, found = _beginnings(part, langs)
                n = len(words.hash)
                if not n:
                    continue
                size, edge = np.zeros(n, np.int64), np.zeros(n, np.uint64)
                for longer, (at, key) in enumerate(found):
                    on = (size[at] == longer) & known(bitmap, key)
                    size[at[on]] = longer + 1
                    edge[at[on]] = key[on]
                used = np.flatnonzero(size)
                _, first, counts = np.unique(edge[used], return_index=True, return_counts=True)
                first = used[first]
                # The words of the slice in lower case, one blank after each, so that a phrase is one span.
                length = words.ends - words.starts
                begin = np.concatenate([[0], np.cumsum(length + 1)])
                plain = np.full(begin[-1], 0x20, np.uint8)
                shift = np.repeat(words.starts - begin[:-1], length)
                to = np.arange(len(shift)) + np.repeat(np.arange(n), length)
                plain[to] = T.FOLD[part.data[to + shift]]
                spans = begin[first + size[first]] - begin[first] - 1
                _, lang_row, lang = np.unique(langs[part.first:part.last], return_index=True, return_inverse=True)
                total = np.bincount(lang, np.diff(words.bounds)).astype(np.int64)
                take, none = np.concatenate([words.row[first], lang_row]) + part.first, np.zeros(len(total), np.int64)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("lang").take(pa.array(take)),
                     _spans(plain, np.concatenate([begin[first], none]), np.concatenate([spans, none])),
                     pa.array(np.concatenate([counts, total]))], names=["lang", "phrase", "n"])

    return find


def phrase_counts(documents: DataFrame, text_col: str, lang_col: str, least: int) -> tuple[DataFrame, DataFrame]:
    """Occurrences of all phrases of up to `LONGEST` words that occur `least` times or more, and of all words, by language."""
    lang = F.coalesce(F.col(lang_col).cast("string"), F.lit("und"))
    source = documents.where(F.col(text_col).isNotNull()) \
        .select(F.col(text_col).alias("text"), lang.alias("lang"), F.xxhash64(lang).alias("lang_hash"))
    shared = source.sparkSession.sparkContext.broadcast(frequent_bitmap(source.select("text", "lang_hash"), _phrase_hashes, least))
    edges = source.mapInArrow(_edges(shared), "lang string, phrase string, n long").groupBy("lang", "phrase").agg(F.sum("n").alias("n"))
    # An edge passes through each of the shorter phrases it begins with.
    words = F.split("phrase", " ")
    beginnings = F.transform(F.sequence(F.lit(1), F.size(words)), lambda k: F.array_join(F.slice(words, 1, k), " "))
    counts = stored(edges.select("lang", F.explode(beginnings).alias("phrase"), "n").groupBy("lang", "phrase").agg(F.sum("n").alias("a"))
                    .where((F.col("a") >= least) | (F.col("phrase") == "")), "phrases")
    return counts.where("phrase <> ''"), counts.where("phrase = ''").select("lang", F.col("a").alias("n"))


def collocations(documents: DataFrame, text_col: str = "text", lang_col: str = "lang", least: int = LEAST,
                 most: int = MOST) -> DataFrame:
    """The `most` best phrases of every language: lang, rank, phrase, a, l, r, n and score.

    Words are what blanks and tabs part, with A-Z read as a-z; phrases do not
    reach over the signs . , ; : ! ? or line ends. a counts the phrase, l and r
    the two parts of its weakest cut (the first of equal ones), n all words of
    the language, and score is 2,000,000 a / (l + r), rounded down. Phrases occur
    at least `least` times, and none lies to `COMPACTED` percent in a longer one.
    Equal scores are ranked by a, then by the phrase.

    Null and empty texts have no words; a null language is `und`. Repeated rows
    count each time. An empty table gives no rows.
    """
    counts, totals = phrase_counts(documents, text_col, lang_col, least)
    words = F.split("phrase", " ")
    longer = counts.where(F.size(words) > 1)

    def part(first, size):
        return F.array_join(F.slice(words, first, size), " ")

    inner = F.flatten(F.transform(F.sequence(F.lit(2), F.size(words) - 1), lambda size: F.transform(
        F.sequence(F.lit(1), F.size(words) - size + 1), lambda first: part(first, size))))
    around = longer.where(F.size(words) > 2).select("lang", F.explode(inner).alias("phrase"), F.col("a").alias("longer")) \
        .groupBy("lang", "phrase").agg(F.max("longer").alias("longer"))
    kept = longer.join(around, ["lang", "phrase"], "left") \
        .where(F.col("longer").isNull() | (100 * F.col("longer") < COMPACTED * F.col("a"))).drop("longer")

    cuts = kept.select("*", F.explode(F.sequence(F.lit(1), F.size(words) - 1)).alias("k")) \
        .withColumn("left", part(F.lit(1), F.col("k"))).withColumn("right", part(F.col("k") + 1, F.size(words)))
    for side, name in (("left", "l"), ("right", "r")):
        cuts = cuts.join(counts.select("lang", F.col("phrase").alias(side), F.col("a").alias(name)), ["lang", side])
    # Decimals, as the product can pass 64 bits.
    score = F.expr("cast(2000000 as decimal(10,0)) * cast(a as decimal(19,0)) div cast(l + r as decimal(19,0))")
    scored = cuts.withColumn("score", score).groupBy("lang", "phrase", "a") \
        .agg(F.min(F.struct("score", "k", "l", "r")).alias("cut")).select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    share = F.pmod(F.xxhash64("phrase"), F.lit(_SHARES))
    for group in (["lang", share], ["lang"]):
        scored = scored.withColumn("rank", F.row_number().over(Window.partitionBy(*group).orderBy(*order))) \
            .where(F.col("rank") <= most)
    return scored.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def document_phrases(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The best phrases of the documents of every language."""
    return collocations(spark.read.parquet(f"{sf_dir}/documents.parquet"))

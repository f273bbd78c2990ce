"""Ranked search in reverse: the documents run past the index, not the queries.

The index holds the terms of the searched items: it is small, so it goes to the
tasks, and every document is read once, whole. A document's term counts run
through the index's posting lists and give its score for each item; each task
keeps the best documents of every item in bounded heaps, and the heaps are merged
at the end. Nothing of a document but its best scores is ever shuffled.

A first pass counts what the weights need: documents, terms, and in how many
documents each term of the index occurs.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Callable, Iterator
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventmart.llm import texts as T
from eventmart.llm.scratch import stored

BEST = 10
#: Postings (terms times items) of an index that goes to the tasks; more items make more indexes, searched in turn.
POSTINGS = 1 << 21
#: Scores held at a time while a slice of documents is scored.
CELLS = 1 << 22


class Index(NamedTuple):
    """The items' ids, their terms' sorted hashes, and for each term where its items stand in `postings`."""

    items: list[Any]
    terms: np.ndarray
    bounds: np.ndarray
    postings: np.ndarray


def _item_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The different terms of each item."""
    for batch in batches:
        for part in T.slices(T.column(batch, "text")):
            words = T.words(part)
            pairs = np.unique(np.column_stack([words.row.astype(np.uint64), words.hash]), axis=0)
            yield pa.RecordBatch.from_arrays(
                [batch.column("item").take(pa.array(pairs[:, 0].astype(np.int64) + part.first)),
                 pa.array(T.signed(np.ascontiguousarray(pairs[:, 1])))], names=["item", "term"])


def indexes(items: DataFrame, item_col: str, text_col: str, postings: int) -> Iterator[Index]:
    """Inverted indexes over all items, of about `postings` postings each."""
    source = items.where(F.col(item_col).isNotNull()).select(F.col(item_col).alias("item"), F.col(text_col).alias("text"))
    terms = stored(source.mapInArrow(_item_terms, f"item {source.schema['item'].dataType.simpleString()}, term long")
                   .distinct(), "item-terms")
    parts = -(-terms.count() // postings)
    for part in range(parts):
        own = terms.where(F.pmod(F.xxhash64("item"), F.lit(parts)) == part).orderBy("term", "item").toArrow()
        if own.num_rows:
            coded = own.column("item").combine_chunks().dictionary_encode()
            hashes = own.column("term").to_numpy().view(np.uint64)
            order = np.argsort(hashes, kind="stable")
            found, first = np.unique(hashes[order], return_index=True)
            yield Index(coded.dictionary.to_pylist(), found, np.append(first, len(order)),
                        coded.indices.to_numpy()[order].astype(np.int64))


def _known_terms(words: T.Words, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, term number and count of each indexed term in each text."""
    at = np.minimum(np.searchsorted(terms, words.hash), len(terms) - 1)
    hit = terms[at] == words.hash
    pairs, counts = np.unique(words.row[hit] * len(terms) + at[hit], return_counts=True)
    return pairs // len(terms), pairs % len(terms), counts


def _statistics(index: Broadcast) -> Callable:
    """How many texts hold each indexed term; term -1 counts texts with any term, -2 all terms."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = index.value.terms
        holders, texts, total = np.zeros(len(known), np.int64), 0, 0
        for batch in batches:
            for part in T.slices(T.column(batch, "text")):
                words = T.words(part)
                holders += np.bincount(_known_terms(words, known)[1], minlength=len(known))
                texts += int((np.diff(words.bounds) > 0).sum())
                total += len(words.hash)
        held = np.flatnonzero(holders)
        yield pa.RecordBatch.from_arrays([pa.array(np.append(held, [-1, -2])), pa.array(np.append(holders[held], [texts, total]))],
                                         names=["term", "n"])

    return count


def term_weight(texts: int, holders: int) -> int:
    """A term's weight: the rarer, the greater."""
    return math.floor(1000 * math.log((2 * texts + 2) / (2 * holders + 1)))


class Heaps:
    """The `best` documents of each item seen so far; of equal scores the smaller id is the better one."""

    def __init__(self, items: int, best: int):
        self.best = best
        self.heaps: list[list[tuple[int, int]]] = [[] for _ in range(items)]
        self.least = np.ones(items)

    def add(self, item: int, score: int, doc: int) -> None:
        heap = self.heaps[item]
        if len(heap) < self.best:
            heapq.heappush(heap, (score, -doc))
        else:
            heapq.heappushpop(heap, (score, -doc))
        if len(heap) == self.best:
            self.least[item] = heap[0][0]


def _searching(index: Broadcast, weights: np.ndarray, texts: int, total: int, best: int) -> Callable:
    """The best documents of each item among a task's documents."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = index.value
        items, sizes = len(known.items), np.diff(known.bounds)
        heaps = Heaps(items, best)
        for batch in batches:
            ids = batch.column("id").to_numpy()
            for part in T.slices(T.column(batch, "text"), rows=max(1, CELLS // items)):
                words = T.words(part)
                row, term, count = _known_terms(words, known.terms)
                # Python's whole numbers, as the product outgrows 64 bits in a very large corpus.
                length = np.array([10 + 90 * n * texts // max(total, 1) for n in np.diff(words.bounds).tolist()], np.int64)
                gain = weights[term] * (1_000_000_000 * count // (1000 * count + 8 * length[row]))
                # Each count runs through its term's posting list.
                many = sizes[term]
                place = np.repeat(known.bounds[:-1][term] - np.cumsum(many) + many, many) + np.arange(many.sum())
                cell = np.repeat(row * items, many) + known.postings[place]
                # Sums stay whole: they are far below 2**53.
                scores = np.bincount(cell, np.repeat(gain, many), (part.last - part.first) * items).reshape(-1, items)
                for doc, item in np.argwhere(scores >= heaps.least).tolist():
                    if scores[doc, item] >= heaps.least[item]:
                        heaps.add(item, int(scores[doc, item]), int(ids[part.first + doc]))
        found = [(item, score, -doc) for item, heap in enumerate(heaps.heaps) for score, doc in heap]
        item, score, doc = np.array(found, np.int64).reshape(-1, 3).T
        yield pa.RecordBatch.from_arrays([pa.array(item), pa.array(score), pa.array(doc)], names=["item", "score", "doc"])

    return search


def best_documents(documents: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   item_col: str = "item_id", item_text_col: str = "text", best: int = BEST) -> DataFrame:
    """The `best` documents of each item: the item's id, rank, the document's id, score.

    Terms are runs of letters, digits and characters beyond ASCII, with A-Z read
    as a-z. Scores are whole numbers and add up over the item's different terms
    (a saturating count, lowered in long documents, times the term's weight).
    Equal scores are ranked by the smaller id. Documents without a common term
    are not returned, so an item may have fewer rows, or none.

    Null texts have no terms. Rows that share an item id are one item; rows
    that share a document id are ranked each. Items without an id are left out;
    documents without one count in the weights but are not ranked. An empty
    table on either side gives no rows. Terms are compared by 64-bit hashes.
    """
    spark = documents.sparkSession
    source = documents.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    kind = items.schema[item_col].dataType
    columns = f"{item_col} {kind.simpleString()}, rank int, {id_col} long, score long"
    out = spark.createDataFrame([], columns)
    for index in indexes(items, item_col, item_text_col, POSTINGS):
        shared = spark.sparkContext.broadcast(index)
        counted = {r.term: r.n for r in source.select("text").mapInArrow(_statistics(shared), "term long, n long")
                   .groupBy("term").agg(F.sum("n").alias("n")).collect()}
        texts, total = counted.get(-1, 0), counted.get(-2, 0)
        weights = np.array([term_weight(texts, counted.get(t, 0)) for t in range(len(index.terms))], np.int64)
        found = source.where("id is not null") \
            .mapInArrow(_searching(shared, weights, texts, total, best), "item long, score long, doc long")
        order = Window.partitionBy("item").orderBy(F.desc("score"), "doc")
        ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)
        names = spark.createDataFrame(list(enumerate(index.items)), f"item long, {item_col} {kind.simpleString()}")
        out = out.unionByName(ranked.join(names, "item").select(item_col, "rank", F.col("doc").alias(id_col), "score"))
    return out


def benchmark_search(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return best_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))

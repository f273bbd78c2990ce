"""Finds documents that contain benchmark passages, and removes them from training data.

Words are runs of letters, digits and characters beyond ASCII, with A-Z read
as a-z. A window is `window` consecutive words of a benchmark item; an item
with fewer words, but not none, is one window. A document word inside any
occurrence of a window is hit.

The windows travel to the executors as a broadcast hash set, and every
possible hit is verified word by word. The set's size is bounded: a benchmark
with more than `WINDOWS_PER_PASS` windows is split into several sets, which
the same scan of the documents applies one after another.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.broadcast import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventmart.llm import texts as T

WINDOW = 10
WINDOWS_PER_PASS = 1_000_000

_WORD = re.compile(rb"[0-9a-z\x80-\xFF]+")


def normal_words(text: bytes) -> list[bytes]:
    """The words of a UTF-8 text, as windows compare them."""
    return _WORD.findall(text.lower())


class WindowSet:
    """Windows of some benchmark items: their hashes, and their words and owners for verification."""

    def __init__(self, windows: dict[bytes, set[str]]):
        by_length: dict[int, list[bytes]] = {}
        for window in windows:
            by_length.setdefault(window.count(b" ") + 1, []).append(window)
        self.hashes: dict[int, np.ndarray] = {}
        for length, known in by_length.items():
            column = pa.array([w.decode() for w in known], pa.large_string())
            hashes = np.concatenate([_windows(T.words(part), length)[1] for part in T.slices(column)])
            self.hashes[length] = np.unique(hashes)
        self.owners = windows
        self.seen = {length: _high_bits(h) for length, h in self.hashes.items()}

    def hits(self, part: T.Slice, words: T.Words) -> tuple[np.ndarray, dict[int, set[str]]]:
        """Which words lie in an occurrence of a window, and the items found in each row."""
        edge = np.zeros(len(words.hash) + 1, np.int64)
        items: dict[int, set[str]] = {}
        for length, known in self.hashes.items():
            at, hashes = _windows(words, length)
            maybe = self.seen[length][(hashes >> np.uint64(44)).astype(np.int64)]
            at, hashes = at[maybe], hashes[maybe]
            at = at[known[np.minimum(np.searchsorted(known, hashes), len(known) - 1)] == hashes]
            for i in at.tolist():
                span = part.data[words.starts[i]:words.ends[i + length - 1]].tobytes()
                if owners := self.owners.get(b" ".join(normal_words(span))):
                    edge[i] += 1
                    edge[i + length] -= 1
                    items.setdefault(int(words.row[i]), set()).update(owners)
        return np.cumsum(edge[:-1]) > 0, items


def _high_bits(hashes: np.ndarray) -> np.ndarray:
    """A small table of the hashes' first 20 bits, which rules out most windows cheaply."""
    table = np.zeros(1 << 20, bool)
    table[(hashes >> np.uint64(44)).astype(np.int64)] = True
    return table


def _windows(words: T.Words, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The first word of every run of `length` words within a row, and the run's hash."""
    n = len(words.hash) - length + 1
    if n <= 0:
        return np.empty(0, np.int64), np.empty(0, np.uint64)
    out = np.zeros(n, np.uint64)
    for i in range(length):
        out = out * np.uint64(0x9E3779B97F4A7C15) + words.hash[i:n + i]
    at = np.flatnonzero(words.row[:n] == words.row[length - 1:])
    return at, T.mix(out[at])


def window_sets(spark: SparkSession, benchmark: DataFrame, item_col: str, text_col: str,
                window: int, per_pass: int) -> list[Broadcast]:
    """The benchmark's windows as broadcast sets of about `per_pass` windows each.

    Items without an id are ignored; rows that repeat an id are one item.
    """
    sets, found = [], {}
    rows = benchmark.where(F.col(item_col).isNotNull()).select(F.col(item_col).cast("string"), text_col)
    for item, text in rows.toLocalIterator():
        words = normal_words((text or "").encode())
        for i in range(max(1, len(words) - window + 1) if words else 0):
            found.setdefault(b" ".join(words[i:i + window]), set()).add(item)
        if len(found) >= per_pass:
            sets.append(spark.sparkContext.broadcast(WindowSet(found)))
            found = {}
    if found or not sets:
        sets.append(spark.sparkContext.broadcast(WindowSet(found)))
    return sets


def find_contamination(documents: DataFrame, benchmark: DataFrame, id_col: str = "doc_id",
                       text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text",
                       window: int = WINDOW, per_pass: int = WINDOWS_PER_PASS) -> DataFrame:
    """One row per document: id, n_words, n_hit, and items, the sorted ids of the items found.

    Null and empty documents have no words. Rows that share an id are reported
    one by one. An empty benchmark hits nothing.
    """
    sets = window_sets(documents.sparkSession, benchmark, item_col, item_text_col, window, per_pass)
    out = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"),
                           F.lit(None).cast("binary").alias("hit"),
                           F.array().cast("array<string>").alias("items"),
                           F.lit(0).cast("long").alias("n_words"), F.lit(0).cast("long").alias("n_hit"))
    for known in sets:
        out = out.mapInArrow(_marking(known, known is sets[-1]), out.schema)
    return out.select(F.col("id").alias(id_col), "n_words", "n_hit", "items")


def _marking(known: Broadcast, last: bool) -> Callable:
    """Adds one set's hits to those found so far; the last set needs neither text nor marks after it."""

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            before, items = batch.column("hit").to_pylist(), batch.column("items").to_pylist()
            n_words, n_hit, marks = [], [], []
            for part in T.slices(T.column(batch, "text")):
                words = T.words(part)
                hit, found = known.value.hits(part, words)
                for row in range(part.last - part.first):
                    at = part.first + row
                    own = hit[words.bounds[row]:words.bounds[row + 1]]
                    if before[at] is not None:
                        own = own | np.unpackbits(np.frombuffer(before[at], np.uint8), count=len(own)).astype(bool)
                    n_words.append(len(own))
                    n_hit.append(int(np.count_nonzero(own)))
                    marks.append(None if last else np.packbits(own).tobytes())
                    if row in found:
                        items[at] = sorted(found[row].union(items[at]))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.nulls(len(batch), pa.string()) if last else batch.column("text"),
                 pa.array(marks, pa.binary()), pa.array(items, pa.list_(pa.string())),
                 pa.array(n_words, pa.int64()), pa.array(n_hit, pa.int64())],
                names=["id", "text", "hit", "items", "n_words", "n_hit"])

    return mark


def drop_contaminated(documents: DataFrame, benchmark: DataFrame, text_col: str = "text",
                      item_col: str = "item_id", item_text_col: str = "text",
                      window: int = WINDOW, per_pass: int = WINDOWS_PER_PASS) -> DataFrame:
    """The documents that hold no window of any benchmark item, all columns unchanged."""
    for known in window_sets(documents.sparkSession, benchmark, item_col, item_text_col, window, per_pass):
        documents = documents.mapInArrow(_clean_rows(known, text_col), documents.schema)
    return documents


def _clean_rows(known: Broadcast, text_col: str) -> Callable:
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            clean = np.ones(len(batch), bool)
            for part in T.slices(T.column(batch, text_col)):
                found = known.value.hits(part, T.words(part))[1]
                clean[[part.first + row for row in found]] = False
            yield batch.filter(pa.array(clean))

    return keep


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's words, hit words and found items, against the benchmark table."""
    found = find_contamination(spark.read.parquet(f"{sf_dir}/documents.parquet"),
                               spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))

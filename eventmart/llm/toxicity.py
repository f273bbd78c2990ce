"""Toxicity scores from a learned lexicon, with misspellings and quotations told apart.

Labelled documents show which words speak for toxicity. These terms form a
trie. A word of a text counts fully if it is a term, and less if it is one
edit away from one: a Levenshtein automaton of the word walks the trie and
finds such terms. Each find is weighted by the words and signs around it:
quotation marks and verbs of reporting make it a citation, words of address
make it an attack. A logistic curve turns a text's sums into a score.

At most `SAMPLE` labelled rows are used, chosen by a hash of their id: one
half of them yields the lexicon, the other half fits the curve. The lexicon
keeps at most `TERMS` terms, which bounds the broadcast model.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.broadcast import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventmart.llm import texts as T
from eventmart.llm.scratch import stored

SAMPLE = 40_000
TERMS = 4000
SHORTEST = 5
WINDOW_BYTES = 60

_WORDS = T.byte_set((0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF))
_QUOTES = re.compile("[\"“”„«»]")
_REPORTS = re.compile(r"\b(said|says|wrote|quote[ds]?|called|cited|dit|sagte|dijo)\b", re.IGNORECASE)
_ADDRESS = re.compile(r"\b(you|your|you're|u|tu|toi|vous|du|dich|ihr|usted|eres)\b", re.IGNORECASE)


class Lexicon:
    """Weighted terms in a trie, and the means to find words one edit away."""

    def __init__(self, weights: dict[str, float], misspelt: dict[str, float] | None = None):
        self.weights, self.misspelt = weights, misspelt or {}
        self.trie: dict = {}
        for term in weights:
            node = self.trie
            for letter in term:
                node = node.setdefault(letter, {})
            node[""] = term
        self.exact = _hash_set(list(weights))
        # Words one edit apart become equal when each loses one letter, or the longer one does.
        self.reduced = _hash_set([t[:i] + t[i + 1:] for t in weights if len(t) >= SHORTEST for i in range(len(t) + 1)])
        self.found: dict[str, float] = {}

    def weight(self, word: str) -> tuple[float, float]:
        """The weight of a word as a term, and as a misspelt term."""
        if word in self.weights:
            return self.weights[word], 0.0
        if len(word) < SHORTEST:
            return 0.0, 0.0
        if word not in self.found:
            if len(self.found) > 200_000:
                self.found.clear()
            self.found[word] = max((self.misspelt.get(t, self.weights[t]) for t in self.similar(word)), default=0.0)
        return 0.0, self.found[word]

    def similar(self, word: str, edits: int = 1) -> list[str]:
        """Terms at most `edits` edits from the word.

        The word's automaton is in several states at once: how many of its
        letters are used up, and by how many edits. A state without edits left
        only follows its own next letter, so most branches are never entered.
        """
        terms, todo = [], [(self.trie, {(0, 0)})]
        while todo:
            node, states = todo.pop()
            term = node.get("")
            if term and len(term) >= SHORTEST and any(len(word) - i + used <= edits for i, used in states):
                terms.append(term)
            free = any(used < edits for _, used in states)
            for letter in node if free else {word[i] for i, _ in states if i < len(word)} & node.keys():
                after = {(i + skipped + 1, used + skipped) for i, used in states for skipped in range(edits - used + 1)
                         if word[i + skipped:i + skipped + 1] == letter}
                for i, used in states:
                    for skipped in range(edits - used):
                        after |= {(i + skipped, used + skipped + 1), (i + skipped + 1, used + skipped + 1)}
                after = {(i, used) for i, used in after if i <= len(word)}
                if letter and after:
                    todo.append((node[letter], after))
        return terms

    def finds(self, part: T.Slice) -> Iterator[tuple[int, int, int, float, float]]:
        """Row, byte range, and weights as a term and as a misspelt one, of each word that has any."""
        words = T.words(part, _WORDS)
        for i in np.flatnonzero(_within(self.exact, words.hash) | self.resembling(part, words)).tolist():
            start, end = int(words.starts[i]), int(words.ends[i])
            exact, misspelt = self.weight(part.data[start:end].tobytes().decode(errors="replace").lower())
            if exact or misspelt:
                yield int(words.row[i]), start, end, exact, misspelt

    def resembling(self, part: T.Slice, words: T.Words) -> np.ndarray:
        """Words that may be one edit from a term; this spares all others the walk. Each different word is tried once."""
        _, first_seen, same = np.unique(words.hash, return_index=True, return_inverse=True)
        likely = _within(self.reduced, words.hash[first_seen])
        long = np.flatnonzero((words.ends - words.starts)[first_seen] >= SHORTEST)
        starts, ends = words.starts[first_seen[long]], words.ends[first_seen[long]]
        letters = np.flatnonzero((part.data & 0xC0) != 0x80)
        first, last = np.searchsorted(letters, starts), np.searchsorted(letters, ends)
        hashes = T.prefix_hashes(part.data)
        letters = np.append(letters, len(part.data))
        for i in range(int((last - first).max(initial=0))):
            left = first + i < last
            long, starts, ends, first, last = (x[left] for x in (long, starts, ends, first, last))
            near = _within(self.reduced, hashes(starts, ends, letters[first + i], letters[first + i + 1]))
            likely[long[near]] = True
        return likely[same]


def _hash_set(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Sorted hashes, and a table of their first bits that rules out most others cheaply."""
    raw = [w.encode() for w in words]
    ends = np.cumsum([0, *(len(w) for w in raw)])
    hashes = np.unique(T.span_hashes(np.frombuffer(b"".join(raw), np.uint8), ends[:-1], ends[1:]))
    seen = np.zeros(1 << 20, bool)
    seen[(hashes >> np.uint64(44)).astype(np.int64)] = True
    return hashes, seen


def _within(known: tuple[np.ndarray, np.ndarray], hashes: np.ndarray) -> np.ndarray:
    found = known[1][(hashes >> np.uint64(44)).astype(np.int64)]
    at = np.flatnonzero(found)
    if len(at):
        found[at] = known[0][np.minimum(np.searchsorted(known[0], hashes[at]), len(known[0]) - 1)] == hashes[at]
    return found


def context(before: str, after: str) -> float:
    """How much a find counts, given the text around it: 1 by itself, less in a quotation, more in an address."""
    around = f"{before} {after}"
    quoted = bool(_QUOTES.search(before)) and bool(_QUOTES.search(after))
    factor = 0.3 if quoted else 1.0
    if _REPORTS.search(around):
        factor *= 0.5 if quoted else 0.8
    return factor * (1.2 if not quoted and _ADDRESS.search(around) else 1.0)


def _features(texts: pa.Array, lexicon: Lexicon) -> np.ndarray:
    """Per text: a constant, the sum of its finds, the strongest find, and the sum set against its length."""
    out = np.zeros((len(texts), 4))
    out[:, 0] = 1
    for part in T.slices(texts):
        for row, start, end, exact, misspelt in lexicon.finds(part):
            low, high = part.bounds[row], part.bounds[row + 1]
            factor = context(part.data[max(low, start - WINDOW_BYTES):start].tobytes().decode(errors="ignore"),
                             part.data[end:min(high, end + WINDOW_BYTES)].tobytes().decode(errors="ignore"))
            own = out[part.first + row]
            own[1] += factor * max(exact, misspelt)
            own[2] = max(own[2], factor * max(exact, misspelt))
        size = np.sqrt(np.maximum(np.diff(part.bounds), 1) / 1000 + 0.2)
        out[part.first:part.last, 3] = np.log1p(out[part.first:part.last, 1] / size)
    out[:, 1] = np.log1p(out[:, 1])
    return out


def _fit(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Logistic regression by Newton's method, with a light penalty on the weights."""
    w, penalty = np.zeros(x.shape[1]), np.diag([1e-6] + [0.5] * (x.shape[1] - 1))
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve(x.T @ (x * (p * (1 - p))[:, None]) + penalty + 1e-9 * np.eye(len(w)),
                               x.T @ (y - p) - penalty @ w)
        w = w + step
    return w


def _term_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many documents of each label hold a word, batch by batch."""
    for batch in batches:
        counts: dict[str, list[int]] = {}
        for text, label in zip(batch.column("text").to_pylist(), batch.column("label").to_pylist()):
            for word in set(re.findall(r"[^\W\d_]+", (text or "").lower())):
                counts.setdefault(word, [0, 0])[label] += 1
        yield pa.RecordBatch.from_arrays(
            [pa.array(counts, pa.string()), *(pa.array([c[i] for c in counts.values()], pa.int64()) for i in (0, 1))],
            names=["word", "clean", "toxic"])


def _x_log_x(x: Column) -> Column:
    return F.when(x > 0, x * F.log(x)).otherwise(0.0)


def _neighbours(lexicon: Broadcast) -> Callable:
    """For each word, the terms at most one edit away with the word's own counts."""

    def pair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for part in T.slices(T.column(batch, "word")):
                likely = np.unique(T.words(part, _WORDS).row[lexicon.value.resembling(part, T.words(part, _WORDS))])
                for row in (likely + part.first).tolist():
                    clean, toxic = batch.column("clean")[row].as_py(), batch.column("toxic")[row].as_py()
                    found += [(t, clean, toxic) for t in lexicon.value.similar(batch.column("word")[row].as_py())]
            names, clean, toxic = zip(*found) if found else ((), (), ())
            yield pa.RecordBatch.from_arrays([pa.array(names, pa.string()), pa.array(clean, pa.int64()),
                                              pa.array(toxic, pa.int64())], names=["term", "clean", "toxic"])

    return pair


def learn(documents: DataFrame, labels: DataFrame, label_col: str, id_col: str = "doc_id", text_col: str = "text",
          sample: int = SAMPLE, terms: int = TERMS) -> tuple[Lexicon, np.ndarray]:
    """A lexicon and the weights of the curve. Labels other than 0 and 1 are ignored."""
    known = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label")) \
        .where("id is not null and label in (0, 1)").dropDuplicates(["id"]) \
        .orderBy(F.xxhash64("id"), "id").limit(sample)
    rows = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(F.broadcast(known), "id")
    half = F.xxhash64("id", F.lit("half")) % 2 == 0
    totals = {r["label"]: r["count"] for r in rows.where(half).groupBy("label").count().collect()}
    clean, toxic = (totals.get(i, 0) for i in (0, 1))
    counts = rows.where(half).select("text", "label") \
        .mapInArrow(_term_counts, "word string, clean long, toxic long").groupBy("word") \
        .agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    counts = stored(counts, "toxicity-words")

    def odds(toxic_with, clean_with):
        return F.log((toxic_with + 0.5) / (toxic + 1)) - F.log((clean_with + 0.5) / (clean + 1))

    # The likelihood ratio of each word must be one that chance alone would not reach for any word of the vocabulary.
    toxic_with, clean_with = F.col("toxic"), F.col("clean")
    sure = 2 * (_x_log_x(toxic_with) + _x_log_x(clean_with) + _x_log_x(toxic - toxic_with)
                + _x_log_x(clean - clean_with) - _x_log_x(toxic_with + clean_with)
                - _x_log_x(toxic + clean - toxic_with - clean_with)
                - _x_log_x(F.lit(toxic)) - _x_log_x(F.lit(clean)) + _x_log_x(F.lit(toxic + clean)))
    best = counts.withColumn("sure", sure).withColumn("odds", odds(toxic_with, clean_with)) \
        .where((F.col("odds") > 0) & (F.col("sure") > 2 * math.log(max(counts.count(), 2)))) \
        .select("word", "odds").orderBy(F.desc("sure"), "word").limit(terms).collect()
    lexicon = Lexicon({r["word"]: r["odds"] for r in best})
    # What a misspelling is worth shows in how clean documents use the words one edit from a term.
    near = documents.sparkSession.sparkContext.broadcast(lexicon)
    neighbours = counts.mapInArrow(_neighbours(near), "term string, clean long, toxic long") \
        .groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    pooled = neighbours.select("term", odds(F.col("toxic"), F.col("clean")).alias("odds")).collect()
    lexicon = Lexicon(lexicon.weights, {r["term"]: max(r["odds"], 0.0) for r in pooled})
    shared = documents.sparkSession.sparkContext.broadcast(lexicon)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _features(T.column(batch, "text"), shared.value)
            yield pa.RecordBatch.from_arrays([pa.array(list(x), pa.list_(pa.float64())), batch.column("label")],
                                             names=["x", "label"])

    seen = rows.where(~half).select("text", "label").mapInArrow(measure, "x array<double>, label int").toPandas()
    if seen["label"].nunique() < 2:
        return lexicon, np.array([-4.0, 1.0, 0.5, 0.0])
    return lexicon, _fit(np.stack(seen["x"]), seen["label"].to_numpy(float))


def score_texts(documents: DataFrame, model: tuple[Lexicon, np.ndarray], id_col: str = "doc_id",
                text_col: str = "text") -> DataFrame:
    """One row per document: its id and a score from 0 to 1. Null and empty texts score as texts without finds."""
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lexicon, weights = shared.value
        for batch in batches:
            x = _features(T.column(batch, "text"), lexicon)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(1 / (1 + np.exp(-np.clip(x @ weights, -30, 30))))], names=["id", "score"])

    source = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return source.mapInArrow(score, f"id {source.schema['id'].dataType.simpleString()}, score double") \
        .withColumnRenamed("id", id_col)


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every document's toxicity, learning from the four fifths that are not held out."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").where(~held_out)
    scored = score_texts(documents, learn(documents, labels, "toxic"))
    return scored.select("doc_id", held_out.alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))

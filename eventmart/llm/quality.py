"""Quality classification by nearest-neighbour voting among labelled documents.

A text becomes a vector of character-pair counts and of how often it repeats a
word at once, weighted by how few labelled documents share an entry, and is projected onto the leading latent
directions of the labelled sample. Every document is compared with every
labelled vector in blocked matrix products, and the nearest ones vote for
their labels with their cosine similarity.

The labelled sample is bounded: at most `SAMPLE` rows, half of each label,
chosen by a hash of their id. That bounds the broadcast model too.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventmart.llm import texts as T

SAMPLE = 3000
DIRECTIONS = 64
NEIGHBOURS = 15
BLOCK_ROWS = 1024
#: Rows whose characters are counted at a time, as the counts take far more memory than the features.
COUNTED_ROWS = 128

#: 64 character classes: a-z, A-Z as one, digits as one, each ASCII sign, white space, others.
_CLASSES = np.full(256, 63, np.int64)
_CLASSES[0x61:0x7B] = np.arange(26)
_CLASSES[0x41:0x5B] = 26
_CLASSES[0x30:0x3A] = 27
_CLASSES[[0x20, 0x0A]] = 28, 29
_CLASSES[[*range(0x21, 0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x7F)]] = np.arange(30, 62)
_CLASSES[0x80:] = 62
PAIRS = 64 * 64
#: Besides the pairs: which share of the words repeats the word before, in eight steps.
FEATURES = PAIRS + 8


def features(part: T.Slice) -> np.ndarray:
    """Logarithmic counts of each row's character pairs; its repetitiveness weighs as much as all of them."""
    rows = part.last - part.first
    out = np.zeros((rows, FEATURES), np.float32)
    for first in range(0, rows, COUNTED_ROWS):
        bounds = part.bounds[first:first + COUNTED_ROWS + 1]
        own = T.Slice(first, first + len(bounds) - 1, part.data[bounds[0]:bounds[-1]], bounds - bounds[0])
        if len(own.data):
            _count(own, out[own.first:own.last])
    return out


def _count(part: T.Slice, out: np.ndarray) -> None:
    """Fill in the features of a few rows."""
    rows = len(out)
    classes = _CLASSES[part.data]
    row = np.repeat(np.arange(rows), np.diff(part.bounds))
    pair = row[:-1] * PAIRS + classes[:-1] * 64 + classes[1:]
    pair = pair[row[:-1] == row[1:]]
    out[:, :PAIRS] = np.log1p(np.bincount(pair, minlength=rows * PAIRS)).reshape(rows, PAIRS)
    words = T.words(part)
    again = np.zeros(len(words.hash), np.int64)
    again[1:] = (words.hash[1:] == words.hash[:-1]) & (words.row[1:] == words.row[:-1])
    share = T.row_sums(again, words.bounds) / np.maximum(np.diff(words.bounds), 1)
    step = np.minimum(np.ceil(share * 16), 7).astype(np.int64)
    out[np.arange(rows), PAIRS + step] = np.linalg.norm(out, axis=1)


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9)


class NeighbourModel:
    """Labelled documents in latent space. The sample is weighted in place, so that it is held once."""

    def __init__(self, sample: np.ndarray, labels: np.ndarray, directions: int, neighbours: int):
        self.neighbours, self.labels = min(neighbours, len(labels)), labels.astype(np.float32)
        self.weights = np.log((1 + len(sample)) / (1 + np.count_nonzero(sample, axis=0))).astype(np.float32) + 0.1
        for first in range(0, len(sample), COUNTED_ROWS):
            block = sample[first:first + COUNTED_ROWS]
            block[:] = _unit(block * self.weights)
        # Block power iteration finds the leading right singular vectors.
        basis = np.random.default_rng(7).standard_normal((sample.shape[1], directions)).astype(np.float32)
        for _ in range(8):
            basis = np.linalg.qr(sample.T @ (sample @ basis))[0]
        self.basis = basis
        self.vectors = _unit(sample @ basis)

    def score(self, rows: np.ndarray) -> np.ndarray:
        """The share of the nearest neighbours' similarity that speaks for label 1."""
        cosine = _unit(_unit(rows * self.weights) @ self.basis) @ self.vectors.T
        nearest = np.argpartition(cosine, -self.neighbours, axis=1)[:, -self.neighbours:]
        weight = np.maximum(np.take_along_axis(cosine, nearest, axis=1), 1e-6) ** 8
        return (weight * self.labels[nearest]).sum(axis=1) / weight.sum(axis=1)


def learn(documents: DataFrame, labels: DataFrame, label_col: str, id_col: str = "doc_id",
          text_col: str = "text", sample: int = SAMPLE, directions: int = DIRECTIONS,
          neighbours: int = NEIGHBOURS) -> NeighbourModel | None:
    """A model from at most `sample` labelled documents; None if none of them has a label of 0 or 1."""
    known = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label")) \
        .where("id is not null").dropDuplicates(["id"])
    chosen = [known.where(F.col("label") == value).orderBy(F.xxhash64("id"), "id").limit(sample // 2)
              for value in (0, 1)]
    rows = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")) \
        .join(F.broadcast(chosen[0].union(chosen[1])), "id").select("text", "label") \
        .mapInArrow(_labelled_features, "features binary, label int").limit(2 * sample).toArrow()
    if not len(rows):
        return None
    matrix = np.empty((len(rows), FEATURES), np.float32)
    for i, own in enumerate(rows.column("features")):
        matrix[i] = np.frombuffer(own.as_buffer(), np.float16)
    return NeighbourModel(matrix, rows["label"].to_numpy(), directions, neighbours)


def _labelled_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in T.slices(T.column(batch, "text"), rows=BLOCK_ROWS):
            rows = [x.tobytes() for x in features(part).astype(np.float16)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(rows, pa.binary()), batch.column("label").slice(part.first, len(rows))],
                names=["features", "label"])


def score_texts(documents: DataFrame, model: NeighbourModel | None, text_col: str = "text",
                score_col: str = "score") -> DataFrame:
    """The documents with a score from 0 to 1 in place of their text.

    Null and empty texts count as alike and score 0. Without a model every text
    scores 0.5. A column that is named like the score gives way to it.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)
    documents = documents.drop(score_col)
    others = [c for c in documents.columns if c != text_col]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in others), pa.array(_scores(batch, text_col, shared.value))],
                names=[*others, score_col])

    kept = documents.select(*others, F.lit(0.0).alias(score_col)).schema
    return documents.mapInArrow(score, kept)


def _scores(batch: pa.RecordBatch, text_col: str, model: NeighbourModel | None) -> np.ndarray:
    out = np.full(len(batch), 0.5)
    if model is not None:
        for part in T.slices(T.column(batch, text_col), rows=BLOCK_ROWS):
            scores = model.score(features(part))
            out[part.first:part.last] = np.where(np.diff(part.bounds) > 0, scores, 0.0)
    return out


def keep_good(documents: DataFrame, model: NeighbourModel | None, text_col: str = "text",
              least: float = 0.5) -> DataFrame:
    """The documents that score at least `least`, all columns unchanged."""
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(_scores(batch, text_col, shared.value) >= least))

    return documents.mapInArrow(keep, documents.schema)


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every document's quality, learning from the two thirds that are not held out."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").where(~held_out)
    scored = score_texts(documents, learn(documents, labels, "quality"))
    return scored.select("doc_id", held_out.alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))

"""Language identification by rank-order profiles of letter n-grams.

A language's profile lists its `PROFILE` most frequent n-grams by rank. An
n-gram is a letter with its two neighbours, in UTF-8 bytes, with A-Z read as
a-z and word ends as blanks. A document's own most frequent n-grams are
compared with each profile: an n-gram adds the distance between its two
ranks, or the longest possible one where the profile lacks it. The language
with the least sum wins.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventmart.llm import texts as T

PROFILE = 400
UNKNOWN = "und"

#: Whatever is no letter parts words and reads as a blank.
_FOLDED = np.where(T.byte_set((0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF)), T.FOLD, 0x20).astype(np.uint64)
_MOST = (1 << 24) - 1
_MASK = (1 << 64) - 1


def gram_counts(part: T.Slice) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct n-grams of each row and their counts, in order of row and n-gram."""
    x = _FOLDED[part.data]
    if not len(x):
        return np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.int64)
    before, after = np.empty_like(x), np.empty_like(x)
    before[1:], after[:-1] = x[:-1], x[1:]
    inner = part.bounds[:-1][np.diff(part.bounds) > 0]
    before[inner], after[np.append(inner[1:], len(x)) - 1] = 0x20, 0x20
    row = np.repeat(np.arange(len(part.bounds) - 1, dtype=np.uint64), np.diff(part.bounds))
    keys = (row << np.uint64(24) | before << np.uint64(16) | x << np.uint64(8) | after)[x != 0x20]
    keys.sort()
    first = np.flatnonzero(np.diff(keys, prepend=np.uint64(_MASK)))
    counts = np.diff(first, append=len(keys))
    keys = keys[first].astype(np.int64)
    return keys >> 24, keys & 0xFFFFFF, counts


def ranked_grams(part: T.Slice, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The `k` most frequent n-grams of each row: row, n-gram and rank from 0.

    Ties go to the smaller n-gram, so equal texts always rank alike.
    """
    row, gram, count = gram_counts(part)
    key = row.astype(np.uint64) << np.uint64(48) \
        | (_MOST - np.minimum(count, _MOST)).astype(np.uint64) << np.uint64(24) | gram.astype(np.uint64)
    key.sort()
    rank = np.arange(len(row)) - np.searchsorted(row, row)
    top = rank < k
    return row[top], (key[top] & np.uint64(0xFFFFFF)).astype(np.int64), rank[top]


def learn_profiles(documents: DataFrame, lang_col: str = "lang", text_col: str = "text",
                   size: int = PROFILE) -> DataFrame:
    """Each language's most frequent n-grams: lang, gram, rank. Rows without a language are ignored.

    Tasks count n-grams per batch, so a language that holds most rows still
    sends only its distinct n-grams.
    """
    source = documents.where(F.col(lang_col).isNotNull()) \
        .select(F.col(lang_col).cast("string").alias("lang"), F.col(text_col).alias("text"))
    counts = source.mapInArrow(_count_by_language, "lang string, gram long, n long") \
        .groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    best = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    return counts.withColumn("rank", F.row_number().over(best) - 1) \
        .where(F.col("rank") < size).select("lang", "gram", "rank")


def _count_by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        names = batch.column("lang").dictionary_encode()
        code = names.indices.to_numpy()
        for part in T.slices(T.column(batch, "text")):
            row, gram, n = gram_counts(part)
            keys = code[part.first:part.last].astype(np.int64)[row] << 32 | gram
            keys, at = np.unique(keys, return_inverse=True)
            yield pa.RecordBatch.from_arrays(
                [names.dictionary.take(pa.array(keys >> 32)), pa.array(keys & 0xFFFFFFFF),
                 pa.array(np.bincount(at, n, len(keys)).astype(np.int64))], names=["lang", "gram", "n"])


class Profiles:
    """Profiles as one table: the rank of each n-gram in every language."""

    def __init__(self, rows: list[tuple[str, int, int]], size: int):
        self.size = size
        self.names = sorted({lang for lang, _, _ in rows})
        self.grams = np.array(sorted({gram for _, gram, _ in rows}), np.int64)
        self.ranks = np.full((len(self.grams) + 1, len(self.names)), -1, np.int64)
        place = {name: i for i, name in enumerate(self.names)}
        for lang, gram, rank in rows:
            self.ranks[np.searchsorted(self.grams, gram), place[lang]] = rank

    def distances(self, part: T.Slice) -> tuple[np.ndarray, np.ndarray]:
        """Out-of-place distance of each row to each language, and the largest it could be."""
        row, gram, rank = ranked_grams(part, self.size)
        at = np.searchsorted(self.grams, gram)
        known = at < len(self.grams)
        known[known] = self.grams[at[known]] == gram[known]
        theirs = self.ranks[np.where(known, at, len(self.grams))]
        apart = np.where(theirs < 0, self.size, np.abs(theirs - rank[:, None]))
        bounds = np.searchsorted(row, np.arange(part.last - part.first + 1))
        sums = np.stack([T.row_sums(x, bounds) for x in apart.T], axis=1)
        return sums, np.diff(bounds) * self.size


def identify(documents: DataFrame, profiles: DataFrame, id_col: str = "doc_id", text_col: str = "text",
             size: int = PROFILE) -> DataFrame:
    """The language of every row: id, lang_pred, and score, one minus the relative distance.

    Texts without a letter, null and empty ones included, get `und` and 0.
    Profiles hold at most `size` rows per language and are broadcast.
    """
    rows = [tuple(r) for r in profiles.collect()]
    known = documents.sparkSession.sparkContext.broadcast(Profiles(rows, size))

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = T.column(batch, "text")
            names, scores = [], []
            for part in T.slices(texts):
                if not known.value.names:
                    names += [UNKNOWN] * (part.last - part.first)
                    scores += [0.0] * (part.last - part.first)
                    continue
                sums, most = known.value.distances(part)
                best = sums.argmin(axis=1)
                score = 1 - sums[np.arange(len(best)), best] / np.maximum(most, 1)
                for i, (b, s) in enumerate(zip(best.tolist(), score.tolist())):
                    letters = any(map(str.isalpha, texts[part.first + i].as_py()))
                    names.append(known.value.names[b] if letters else UNKNOWN)
                    scores.append(s if letters else 0.0)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(names, pa.string()), pa.array(scores, pa.float64())],
                names=["id", "lang_pred", "score"])

    source = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = source.schema["id"].dataType.simpleString()
    return source.mapInArrow(predict, f"id {kind}, lang_pred string, score double") \
        .withColumnRenamed("id", id_col)


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict every document's language from profiles of the four fifths that are not held out."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    profiles = learn_profiles(documents.where(~held_out))
    return identify(documents, profiles).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")

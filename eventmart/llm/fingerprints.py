"""Document fingerprints that tell how much two versions of a text share.

A text is cut into paragraph digests: one for each line, with long lines cut
further after words that their own hash picks, and after `LONGEST` words at
the latest, so that an edit changes only the digests around it. The digests go into an invertible Bloom lookup table:
each is added to three cells that hold a count, a sum of digests and a sum of
check values. Subtracting the tables of two texts cancels what they share,
and peeling cells that hold a single digest recovers the rest. Where a table
is too small for the difference, both are built again with twice the cells.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventmart.llm import texts as T

CELLS = 24
LONGEST = 8
RUN_CHARS = 2 << 20

_EXACT = np.arange(256)


def paragraphs(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The paragraph digests of all texts, and where each text's digests begin and end.

    A digest also counts how often its paragraph came before in the text, so
    repeated paragraphs stay apart.
    """
    column = pa.array(texts, pa.large_string())
    part = next(T.slices(column, size=1 << 62, rows=len(texts)))
    found = T.words(part)
    lines = np.concatenate([[0], np.cumsum(part.data == 0x0A)])
    cut = np.zeros(len(found.starts), bool)
    cut[1:] = (found.hash[:-1] & np.uint64(3) == 0) | (lines[found.starts[1:]] != lines[found.ends[:-1]])
    cut[found.bounds[:-1][np.diff(found.bounds) > 0]] = True
    place = np.arange(len(cut))
    cut |= (place - np.maximum.accumulate(np.where(cut, place, 0))) % LONGEST == 0
    cut[found.bounds[:-1][np.diff(found.bounds) > 0]] = False  # what comes before the first word belongs to it
    starts = np.union1d(part.bounds[:-1][np.diff(part.bounds) > 0], found.starts[cut])
    row = np.searchsorted(part.bounds, starts, "right") - 1
    digests = T.span_hashes(part.data, starts, np.append(starts[1:], len(part.data))[:len(starts)], _EXACT)
    order = np.lexsort((digests, row))
    same = np.concatenate([[False], (np.diff(digests[order]) == 0) & (np.diff(row[order]) == 0)])[:len(order)]
    first = np.maximum.accumulate(np.where(same, 0, np.arange(len(order))))
    nth = np.empty(len(order), np.uint64)
    nth[order] = np.arange(len(order)) - first
    return T.mix(digests + nth), np.searchsorted(row, np.arange(len(texts) + 1))


class Sketches:
    """Invertible Bloom lookup tables of several texts, all with the same number of cells."""

    def __init__(self, row: np.ndarray, digests: np.ndarray, rows: int, cells: int, sign: np.ndarray | None = None):
        self.rows, self.cells = rows, cells
        self.count = np.zeros(rows * cells, np.int64)
        self.digest = np.zeros(rows * cells, np.uint64)
        self.check = np.zeros(rows * cells, np.uint64)
        self.add(row, digests, np.ones(len(row), np.int64) if sign is None else sign)

    def add(self, row: np.ndarray, digests: np.ndarray, sign: np.ndarray) -> None:
        factor, check = sign.astype(np.uint64), T.mix(digests ^ np.uint64(0x5DEECE66D))
        third = self.cells // 3
        for i in range(3):
            spread = T.mix(digests + np.uint64(self.cells * 4 + i))
            at = row * self.cells + i * third + (spread % np.uint64(third)).astype(np.int64)
            np.add.at(self.count, at, sign)
            np.add.at(self.digest, at, digests * factor)
            np.add.at(self.check, at, check * factor)

    def peel(self) -> tuple[np.ndarray, np.ndarray]:
        """How many digests each row gives up, and whether that empties its table."""
        found = np.zeros(self.rows, np.int64)
        while True:
            at = np.flatnonzero(np.abs(self.count) == 1)
            sign = self.count[at]
            digests = self.digest[at] * sign.astype(np.uint64)
            pure = T.mix(digests ^ np.uint64(0x5DEECE66D)) * sign.astype(np.uint64) == self.check[at]
            at, sign, digests = at[pure] // self.cells, sign[pure], digests[pure]
            if not len(at):
                left = (self.count != 0) | (self.digest != 0) | (self.check != 0)
                return found, ~left.reshape(self.rows, self.cells).any(axis=1)
            order = np.lexsort((digests, at))
            new = np.ones(len(order), bool)
            new[1:] = (np.diff(digests[order]) != 0) | (np.diff(at[order]) != 0)
            pick = order[new]
            found += np.bincount(at[pick], minlength=self.rows)
            self.add(at[pick], digests[pick], -sign[pick])

    def text(self, row: int) -> str:
        """One table as a string."""
        own = slice(row * self.cells, (row + 1) * self.cells)
        return base64.b64encode(self.count[own].astype(np.int32).tobytes() + self.digest[own].tobytes()
                                + self.check[own].astype(np.uint32).tobytes()).decode()


def _rows_of(bounds: np.ndarray) -> np.ndarray:
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def likeness(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray], cells: int = CELLS) -> np.ndarray:
    """The share of paragraphs that the texts in `a` and `b` have in common, row by row.

    Two texts without paragraphs are alike.
    """
    (mine, my_bounds), (theirs, their_bounds) = a, b
    row = np.concatenate([_rows_of(my_bounds), _rows_of(their_bounds)])
    digests, sign = np.concatenate([mine, theirs]), np.repeat([1, -1], [len(mine), len(theirs)])
    total = np.diff(my_bounds) + np.diff(their_bounds)
    differing, open_rows = np.zeros(len(total), np.int64), np.arange(len(total))
    while len(open_rows):
        found, done = Sketches(row, digests, len(open_rows), cells, sign).peel()
        differing[open_rows[done]] = found[done]
        again = ~done
        keep, place = again[row], np.cumsum(again) - 1
        row, digests, sign = place[row[keep]], digests[keep], sign[keep]
        open_rows, cells = open_rows[again], cells * 2
    shared = (total - differing) / 2
    return np.where(total > 0, shared / np.maximum(total - shared, 1), 1.0)


def edited(text: str, following: str) -> str:
    """The text with its second half replaced by as much of the beginning of the following one."""
    half = len(text) // 2
    return text[:len(text) - half] + following[:half]


def _in_order(documents: DataFrame, tasks: int) -> DataFrame:
    """Rows by falling id in ranges of ids, each followed by the first rows of the next range.

    Columns: target (the range), guard (true for the rows that only end a range), id, text.
    """
    rows = documents.withColumn("place", F.col("id").cast("double"))
    cuts = rows.agg(F.percentile_approx("place", [i / tasks for i in range(1, tasks)], 10_000)).first()[0] \
        if tasks > 1 else None
    splits = [-np.inf, *sorted(set(cuts or [])), np.inf]
    if len(splits) < 3:
        splits.insert(1, 0.0)
    rows = Bucketizer(splits=splits, inputCol="place", outputCol="range", handleInvalid="keep").transform(rows)
    # Rows without an id come last and make a range of their own, numbered below the others.
    rows = rows.withColumn("range", F.when(F.col("id").isNull(), -1).otherwise(F.col("range").cast("int")))
    firsts = sorted(rows.groupBy("range").agg(F.max("id").alias("first_id")).collect(), reverse=True)
    before = [(r["range"], r["first_id"], firsts[i - 1]["range"]) for i, r in enumerate(firsts)]
    kind = documents.schema["id"].dataType.simpleString()
    ends = documents.sparkSession.createDataFrame(before, f"range int, first_id {kind}, before int")
    targets = F.when(F.col("id").eqNullSafe(F.col("first_id")), F.array(
        F.struct(F.col("range").alias("target"), F.lit(False).alias("guard")),
        F.struct(F.col("before").alias("target"), F.lit(True).alias("guard")))
    ).otherwise(F.array(F.struct(F.col("range").alias("target"), F.lit(False).alias("guard"))))
    return rows.join(F.broadcast(ends), "range").select(F.inline(targets), "id", "text") \
        .repartition(tasks, "target").sortWithinPartitions("target", "guard", F.desc_nulls_last("id"), "text")


def fingerprint(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                cells: int = CELLS) -> DataFrame:
    """Fingerprints of every text and of an edited version, and how alike they are.

    The edited version has the second half replaced by the beginning of the
    next document, by falling id; after the last comes the first. Ids are
    numbers. Null texts read as empty ones. Rows that share an id follow each
    other in order of their text; rows without an id come last.
    """
    spark = documents.sparkSession
    source = documents.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    if source.isEmpty():
        ordered = source.select(F.lit(0).alias("target"), F.lit(False).alias("guard"), "id", "text")
    else:
        ordered = _in_order(source, int(spark.conf.get("spark.sql.shuffle.partitions")))
    kind = source.schema["id"].dataType.simpleString()
    return ordered.mapInArrow(_comparing(cells), f"id {kind}, n_chars long, edited_sha256 string, fingerprint string, "
                              "edited_fingerprint string, near_edited double, near_next double") \
        .withColumnRenamed("id", id_col)


def _comparing(cells: int) -> Callable:
    """Compares each text with its edited version and its successor, a bounded run of texts at a time."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, texts, size = [], [], 0
        for batch in batches:
            kind = batch.column("id").type
            guards, new_ids = batch.column("guard").to_pylist(), batch.column("id").to_pylist()
            for guard, new_id, text in zip(guards, new_ids, batch.column("text").to_pylist()):
                if guard and not ids:
                    continue
                texts.append(text)
                size += len(text)
                if guard or size > RUN_CHARS and ids:
                    yield _compared(pa.array(ids, kind), texts, cells)
                    ids, texts, size = ([], [], 0) if guard else ([], [text], len(text))
                if not guard:
                    ids.append(new_id)

    return compare


def _compared(ids: pa.Array, texts: list[str], cells: int) -> pa.RecordBatch:
    """Results for all texts but the last, which only follows the others."""
    n = len(ids)
    versions = [edited(a, b) for a, b in zip(texts, texts[1:])]
    digests, bounds = paragraphs(texts)
    new, new_bounds = paragraphs(versions)
    mine = digests[:bounds[n]], bounds[:n + 1]
    following = digests[bounds[1]:], bounds[1:] - bounds[1]
    tables = Sketches(_rows_of(mine[1]), mine[0], n, cells)
    new_tables = Sketches(_rows_of(new_bounds), new, n, cells)
    return pa.RecordBatch.from_arrays(
        [ids, pa.array([len(t) for t in texts[:n]], pa.int64()),
         pa.array([hashlib.sha256(t.encode()).hexdigest() for t in versions]),
         pa.array([tables.text(i) for i in range(n)]), pa.array([new_tables.text(i) for i in range(n)]),
         pa.array(likeness(mine, (new, new_bounds), cells)), pa.array(likeness(mine, following, cells))],
        names=["id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"])


def document_fingerprints(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprint every document and its edited version."""
    return fingerprint(spark.read.parquet(f"{sf_dir}/documents.parquet"))

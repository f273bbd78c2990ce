"""Near-duplicate documents: all pairs whose word shingles have a Jaccard similarity of 0.8 or more.

Texts with the same words form a class, which takes part once. Each class has
`BANDS` times `ROWS` MinHash values. Classes that agree in a whole band are
candidates: at a similarity of 0.8 a pair agrees in none with a probability of
5 in 100,000. Candidates are compared a few values at a time, and a pair is
dropped once it is improbable, given its matches, that it reaches the
threshold. The shingles of the rest are compared exactly.

Large buckets are split into blocks, and pairs of blocks are compared in
separate tasks. Pairs stay inside these tasks: what leaves them is one row for
each class, with the number of its links and a class it is connected to.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventmart.llm import texts as T
from eventmart.llm.components import components
from eventmart.llm.groups import whole_groups
from eventmart.llm.scratch import stored

SHINGLE = 5
THRESHOLD = 0.8
TOLERANCE = 1e-4
BANDS, ROWS = 25, 5
STEP = 25
BLOCK = 512

_RANDOM = np.random.default_rng(5)
_SALTS = _RANDOM.integers(0, 1 << 32, BANDS * ROWS, dtype=np.uint32)
_FACTORS = _RANDOM.integers(0, 1 << 31, BANDS * ROWS, dtype=np.uint32) * np.uint32(2) + np.uint32(1)


def minhashes(part: T.Slice) -> tuple[list[bytes | None], np.ndarray]:
    """For each row the digest of its words, None if it has none, and 16 bits of each MinHash value."""
    words = T.words(part)
    shingles, bounds = T.shingles(words, SHINGLE)
    some = np.flatnonzero(np.diff(bounds))
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    values = np.zeros((len(bounds) - 1, BANDS * ROWS), np.uint16)
    for i in range(BANDS * ROWS if len(some) else 0):
        least = np.minimum.reduceat((short ^ _SALTS[i]) * _FACTORS[i], bounds[some])
        values[some, i] = T.mix(least.astype(np.uint64)).astype(np.uint16)
    return digests(words), values


def digests(words: T.Words) -> list[bytes | None]:
    """A 16-byte digest of each row's sequence of words; None for rows without words."""
    place = np.arange(len(words.hash)) - words.bounds[:-1][words.row]
    halves = [T.row_sums(T.mix(words.hash + T.mix(place.astype(np.uint64) * np.uint64(2) + np.uint64(i))), words.bounds)
              for i in (0, 1)]
    raw = np.stack(halves, axis=1).tobytes()
    return [raw[i * 16:i * 16 + 16] if n else None for i, n in enumerate(np.diff(words.bounds).tolist())]


def band_keys(values: np.ndarray) -> np.ndarray:
    """One key for each row and band."""
    keys = np.zeros((len(values), BANDS), np.uint64)
    for i in range(ROWS):
        keys = T.mix(keys + values[:, i::ROWS].astype(np.uint64) + np.uint64(1))
    return T.signed(T.mix(keys + np.arange(BANDS, dtype=np.uint64)))


def fewest_matches(seen: int, threshold: float = THRESHOLD, tolerance: float = TOLERANCE) -> int:
    """Fewer matches than this among `seen` MinHash values make the threshold improbable.

    With every similarity equally likely beforehand, the similarity has a beta
    distribution, whose upper tail is a binomial sum.
    """
    tail = 0.0
    for matches in range(seen + 1):
        tail += comb(seen + 1, matches) * threshold ** matches * (1 - threshold) ** (seen + 1 - matches)
        if tail >= tolerance:
            return matches
    return seen


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in T.slices(T.column(batch, "text")):
            keys, values = minhashes(part)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").slice(part.first, len(keys)), pa.array(keys, pa.binary()),
                 pa.array([v.tobytes() for v in values], pa.binary()), pa.array(list(band_keys(values)))],
                names=["id", "key", "minhashes", "bands"])


def _candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Members of probable pairs: their number in the group, and the numbers of their later partners."""
    for table in whole_groups(batches, "task", 4096):
        task, side, band = (table.column(c).to_numpy() for c in ("task", "side", "band"))
        values = np.frombuffer(b"".join(table.column("minhashes").to_pylist()), np.uint16).reshape(len(task), -1)
        left, right = [], []
        a, apart = np.arange(len(task)), 0
        while len(a):
            apart += 1
            a = a[a + apart < len(task)]
            a = a[task[a] == task[a + apart]]
            # Two blocks are compared with each other; each is compared within itself elsewhere.
            pick = a[(side[a] == 0) | (side[a] != side[a + apart])]
            for seen in range(STEP, BANDS * ROWS + 1, STEP):
                matches = np.count_nonzero(values[pick, :seen] == values[pick + apart, :seen], axis=1)
                pick = pick[matches >= fewest_matches(seen)]
            # A pair belongs to the first band in which it agrees, so it is counted once.
            agree = (values[pick] == values[pick + apart]).reshape(-1, BANDS, ROWS).all(axis=2)
            pick = pick[agree.argmax(axis=1) == band[pick]]
            left.append(pick)
            right.append(pick + apart)
        if not left:
            continue
        left, right = np.concatenate(left), np.concatenate(right)
        order = np.argsort(left, kind="stable")
        left, right = left[order], right[order]
        members = np.unique(np.concatenate([left, right]))
        bounds = np.searchsorted(left, np.append(members, len(task)))
        yield pa.RecordBatch.from_arrays(
            [pa.array(task[members]), table.column("key").combine_chunks().take(pa.array(members)),
             pa.array(members), pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(right))],
            names=["task", "key", "nth", "partners"])


def shared_shingles(sets: list[np.ndarray]) -> np.ndarray:
    """How many shingles each pair of sets has in common."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, which, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    common = counts > 1
    place, owner = (np.cumsum(common) - 1)[which[common[which]]], owner[common[which]]
    out, width = np.zeros((len(sets), len(sets)), np.float32), 1 << 13
    order = np.argsort(place, kind="stable")
    place, owner = place[order], owner[order]
    for low in range(0, int(common.sum()), width):
        first, last = np.searchsorted(place, [low, low + width])
        there = np.zeros((len(sets), min(width, int(common.sum()) - low)), np.float32)
        there[owner[first:last], place[first:last] - low] = 1
        out += there @ there.T
    return out


def _links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Exact comparison: for each class its linked documents, and the least class it is connected to here."""
    for table in whole_groups(batches, "task"):
        task = table.column("task").to_numpy()
        for low, high in zip(cuts := [0, *(np.flatnonzero(np.diff(task)) + 1)], [*cuts[1:], len(task)]):
            group = table.slice(low, high - low)
            texts, keys = T.column(group, "text"), group.column("key").to_pylist()
            sets, same = [], []
            for part in T.slices(texts):
                words = T.words(part)
                found, bounds = T.shingles(words, SHINGLE)
                sets += [np.unique(found[a:b]) for a, b in zip(bounds, bounds[1:])]
                same += digests(words)
            # Another text under the same id is not the one that was a candidate.
            real = [i for i, key in enumerate(keys) if same[i] == key]
            keys, sets = [keys[i] for i in real], [sets[i] for i in real]
            nth, partners = (group.column(c).take(pa.array(real, pa.int64())) for c in ("nth", "partners"))
            count = group.column("n").to_numpy()[real]
            place = {number: i for i, number in enumerate(nth.to_pylist())}
            pairs = [(i, place[p]) for i, own in enumerate(partners.to_pylist()) for p in own if p in place]
            if not pairs:
                continue
            a, b = np.array(pairs).T
            size, both = np.array([len(s) for s in sets]), shared_shingles(sets)[a, b]
            alike = both >= THRESHOLD * (size[a] + size[b] - both) - 1e-6
            a, b = np.concatenate([a[alike], b[alike]]), np.concatenate([b[alike], a[alike]])
            if not len(a):
                continue
            linked = np.bincount(a, count[b], len(keys)).astype(np.int64)
            by_rank = sorted(range(len(keys)), key=keys.__getitem__)
            root = np.empty(len(keys), np.int64)
            root[by_rank] = np.arange(len(keys))
            while True:
                least = root.copy()
                np.minimum.at(least, a, root[b])
                if (least == root).all():
                    break
                root = least
            some = np.flatnonzero(linked)
            yield pa.RecordBatch.from_arrays(
                [pa.array([keys[i] for i in some], pa.binary()), pa.array(linked[some]),
                 pa.array([keys[by_rank[root[i]]] for i in some], pa.binary())], names=["key", "linked", "root"])


def similar_documents(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: id, class_id and n_links.

    `n_links` counts the other documents that are at least 0.8 alike, copies
    included. `class_id` is the smallest id among all documents connected by
    such links. Null texts and texts without words are like no other: they
    have their own id as class and no links. Texts shorter than a shingle are
    one shingle. Rows that repeat an id count as documents of their own.
    """
    source = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = source.schema["id"].dataType.simpleString()
    sketches = stored(source.mapInArrow(_sketch, f"id {kind}, key binary, minhashes binary, bands array<long>"),
                      "minhashes")
    classes = stored(sketches.where("key is not null").groupBy("key").agg(
        F.min("id").alias("id"), F.count("*").alias("n"), F.first("minhashes").alias("minhashes"),
        F.first("bands").alias("bands")), "classes")

    banded = classes.select("key", F.posexplode("bands").alias("band", "bucket"))
    sizes = banded.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1")
    members = banded.join(sizes, "bucket").withColumn("blocks", F.ceil(F.col("size") / BLOCK).cast("int")) \
        .withColumn("own", F.pmod(F.hash("key"), "blocks")) \
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))) \
        .select("key", "band", F.when(F.col("own") == F.col("other"), 0)
                .when(F.col("own") < F.col("other"), 1).otherwise(2).alias("side"),
                F.xxhash64("bucket", F.least("own", "other"), F.greatest("own", "other")).alias("task"))
    candidates = stored(
        members.join(classes.select("key", "minhashes"), "key").repartition("task")
        .sortWithinPartitions("task", "side", "key")
        .mapInArrow(_candidates, "task long, key binary, nth long, partners array<long>"), "candidates")

    wanted = candidates.join(classes.select("key", "id", "n"), "key")
    texts = source.join(wanted.select("id").distinct(), source["id"].eqNullSafe(wanted["id"]), "left_semi")
    links = stored(
        wanted.join(texts.withColumnRenamed("id", "text_id"), F.col("id").eqNullSafe(F.col("text_id")))
        .select("task", "key", "nth", "partners", "n", "text").repartition("task").sortWithinPartitions("task", "nth")
        .mapInArrow(_links, "key binary, linked long, root binary"), "links")

    roots = components(links.select(F.col("key").alias("a"), F.col("root").alias("b")))
    nodes = classes.select("key", "id", "n") \
        .join(links.groupBy("key").agg(F.sum("linked").alias("linked")), "key", "left") \
        .join(roots.withColumnRenamed("node", "key"), "key", "left") \
        .where("n > 1 or linked is not null").withColumn("root", F.coalesce("root", "key"))
    firsts = nodes.groupBy("root").agg(F.min("id").alias("class_id"))
    nodes = nodes.join(firsts, "root").select("key", "class_id", (F.coalesce("linked", F.lit(0)) + F.col("n") - 1)
                                              .alias("n_links"))
    return sketches.select("id", "key").join(nodes, "key", "left").select(
        F.col("id").alias(id_col), F.coalesce("class_id", "id").alias("class_id"),
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"))


def keep_one_of_each(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The document with the smallest id of each group of near duplicates, all columns unchanged.

    Rows that repeat both id and text are kept once.
    """
    kept = similar_documents(documents, id_col, text_col).where(F.col("class_id").eqNullSafe(F.col(id_col))) \
        .select(F.col(id_col).alias("_kept")).distinct()
    return documents.join(kept, F.col(id_col).eqNullSafe(F.col("_kept")), "left_semi") \
        .withColumn("_text", F.xxhash64(text_col)).dropDuplicates([id_col, "_text"]).drop("_text")


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's group of near duplicates and its number of links."""
    return similar_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"))

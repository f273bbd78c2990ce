"""Near copies among embedding vectors: groups of the same label whose cosine is high.

For unit vectors a high cosine is a short distance, and random projections keep
short distances short. `TABLES` of quantised projections therefore put near
copies into one bucket at least once (Euclidean p-stable hashing). What meets in
a bucket is compared by a 64-bit sketch of projection signs, which rules chance
meetings out; what is left forms small candidate groups, and within these every
pair is compared by its exact cosine.

Only ids, bucket keys and sketches are shuffled once per table; a vector itself
moves once, to its candidate group. Equal vectors are compared as one.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventmart.llm import texts as T
from eventmart.llm.components import components
from eventmart.llm.groups import whole_groups
from eventmart.llm.scratch import stored

LEAST_COSINE = 0.98
#: Width of a projection's cells. Projections of a unit vector spread by 1.
WIDTH = 2.0
#: A pair at exactly the least cosine misses every common bucket with this probability.
MISS = 1e-4
#: How many unlike vectors may share a bucket on average.
CROWD = 16
#: Vectors from which the number of projections is chosen; it decides the speed, not the result.
SAMPLE = 2048
#: Sketches of near copies differ in at most so many of 64 bits (a pair at 0.98 in 4 on average).
SKETCH_BITS = 14
#: Different vectors of a group that one task compares with each other.
BLOCK = 4096


def collision(width: float, distance: np.ndarray) -> np.ndarray:
    """The probability that one quantised Gaussian projection puts two points so far apart into one cell."""
    ratio = width / np.maximum(distance, 1e-9)
    beyond = np.array([math.erfc(r / math.sqrt(2)) for r in np.atleast_1d(ratio)])
    return 1 - beyond - np.sqrt(2 / np.pi) / ratio * (1 - np.exp(-ratio * ratio / 2))


def hash_shape(sample: np.ndarray, rows: int, least: float) -> tuple[int, int]:
    """Projections a table and tables, for `rows` vectors that lie like the unit vectors of `sample`."""
    near = math.sqrt(2 - 2 * least)
    cosines = (sample @ sample.T)[np.triu_indices(len(sample), 1)]
    far = np.sqrt(np.maximum(2 - 2 * np.quantile(cosines, np.linspace(0, 1, 1001)), 0)) if len(cosines) else np.ones(1)
    apart = collision(WIDTH, far[far > 3 * near]) if (far > 3 * near).any() else np.zeros(1)
    projections = 4
    while rows * np.mean(apart ** projections) > CROWD and projections < 64:
        projections += 1
    together = float(collision(WIDTH, np.array([near]))[0]) ** projections
    return projections, math.ceil(math.log(MISS) / math.log1p(-together))


def unit_vectors(vectors: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The row numbers and the unit vectors, in double precision, of each length that a list column holds."""
    sizes = vectors.value_lengths().to_numpy()
    for size in np.unique(sizes).tolist():
        at = np.flatnonzero(sizes == size)
        values = vectors.take(pa.array(at)).flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, size)
        # Divided by the largest value first, so that squares neither vanish nor overflow.
        values = values / np.abs(values).max(1, keepdims=True)
        yield at, values / np.linalg.norm(values, axis=1, keepdims=True)


def _bucket_rows(projections: int, tables: int, centre: dict[int, np.ndarray]) -> Callable:
    """Key and sketch of each vector in each table; equal vectors of a batch stand under the first one's key."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        planes: dict[int, tuple] = {}
        for batch in batches:
            ids, labels = batch.column("id"), batch.column("label").to_numpy().view(np.uint64)
            for at, unit in unit_vectors(batch.column("vector")):
                size = unit.shape[1]
                if size not in planes:
                    random = np.random.default_rng(size)
                    planes[size] = (random.standard_normal((size, tables * projections)),
                                    random.uniform(0, WIDTH, tables * projections),
                                    random.standard_normal((size, 64)),
                                    random.integers(1, 1 << 63, tables * projections, dtype=np.uint64) | np.uint64(1))
                project, shift, signs, mixers = planes[size]
                own = np.ascontiguousarray(np.column_stack([unit.view(np.uint64), labels[at]]))
                _, first, same = np.unique(own.view(np.dtype((np.void, own.strides[0]))).ravel(),
                                           return_index=True, return_inverse=True)
                same = same.ravel()
                cells = np.floor((unit[first] @ project + shift) / WIDTH).astype(np.int64).view(np.uint64) * mixers
                keys = T.mix(cells.reshape(len(first), tables, projections).sum(2, dtype=np.uint64)
                             + np.arange(1, tables + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
                             + T.mix(labels[at][first] + np.uint64(size))[:, None])
                bits = (unit[first] - centre.get(size, 0)) @ signs > 0
                sketch = np.packbits(bits, axis=1).view(np.int64).ravel()
                copies = np.flatnonzero(first[same] != np.arange(len(at)))
                take = np.concatenate([np.repeat(at[first], tables), at[copies]])
                # A copy needs no bucket: it is linked with its first one under a key of its own.
                twin = np.concatenate([np.full(len(first) * tables, -1), at[first[same[copies]]]])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate([T.signed(keys.ravel()), T.signed(T.mix(copies.astype(np.uint64)))])),
                     pa.array(np.concatenate([np.repeat(sketch, tables), np.zeros(len(copies), np.int64)])),
                     ids.take(pa.array(take)), ids.take(pa.array(twin, mask=twin < 0))],
                    names=["key", "sketch", "id", "twin"])

    return find


def join_roots(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest member of every row's group, after the groups of each pair a, b have become one."""
    while True:
        low, high = np.minimum(root[a], root[b]), np.maximum(root[a], root[b])
        apart = low != high
        if not apart.any():
            return root
        a, b = a[apart], b[apart]
        np.minimum.at(root, high[apart], low[apart])
        while (root[root] != root).any():
            root = root[root]


def pairs_within(key: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """All pairs of rows with the same key of a sorted column, in portions no larger than the column."""
    first, step = np.arange(len(key)), 1
    while True:
        first = first[first + step < len(key)]
        first = first[key[first] == key[first + step]]
        if not len(first):
            return
        yield first, first + step
        step += 1


def _meetings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links between the vectors of a bucket whose sketches are alike, one for each vector but the first."""
    for table in whole_groups(batches, "key", 20_000):
        key, sketch = table.column("key").to_numpy(), table.column("sketch").to_numpy().view(np.uint64)
        ids, twin = table.column("id").combine_chunks(), table.column("twin").combine_chunks()
        bucket = np.flatnonzero(twin.is_null().to_numpy(zero_copy_only=False))
        key, sketch = key[bucket], sketch[bucket]
        root = np.arange(len(key))
        for a, b in pairs_within(key):
            open_ = root[a] != root[b]
            a, b = a[open_], b[open_]
            alike = np.bitwise_count(sketch[a] ^ sketch[b]) <= SKETCH_BITS
            root = join_roots(root, a[alike], b[alike])
        linked = np.flatnonzero(root != np.arange(len(root)))
        copies = twin.is_valid()
        yield pa.RecordBatch.from_arrays(
            [pa.concat_arrays([ids.take(pa.array(bucket[linked])), ids.filter(copies)]),
             pa.concat_arrays([ids.take(pa.array(bucket[root[linked]])), twin.filter(copies)])], names=["a", "b"])


def _compared(least: float) -> Callable:
    """For each vector of a cell, how many vectors it is linked with there and the smallest of its linked group."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "cell", 20_000):
            cell, part = table.column("cell").to_numpy(), table.column("part").to_numpy()
            ids, copies = table.column("id").to_numpy(), table.column("copies").to_numpy()
            own = table.column("own").combine_chunks()
            links, root = np.zeros(len(ids), np.int64), np.arange(len(ids))
            once = table.column("once").to_numpy()
            for at, unit in unit_vectors(table.column("vector").combine_chunks()):
                for a, b in pairs_within(cell[at]):
                    # A cell of two parts compares across them only; each part has a cell of its own for the rest.
                    wanted = once[at[a]] | (part[at[a]] != part[at[b]])
                    a, b = a[wanted], b[wanted]
                    for low in range(0, len(a), 1 << 15):
                        i, j = a[low:low + (1 << 15)], b[low:low + (1 << 15)]
                        near = np.einsum("ij,ij->i", unit[i], unit[j]) >= least
                        i, j = at[i[near]], at[j[near]]
                        links += np.bincount(i, copies[j], len(ids)).astype(np.int64)
                        links += np.bincount(j, copies[i], len(ids)).astype(np.int64)
                        root = join_roots(root, i, j)
            yield pa.RecordBatch.from_arrays([own, pa.array(ids), pa.array(links), pa.array(ids[root])],
                                             names=["own", "id", "links", "root"])

    return compare


def near_copies(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
                least: float = LEAST_COSINE) -> DataFrame:
    """For every row its id, n_links, component_id and kept.

    Two vectors are linked if their labels are equal and their cosine is at
    least `least`. n_links counts the others linked with a vector, component_id
    is the smallest id that links lead to, kept marks the vector with that id.

    Vectors that are null, empty or zero, that hold null, infinite or undefined
    values, that have no label or another length link with nothing. Repeated
    rows are vectors of their own and linked with each other; rows that share
    an id share their component and the greatest of their link counts. A row
    without an id is not linked and not kept. An empty table gives no rows.

    Exact link counts need every pair of a group of near copies: the work grows
    with the square of its different vectors, spread over blocks of `BLOCK`.
    """
    usable = vectors.select(F.col(id_col).cast("long").alias("id"), F.xxhash64(label_col).alias("label"),
                            F.col(vector_col).alias("vector"), F.col(label_col).alias("named")) \
        .where(F.col("id").isNotNull() & F.col("named").isNotNull()
               & F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
               & F.exists("vector", lambda x: x != 0)).drop("named")
    most = usable.groupBy("label").count().agg(F.max("count")).first()[0] or 0
    sample = usable.select("vector").orderBy(F.xxhash64("id"), "id").limit(SAMPLE).toArrow().column("vector").combine_chunks()
    shapes = [(len(at), unit) for at, unit in unit_vectors(sample)] if len(sample) else [(0, np.zeros((0, 1)))]
    projections, tables = hash_shape(max(shapes, key=lambda s: s[0])[1], most, least)
    centre = {unit.shape[1]: unit.mean(0) for rows, unit in shapes if rows > 1}

    links = usable.mapInArrow(_bucket_rows(projections, tables, centre), "key long, sketch long, id long, twin long") \
        .repartition("key").sortWithinPartitions("key", "id").mapInArrow(_meetings, "a long, b long")
    groups = components(links)
    groups = groups.unionByName(groups.select(F.col("root").alias("node"), "root")).distinct()

    # Equal vectors of a group are compared once; `own` names them.
    member = usable.join(groups, F.col("id") == F.col("node")).withColumn("own", F.xxhash64("root", "label", "vector"))
    different = stored(member.groupBy("root", "label", "own", "vector").agg(F.min("id").alias("id"), F.count("*").alias("copies")),
                       "different-vectors")
    sizes = different.groupBy("root", "label").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("parts"))
    cells = different.join(sizes, ["root", "label"]).withColumn("part", F.pmod("own", "parts").cast("int")) \
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))) \
        .select(F.xxhash64("root", "label", F.least("part", "other"), F.greatest("part", "other")).alias("cell"), "part",
                (F.col("part") == F.col("other")).alias("once"), "own", "id", "copies", "vector")
    compared = stored(cells.repartition("cell").sortWithinPartitions("cell", "id")
                      .mapInArrow(_compared(least), "own long, id long, links long, root long"), "compared-vectors")
    found = components(compared.select(F.col("id").alias("a"), F.col("root").alias("b")))
    counted = compared.groupBy("own").agg(F.sum("links").alias("links"))
    results = member.select("id", "own").join(different.select("own", F.col("id").alias("first_id"), "copies").join(counted, "own"), "own") \
        .join(found.select(F.col("node").alias("first_id"), F.col("root").alias("component")), "first_id", "left") \
        .groupBy("id").agg(F.max(F.col("links") + F.col("copies") - 1).alias("n_links"),
                           F.min(F.coalesce("component", "first_id")).alias("component_id"))
    own = F.col(id_col).cast("long")
    return vectors.select(F.col(id_col)).join(results, own == F.col("id"), "left") \
        .select(F.col(id_col), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                F.coalesce("component_id", own).alias("component_id")) \
        .withColumn("kept", F.coalesce(own == F.col("component_id"), F.lit(False)))


def embedding_near_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Links, component and representative of every embedding."""
    return near_copies(spark.read.parquet(f"{sf_dir}/embeddings.parquet"))

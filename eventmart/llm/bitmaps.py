"""Which hashes of a corpus repeat: a bitmap of fixed size that spares the shuffles everything else.

Most word sequences of a corpus occur once and are no part of any result on what
repeats. Their hashes are counted with four bytes each, without ids or places,
and what repeats sets a bit. Tasks that hold the bitmap then pass on only rows
whose bit is set. A bit may be set by another hash, which costs time and changes
no result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventmart.llm.groups import whole_groups

#: Size of the bitmap, in bits: 16 MB.
BITS = 1 << 27
_CHUNK = 1 << 16
#: Text whose hashes one step counts.
SHARE_BYTES = 4 << 20


def known(bitmap: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Which of the hashes have their bit set."""
    bit = (hashes % np.uint64(BITS)).astype(np.int64)
    return bitmap[bit >> 3] >> (7 - (bit & 7)).astype(np.uint8) & 1 > 0


def _small_counts(hashes: Callable, shares: int, least: int) -> Callable:
    """The hashes of each portion, `least` times at most, in shares by their first bits."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for found in hashes(batch):
                keys, counts = np.unique(found, return_counts=True)
                keys = np.repeat(keys, np.minimum(counts, least))
                share = (keys >> np.uint64(32)).astype(np.int64) * shares >> 32
                bounds = np.searchsorted(share, np.arange(shares + 1)).astype(np.int32) * 4
                held = pa.BinaryArray.from_buffers(pa.binary(), shares, [None, pa.py_buffer(bounds), pa.py_buffer(keys.astype(np.uint32))])
                yield pa.RecordBatch.from_arrays([pa.array(np.arange(shares)), held], names=["share", "keys"])

    return find


def _frequent_bits(least: int) -> Callable:
    """The places in the bitmap of all hashes that a share holds `least` times or more."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "share"):
            share, keys = table.column("share").to_numpy(), table.column("keys").to_pylist()
            bounds = np.append(np.flatnonzero(np.diff(share, prepend=-1)), len(share))
            for first, last in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
                found, counts = np.unique(np.frombuffer(b"".join(keys[first:last]), np.uint32), return_counts=True)
                bits = np.unique(found[counts >= least].astype(np.int64) % BITS)
                yield pa.RecordBatch.from_arrays([pa.array(bits // _CHUNK), pa.array((bits % _CHUNK).astype(np.int32))],
                                                 names=["chunk", "bit"])

    return find


def _bitmap_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for table in whole_groups(batches, "chunk", 20_000):
        chunk, bit = table.column("chunk").to_numpy(), table.column("bit").to_numpy()
        first = np.flatnonzero(np.diff(chunk, prepend=-1))
        packed = []
        for bits in np.split(bit, first[1:]):
            own = np.zeros(_CHUNK, bool)
            own[bits] = True
            packed.append(np.packbits(own).tobytes())
        yield pa.RecordBatch.from_arrays([pa.array(chunk[first]), pa.array(packed, pa.binary())], names=["chunk", "bits"])


def frequent_bitmap(source: DataFrame, hashes: Callable[[pa.RecordBatch], Iterator[np.ndarray]], least: int) -> np.ndarray:
    """A packed bitmap with a bit for every hash that occurs `least` times or more.

    `source` has a column `text`; `hashes` gives the hashes of a batch of it in portions.
    """
    size = source.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shares = max(64, size // SHARE_BYTES)
    return _packed(source.mapInArrow(_small_counts(hashes, shares, least), "share long, keys binary")
                   .repartition("share").sortWithinPartitions("share").mapInArrow(_frequent_bits(least), "chunk long, bit int"))


def bitmap_of(hashes: DataFrame) -> np.ndarray:
    """A packed bitmap with a bit for every hash in a frame with one column of longs."""
    bit = F.col(hashes.columns[0]).bitwiseAND(F.lit(BITS - 1))
    return _packed(hashes.select(F.floor(bit / _CHUNK).alias("chunk"), (bit % _CHUNK).cast("int").alias("bit")).distinct())


def _packed(bits: DataFrame) -> np.ndarray:
    """The places in the bitmap, set; all of it has a fixed size."""
    chunks = bits.repartition("chunk").sortWithinPartitions("chunk") \
        .mapInArrow(_bitmap_chunks, "chunk long, bits binary").toArrow()
    bitmap = np.zeros((BITS // _CHUNK, _CHUNK // 8), np.uint8)
    for chunk, bits in zip(chunks.column("chunk").to_pylist(), chunks.column("bits")):
        bitmap[chunk] = np.frombuffer(bits.as_buffer(), np.uint8)
    return bitmap.ravel()

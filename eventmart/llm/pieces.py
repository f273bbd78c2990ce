"""Encoding of texts into the pieces of a SentencePiece vocabulary, with N-best segmentation.

A text gets a blank in front and is cut before each run of blanks and around
bytes that no longer piece contains. No piece crosses these cuts, so the best
segmentation of a text is made of the best ones of its segments, and each
distinct segment of a batch is worked on once.

A forward pass finds the best score from the start of a segment to every byte
in it. These scores are exact estimates for a search from the end backwards:
A* then completes segmentations in falling order of score. Bytes that no
piece covers are encoded one by one, so decoding gives back every text.
"""

from __future__ import annotations

import heapq
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventmart.llm import texts as T

N_BEST = 3
#: Text that a task encodes at a time; each byte takes about a hundred on the way.
SLICE_BYTES = 1 << 20
BYTE_SCORE = -1e10

_EXACT = np.arange(256)


class Vocabulary:
    """Pieces as bytes with their ids and scores; a blank stands for the model's blank sign."""

    def __init__(self, pieces: dict[bytes, tuple[int, float]], byte_ids: list[int]):
        self.ids = {piece: i for piece, (i, _) in pieces.items()}
        self.byte_ids = np.array(byte_ids, np.int32)
        self.scores = np.full(max([*byte_ids, *self.ids.values()]) + 1, BYTE_SCORE)
        self.bytes_of = [b""] * len(self.scores)
        for value, i in enumerate(byte_ids):
            self.bytes_of[i] = bytes([value])
        for piece, (i, score) in pieces.items():
            self.scores[i], self.bytes_of[i] = score, piece
            if b" " in piece.lstrip(b" "):
                raise ValueError(f"piece {i} goes on after a blank")
        long = np.frombuffer(b"".join(p for p in pieces if len(p) > 1), np.uint8)
        self.joins = np.isin(np.arange(256), long)
        self.lengths = sorted({1, *map(len, pieces)})
        self.tables = {n: self._table([p for p in pieces if len(p) == n]) for n in self.lengths}
        self.sizes = np.array([len(b) for b in self.bytes_of])
        self.data = np.frombuffer(b"".join(self.bytes_of), np.uint8)
        self.offsets = np.concatenate([[0], np.cumsum(self.sizes)])

    def _table(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Sorted hashes of pieces of one length, their ids, and a table that rules out most others."""
        size = len(pieces[0]) if pieces else 1
        starts = np.arange(len(pieces)) * size
        hashes = T.span_hashes(np.frombuffer(b"".join(pieces), np.uint8), starts, starts + size, _EXACT)
        order = np.argsort(hashes)
        seen = np.zeros(1 << 16, bool)
        seen[(hashes >> np.uint64(48)).astype(np.int64)] = True
        return hashes[order], np.array([self.ids[p] for p in pieces], np.int32)[order], seen

    @classmethod
    def load(cls, path: str) -> Vocabulary:
        """Read a SentencePiece model with byte pieces."""
        from sentencepiece import SentencePieceProcessor
        model = SentencePieceProcessor(model_file=path)
        pieces, byte_ids = {}, []
        for i in range(len(model)):
            if model.is_byte(i):
                byte_ids.append(i)
            elif not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i)):
                pieces[model.id_to_piece(i).replace("▁", " ").encode()] = i, model.get_score(i)
        if len(byte_ids) != 256:
            raise ValueError("the model has no byte pieces")
        return cls(pieces, byte_ids)

    def forward(self, data: np.ndarray, bounds: np.ndarray) -> Lattice:
        """Best segmentations of all segments at once, byte by byte.

        Segments are ordered from long to short, so those that reach a given
        byte come first and each step works on plain slices.
        """
        length = np.diff(bounds)
        order = np.argsort(-length, kind="stable")
        starts, length = bounds[:-1][order], length[order]
        longest = int(length.max(initial=0))
        reach = np.searchsorted(-length, -np.arange(longest + 1), "right")
        hashes = T.prefix_hashes(data, _EXACT)
        column = np.concatenate([[0], np.cumsum(reach)])
        best, second = np.full(column[-1], -np.inf), np.full(column[-1], -np.inf)
        piece = np.zeros(column[-1], np.int32)
        best[:reach[0]] = 0.0
        for end in range(1, longest + 1):
            n, at = reach[end], column[end]
            first, next_best, ids = (x[at:at + n] for x in (best, second, piece))
            begin = starts[:n]
            byte = self.byte_ids[data[begin + end - 1]]
            for size in self.lengths:
                if size > end:
                    break
                known, known_ids, seen = self.tables[size]
                spans = hashes(begin + end - size, begin + end)
                hit = np.flatnonzero(seen[(spans >> np.uint64(48)).astype(np.int64)])
                place = np.minimum(np.searchsorted(known, spans[hit]), len(known) - 1)
                real = known[place] == spans[hit] if len(known) else np.zeros(len(hit), bool)
                self._offer(hit[real], known_ids[place[real]], column[end - size], best, second, first, next_best, ids)
            self._offer(np.arange(n), byte, column[end - 1], best, second, first, next_best, ids)
        return Lattice(self, order, length, column, best, second, piece)

    def _offer(self, to, ids, origin, best, second, first, next_best, piece) -> None:
        """Extend paths that end at `origin` by a piece, and keep the two best scores of each end."""
        for source, leading in ((best, True), (second, False)):
            score = source[origin + to] + self.scores[ids]
            better = score > first[to] if leading else np.zeros(len(to), bool)
            next_best[to] = np.where(better, first[to], np.maximum(next_best[to], score))
            first[to[better]], piece[to[better]] = score[better], ids[better]

    def n_best(self, segment: bytes, n: int) -> list[tuple[float, tuple[int, ...]]]:
        """The `n` best segmentations of one segment in falling order: scores and ids."""
        ahead = [0.0] + [-np.inf] * len(segment)
        ending: list[list[tuple[int, int, float]]] = [[]]
        for end in range(1, len(segment) + 1):
            own = [(end - 1, int(self.byte_ids[segment[end - 1]]), BYTE_SCORE)]
            for size in self.lengths:
                if size <= end and (i := self.ids.get(segment[end - size:end])) is not None:
                    own.append((end - size, i, float(self.scores[i])))
            ahead[end] = max(ahead[begin] + score for begin, _, score in own)
            ending.append(own)
        found: list[tuple[float, tuple[int, ...]]] = []
        # Of equal scores the one nearest to the start goes first, so ties do not multiply.
        todo, pushed = [(-ahead[-1], len(segment), 0, (), 0.0)], 0
        while todo and len(found) < n:
            _, end, _, path, behind = heapq.heappop(todo)
            if not end:
                ids = []
                while path:
                    own, path = path
                    ids.append(own)
                found.append((behind, tuple(ids)))
                continue
            for begin, i, score in ending[end]:
                pushed += 1
                heapq.heappush(todo, (-(ahead[begin] + score + behind), begin, pushed, (i, path), score + behind))
        return found

    def decode(self, ids: np.ndarray) -> bytes:
        """The text of a sequence of ids, with the blank in front of it."""
        return _gather(self.data, self.offsets[ids], self.sizes[ids]).tobytes()


class Lattice:
    """Results of the forward pass over many segments."""

    def __init__(self, vocabulary, order, length, column, best, second, piece):
        back = np.empty_like(order)
        back[order] = np.arange(len(order))
        ends = column[length] + np.arange(len(order))
        self.best, self.gap = best[ends][back], (best[ends] - second[ends])[back]
        segment, ids, rank, left = [], [], np.arange(len(order)), length.copy()
        while len(rank):
            last = piece[column[left] + rank]
            segment.append(order[rank])
            ids.append(last)
            left = left - vocabulary.sizes[last]
            rank, left = rank[left > 0], left[left > 0]
        segment, ids = np.concatenate(segment[::-1] or [order]), np.concatenate(ids[::-1] or [piece])
        self.ids = ids[np.argsort(segment, kind="stable")]
        self.counts = np.bincount(segment, minlength=len(order))


def _gather(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The given runs of `data`, one after the other."""
    shift = np.repeat(starts - np.concatenate([[0], np.cumsum(sizes)[:-1]]), sizes) if len(sizes) else starts
    return data[shift + np.arange(len(shift))]


def _segments(part: T.Slice, joins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where segments begin and end."""
    x = part.data
    cut = ~joins[x]
    cut[1:] |= cut[:-1] | (x[1:] == 0x20) & (x[:-1] != 0x20)
    cut[part.bounds[:-1]] = True  # no text is empty: each has a blank in front
    starts = np.flatnonzero(cut)
    return starts, np.append(starts[1:], len(x))


def _combined(options: list[list[float]], n: int) -> list[tuple[float, tuple[int, ...]]]:
    """The `n` least sums of one loss from each list, and which loss of each list they take."""
    sums: list[tuple[float, tuple[int, ...]]] = [(0.0, ())]
    for losses in options:
        sums = sorted((a + b, (*taken, i)) for a, taken in sums for i, b in enumerate(losses))[:n]
    return sums


def _nested(rows: list[list[np.ndarray]]) -> pa.ListArray:
    """Lists of id sequences as an Arrow column."""
    flat = [ids for row in rows for ids in row]
    inner = pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, flat)]), pa.int32()),
                                     pa.array(np.concatenate([np.empty(0, np.int32), *flat]), pa.int32()))
    return pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, rows)]), pa.int32()), inner)


def encode(documents: DataFrame, vocabulary: Vocabulary, id_col: str = "doc_id", text_col: str = "text",
           n: int = N_BEST) -> DataFrame:
    """One row per document: id, ids (of its best segmentation), scores (of its `n` best ones, falling), intact and others.

    `others` has the ids of the second to `n`-th best segmentation.
    `intact` says that decoding the ids gives back the text. Null texts read
    as empty ones, which have a single blank to encode. Texts with fewer than
    `n` segmentations have fewer scores.
    """
    shared = documents.sparkSession.sparkContext.broadcast(vocabulary)

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in T.slices(batch.column("text"), SLICE_BYTES):
                ids, others, scores, intact = _encode_slice(part, shared.value, n)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").slice(part.first, part.last - part.first), ids,
                     pa.array(scores, pa.list_(pa.float64())), pa.array(intact), _nested(others)],
                    names=["id", "ids", "scores", "intact", "others"])

    source = documents.select(F.col(id_col).alias("id"),
                              F.concat(F.lit(" "), F.coalesce(F.col(text_col), F.lit(""))).alias("text"))
    kind = source.schema["id"].dataType.simpleString()
    return source.mapInArrow(encoded, f"id {kind}, ids array<int>, scores array<double>, intact boolean, others array<array<int>>") \
        .withColumnRenamed("id", id_col)


def _encode_slice(part: T.Slice, vocabulary: Vocabulary, n: int):
    """The best ids of all rows, the other segmentations, the scores of all, and whether the ids give back the text."""
    starts, ends = _segments(part, vocabulary.joins)
    _, first, which = np.unique(T.span_hashes(part.data, starts, ends, _EXACT), return_index=True, return_inverse=True)
    sizes = ends[first] - starts[first]
    lattice = vocabulary.forward(_gather(part.data, starts[first], sizes), np.concatenate([[0], np.cumsum(sizes)]))
    offsets = np.concatenate([[0], np.cumsum(lattice.counts)])
    ids = _gather(lattice.ids, offsets[which], lattice.counts[which])
    rows = np.searchsorted(starts, part.bounds)
    cuts = np.concatenate([[0], np.cumsum(lattice.counts[which])])
    totals, gaps = T.row_sums(lattice.best[which], rows), lattice.gap[which]
    decoded = _gather(vocabulary.data, vocabulary.offsets[ids], vocabulary.sizes[ids])
    same = len(decoded) == len(part.data)
    scores, intact, others, searched = [], [], [], {}
    for row, total in enumerate(totals.tolist()):
        low, high = rows[row], rows[row + 1]
        # The n best segmentations differ from the best one only in the n - 1 segments that lose least by it.
        near = np.sort(np.argpartition(gaps[low:high], n - 1)[:n - 1]) if high - low >= n else np.arange(high - low)
        near = (near + low).tolist()
        options = []
        for i in near:
            if (own := searched.get(which[i])) is None:
                found = vocabulary.n_best(part.data[starts[i]:ends[i]].tobytes(), n)
                # Of equally good segmentations the one already chosen comes first.
                best = tuple(ids[cuts[i]:cuts[i + 1]].tolist())
                own = searched[which[i]] = [(0.0, best), *((found[0][0] - score, other) for score, other in found if other != best)][:n]
            options.append(own)
        combined = _combined([[loss for loss, _ in own] for own in options], n)
        scores.append([total - loss for loss, _ in combined])
        others.append([_exchanged(ids, cuts, low, high, {i: own[k][1] for i, own, k in zip(near, options, taken) if k})
                       for _, taken in combined[1:]])
        a, b = part.bounds[row], part.bounds[row + 1]
        intact.append(bool(same and np.array_equal(decoded[a:b], part.data[a:b])))
    return pa.ListArray.from_arrays(pa.array(cuts[rows], pa.int32()), pa.array(ids, pa.int32())), others, scores, intact


def _exchanged(ids: np.ndarray, cuts: np.ndarray, low: int, high: int, changes: dict[int, tuple[int, ...]]) -> np.ndarray:
    """The ids of the segments from `low` to `high`, some of them segmented in another way."""
    parts, at = [], cuts[low]
    for i, other in changes.items():
        parts += [ids[at:cuts[i]], np.array(other, np.int32)]
        at = cuts[i + 1]
    return np.concatenate([*parts, ids[at:cuts[high]]])


def decode(encoded: DataFrame, vocabulary: Vocabulary, id_col: str = "doc_id", ids_col: str = "ids") -> DataFrame:
    """One row per row of ids: id and text. Null ids read as an empty text."""
    shared = encoded.sparkSession.sparkContext.broadcast(vocabulary)

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [shared.value.decode(np.array(ids.as_py() or [], np.int64))[1:].decode()
                     for ids in batch.column("ids")]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(texts, pa.string())], names=["id", "text"])

    source = encoded.select(F.col(id_col).alias("id"), F.col(ids_col).alias("ids"))
    return source.mapInArrow(decoded, f"id {source.schema['id'].dataType.simpleString()}, text string") \
        .withColumnRenamed("id", id_col)


def document_pieces(spark: SparkSession, sf_dir: str, model: str | None = None) -> DataFrame:
    """Encode every document; `model` defaults to the 32k vocabulary in the folder that TOKENIZER_DIR names."""
    path = model or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return encode(spark.read.parquet(f"{sf_dir}/documents.parquet"), Vocabulary.load(path))

"""Passages that documents share, also where single words differ.

Exact copies are found by their whole windows of `MIN_WORDS` words. Each window
has a longer seed that depends on nothing but the window's own words, so equal
windows have equal seeds. Neighbouring windows with the same seed form a span.
Most copies agree in whole spans, and the first document that holds a span is
its source. Windows are compared one by one only where a seed has different
spans, which is where copies begin and end, and only in the first document with
each of them. No copy is missed, and a passage found in very many documents
costs one row for each span.

The inside of exact copies is then left alone; only their borders take part in
the search for more. Passages with small changes are found by short seeds, of which a single common
one is enough: where every fifth word differs, no longer run is left. Seeds are
runs of `SEED` words, of which each `SPREAD` consecutive ones keep the one with
the smallest hash; texts that share a long enough run therefore share a seed. The first document that holds a seed is its source, and every
other document is joined with the source only, so a passage found in very many
documents makes one row in each.

The matches of a document with a source are chained: in order in both texts,
with a cost for the words skipped between them, through a Fenwick tree. Each
chain is aligned word by word. Its ends are where the passage is at its best, so
loosely similar text beside it does not count against it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventmart.llm import texts as T
from eventmart.llm.bitmaps import bitmap_of, frequent_bitmap, known
from eventmart.llm.groups import whole_groups
from eventmart.llm.scratch import stored

SEED = 4
SPREAD = 4
SKIP_COST = 0.1
FEWEST_EQUAL = 12
MIN_WORDS = 50
LIKENESS = 0.8
REACH = 50
CELL = 32
EDITS = 12
#: Words on each side of a short seed that tell whether two places are alike at all, and the share that must be.
AROUND = 12
ALIKE = 0.7
#: Words at both ends of an exact copy whose short seeds are looked up, as a changed passage may go on there.
BORDER = 16
#: The seeds by which whole windows are found: every window of `MIN_WORDS` words holds `WINDOW_SPREAD` runs of so many.
WINDOW_SEED = 25
WINDOW_SPREAD = MIN_WORDS - WINDOW_SEED + 1

_SKIPS = sorted(((x, y) for x in range(EDITS + 1) for y in range(EDITS + 1 - x) if x + y), key=lambda p: (sum(p), abs(p[0] - p[1])))


def _least(hashes: np.ndarray, row: np.ndarray, spread: int) -> np.ndarray:
    """Where the least of each `spread` consecutive hashes of a row is, the first of equals."""
    place, width = np.arange(len(hashes)), 1
    while width < spread:
        step = min(width, spread - width)
        here, ahead = place[:-step], place[step:]
        better = (row[step:] == row[:-step]) & (hashes[ahead] < hashes[here])
        place = np.concatenate([np.where(better, ahead, here), place[-step:]])
        width += step
    return place


def seeds(words: T.Words, size: int = SEED, spread: int = SPREAD) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, word number and hash of each seed: the least of `spread` consecutive ones, the first of equals."""
    n = len(words.hash) - size + 1
    if n <= 0:
        return np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.uint64)
    at = np.flatnonzero(words.row[:n] == words.row[size - 1:])
    hashes, row = T.run_hashes(words.hash)(at, size), words.row[at]
    # A row's last places are cut short; only a row without a full one needs them.
    first = np.searchsorted(row, row)
    full = np.searchsorted(row, row, "right") - np.arange(len(at)) >= spread
    chosen = np.zeros(len(at), bool)
    chosen[_least(hashes, row, spread)[full | (first == np.arange(len(at)))]] = True
    pick = np.flatnonzero(chosen)
    return row[pick], at[pick] - words.bounds[:-1][row[pick]], hashes[pick]


def _all_seeds(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
    """The hashes of both kinds of seeds of each slice."""
    for part in T.slices(T.column(batch, "text")):
        words = T.words(part)
        yield np.concatenate([seeds(words)[2], seeds(words, WINDOW_SEED, WINDOW_SPREAD)[2]])


def _ahead(bits: np.ndarray, row: np.ndarray) -> np.ndarray:
    """The bits of each word and of those after it in its row, `AROUND` words in all."""
    bits, width = bits.copy(), 1
    while width < AROUND:
        step = min(width, AROUND - width)
        bits[:-step] |= np.where(row[step:] == row[:-step], bits[step:], np.uint64(0))
        width += step
    return bits


def surroundings(words: T.Words, row: np.ndarray, at: np.ndarray) -> np.ndarray:
    """What stands around each seed: a bit for every word before it in the first half, after it in the second."""
    if not len(at):
        return np.empty(0, np.uint64)
    bits, place = np.uint64(1) << words.hash % np.uint64(32), words.bounds[row] + at
    before = _ahead(bits[::-1], words.row[::-1])[::-1][np.maximum(place - 1, 0)]
    behind = _ahead(bits, words.row)[np.minimum(place + SEED, len(bits) - 1)]
    return np.where(at > 0, before, np.uint64(0)) << np.uint64(32) \
        | np.where(place + SEED < words.bounds[row + 1], behind, np.uint64(0))


def _alike(own: str, other: str) -> Column:
    """Whether most of what stands before or behind two seeds agrees. A passage reaches far beyond its seed on one side at least."""
    found = F.lit(False)
    for half in (0xFFFFFFFF, -0x100000000):
        here = F.col(own).bitwiseAND(F.lit(half))
        found |= (here != 0) & (F.bit_count(here.bitwiseAND(F.col(other))) >= ALIKE * F.bit_count(here))
    return found


def _inside_copies(words: T.Words, copies: pa.ListArray) -> np.ndarray:
    """Whether a short seed at each word lies in an exact copy, away from its borders. Texts without copies have a null."""
    row = np.repeat(np.arange(len(copies)), copies.value_lengths().fill_null(0).to_numpy())
    first, last = (words.bounds[row] + side.to_numpy() for side in copies.flatten().flatten())
    first, last = first + BORDER, last - BORDER - SEED
    first, last, n = first[first < last], last[first < last], len(words.hash) + 1
    return np.cumsum(np.bincount(first, minlength=n) - np.bincount(last, minlength=n)) > 0


def _seed_rows(repeated: Broadcast) -> Callable:
    """The seeds of each text that may repeat, but for those inside exact copies."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in T.slices(T.column(batch, "text")):
                words = T.words(part)
                row, at, hashes = seeds(words)
                copied = _inside_copies(words, batch.column("copies").slice(part.first, part.last - part.first))
                use = known(repeated.value, hashes) & ~copied[words.bounds[row] + at]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(T.signed(hashes[use])), batch.column("id").take(pa.array(row[use] + part.first)),
                     pa.array(at[use].astype(np.int32)), pa.array(T.signed(surroundings(words, row[use], at[use])))],
                    names=["seed", "id", "at", "around"])

    return find


def spans(words: T.Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The spans of neighbouring windows with the same longer seed: their first window, how many there are, and the seed's hash."""
    n = len(words.hash) - WINDOW_SEED + 1
    if n <= 0:
        return np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.uint64)
    hashes = T.run_hashes(words.hash)(np.arange(n), WINDOW_SEED)
    at = np.flatnonzero(np.arange(n) + MIN_WORDS <= words.bounds[1:][words.row[:n]])
    seed = _least(hashes, words.row[:n], WINDOW_SPREAD)[at]
    first = np.flatnonzero(np.diff(seed, prepend=-1))
    return at[first], np.diff(first, append=len(at)), hashes[seed[first]]


def _span_rows(wanted: Broadcast, with_windows: bool) -> Callable:
    """The spans whose seed may be wanted, each with how many windows it has or with their hashes."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in T.slices(T.column(batch, "text")):
                words = T.words(part)
                at, size, seed = spans(words)
                use = known(wanted.value, seed)
                at, size, seed = at[use], size[use], seed[use]
                row, hashes, windows = words.row[at], T.run_hashes(words.hash), pa.array(size)
                if with_windows:
                    bounds = np.concatenate([[0], np.cumsum(size)])
                    every = np.repeat(at - bounds[:-1], size) + np.arange(bounds[-1])
                    windows = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(T.signed(hashes(every, MIN_WORDS))))
                take = pa.array(row + part.first)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(T.signed(hashes(at, size + MIN_WORDS - 1))), pa.array(T.signed(seed)),
                     batch.column("id").take(take), batch.column("version").take(take), pa.array(at - words.bounds[row]),
                     windows],
                    names=["span", "seed", "id", "version", "first", "windows"])

    return find


def _copied(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Copied parts of a text that overlap or touch and have one source, as one passage."""
    for table in whole_groups(batches, "pair", 20_000):
        pair, first, last = (table.column(c).to_numpy() for c in ("pair", "first", "last"))
        # Pairs get ranges of their own, so that one running maximum serves all.
        shift = np.cumsum(np.diff(pair, prepend=pair[0]) != 0) * (int(last.max()) + 2)
        reached = np.maximum.accumulate(last + shift)
        new = np.ones(len(pair), bool)
        new[1:] = first[1:] + shift[1:] > reached[:-1]
        begin = np.flatnonzero(new)
        first, last = first[begin], np.maximum.reduceat(last, begin)
        yield pa.RecordBatch.from_arrays(
            [*(table.column(c).combine_chunks().take(pa.array(begin)) for c in ("id", "version", "source")),
             pa.array(first), pa.array(last), pa.array(last - first)],
            names=["id", "version", "source", "first", "last", "equal"])


class Fenwick:
    """The best of the values put at places up to a given one."""

    def __init__(self, size: int):
        self.best: list[tuple[float, int]] = [(-np.inf, -1)] * (size + 1)

    def put(self, place: int, value: float, item: int) -> None:
        place += 1
        while place < len(self.best):
            self.best[place] = max(self.best[place], (value, item))
            place += place & -place

    def up_to(self, place: int) -> tuple[float, int]:
        found = (-np.inf, -1)
        place += 1
        while place:
            found = max(found, self.best[place])
            place -= place & -place
        return found


def chains(at: np.ndarray, source_at: np.ndarray) -> list[list[tuple[int, int, int]]]:
    """Collinear chains of seed matches: each segment's first word in the text and in the source, and its words.

    Matches on one diagonal with little between them count as one segment. A
    chain adds up the words of its segments, less the words skipped in both
    texts times `SKIP_COST`.
    """
    # Where a text repeats one word, many seeds meet the same place; the first stands for all of them.
    order = np.argsort(at, kind="stable")
    at, source_at = at[order], source_at[order]
    run = np.flatnonzero(np.diff(source_at, prepend=-1) != 0)
    more = at[np.append(run[1:], len(at)) - 1] - at[run]
    at, source_at = at[run], source_at[run]
    order = np.lexsort((at, at - source_at))
    at, source_at, more = at[order], source_at[order], more[order]
    new = np.ones(len(at), bool)
    new[1:] = (np.diff(at - source_at) != 0) | (np.diff(at) > SPREAD + SEED)
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(at)) - 1
    begin, end, source_begin = at[first], at[last] + SEED, source_at[first]
    source_end = source_begin + end - begin
    weight = end - begin + np.add.reduceat(more, first)
    order = np.lexsort((source_begin, begin))
    segments = list(zip(*(x[order].tolist() for x in (begin, end, source_begin, source_end, weight))))
    places = {e: i for i, e in enumerate(sorted({s[3] for s in segments}))}
    ends = np.array(sorted(places), np.int64)
    tree, score, back = Fenwick(len(places)), [], []
    waiting: list[int] = []
    for i, (b, _, sb, _, words) in enumerate(segments):
        # Segments join the tree once the text has passed them.
        for j in [j for j in waiting if segments[j][1] <= b]:
            tree.put(places[segments[j][3]], score[j] + SKIP_COST * (segments[j][1] + segments[j][3]), j)
            waiting.remove(j)
        value, before = tree.up_to(int(np.searchsorted(ends, sb, "right")) - 1)
        gain = value - SKIP_COST * (b + sb)
        score.append(words + max(gain, 0.0))
        back.append(before if gain > 0 else -1)
        waiting.append(i)
    found, used = [], set()
    for i in sorted(range(len(segments)), key=lambda i: -score[i]):
        if i in used:
            continue
        chain, j = [], i
        while j >= 0 and j not in used:
            used.add(j)
            begin, end, source_begin, _, _ = segments[j]
            chain.append((begin, source_begin, end - begin))
            j = back[j]
        found.append(chain[::-1])
    return found


def _chain_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Chains of every document and source in batches sorted by pair."""
    for table in whole_groups(batches, "pair", 20_000):
        pair = table.column("pair").to_numpy()
        at, source_at = table.column("at").to_numpy(), table.column("source_at").to_numpy()
        cuts = np.concatenate([[0], np.flatnonzero(np.diff(pair)) + 1])
        sizes = np.diff(cuts, append=len(pair))
        rows, found = [], []
        for low, size in zip(cuts.tolist(), sizes.tolist()):
            if size == 1:
                own = [[(int(at[low]), int(source_at[low]), SEED)]]
            else:
                own = chains(at[low:low + size].astype(np.int64), source_at[low:low + size].astype(np.int64))
            rows += [low] * len(own)
            found += own
        take = pa.array(rows, pa.int64())
        ranges = []
        for side in (0, 1):
            ranges.append(pa.array([max(c[0][side] - REACH, 0) // CELL * CELL for c in found], pa.int32()))
            ranges.append(pa.array([((c[-1][side] + c[-1][2] + REACH) // CELL + 1) * CELL for c in found], pa.int32()))
        yield pa.RecordBatch.from_arrays(
            [table.column("id").combine_chunks().take(take), table.column("source").combine_chunks().take(take), *ranges,
             pa.array([[s[0] for s in c] for c in found], pa.list_(pa.int32())),
             pa.array([[s[1] for s in c] for c in found], pa.list_(pa.int32()))],
            names=["id", "source", "low", "high", "source_low", "source_high", "at", "source_at"])


def _cut_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The hashes of the words in each requested range of a text."""
    for batch in batches:
        for part in T.slices(T.column(batch, "text")):
            words, ranges = T.words(part), batch.column("ranges").slice(part.first, part.last - part.first)
            row = np.repeat(np.arange(len(ranges)), ranges.value_lengths().to_numpy())
            low, high = ranges.flatten().flatten()
            begin, end = words.bounds[row], words.bounds[row + 1]
            hashes = words.hash.astype(np.uint32)
            pieces = [hashes[i:j].tobytes() for i, j in zip((begin + low.to_numpy()).tolist(),
                                                            np.minimum(end, begin + high.to_numpy()).tolist())]
            take = pa.array(row + part.first)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").take(take), low, high, batch.column("version").take(take), pa.array(pieces, pa.binary())],
                names=["id", "low", "high", "version", "words"])


def extend(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the beginnings of two word sequences may stop to agree: words of `a`, and equal ones among them.

    Up to `EDITS` words may be exchanged, added or left out at a time, if at
    least three equal ones follow. Each run of equal words ends at a possible stop.
    """
    i = j = equal = 0
    stops = [(0, 0)]
    own, other = a.tobytes(), b.tobytes()
    while True:
        n = min(len(a) - i, len(b) - j)
        differ = np.flatnonzero(a[i:i + n] != b[j:j + n])
        run = int(differ[0]) if len(differ) else n
        i, j, equal = i + run, j + run, equal + run
        stops.append((i, equal))
        for skip, other_skip in _SKIPS:
            x, y = (i + skip) * 4, (j + other_skip) * 4
            if x + 12 <= len(own) and own[x:x + 12] == other[y:y + 12]:
                i, j = i + skip, j + other_skip
                break
        else:
            words, equal_words = np.array(stops, np.int64).T
            return words, equal_words


def best_stops(left: tuple[np.ndarray, np.ndarray], right: tuple[np.ndarray, np.ndarray]) -> tuple[int, int, int]:
    """How far to go to the left and to the right for the best passage that reaches `LIKENESS`, and its equal words.

    The best one has the most equal words less the different ones. If that is
    too short for a passage, the longest one counts.
    """
    # In whole numbers, so that a likeness of exactly `LIKENESS` reaches it.
    spare, more = (np.rint(100 * equal - 100 * LIKENESS * words).astype(np.int64) for words, equal in (left, right))
    order = np.argsort(-more, kind="stable")
    enough = np.searchsorted(-more[order], spare, "right")
    for value in (lambda words, equal: 2 * equal - words, lambda words, equal: words):
        gain = value(*right)[order]
        top = np.maximum.accumulate(gain)
        total = np.where(enough > 0, value(*left) + top[enough - 1], -1)
        i = int(np.argmax(total))
        j = int(order[np.argmax(gain[:enough[i]])])
        words = int(left[0][i] + right[0][j])
        if words >= MIN_WORDS:
            break
    return int(left[0][i]), int(right[0][j]), int(left[1][i] + right[1][j])


def _aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The passages that each chain's segments belong to."""
    for batch in batches:
        rows, found = [], []
        columns = [batch.column(c).to_pylist() for c in
                   ("at", "source_at", "low", "source_low", "words", "source_words")]
        for row, (at, source_at, low, source_low, words, source_words) in enumerate(zip(*columns)):
            a, b = np.frombuffer(words, np.uint32), np.frombuffer(source_words, np.uint32)
            covered = 0
            for i, j in zip(at, source_at):
                i, j = i - low, j - source_low
                if i < covered or i + SEED > len(a) or (a[i:i + SEED] != b[j:j + SEED]).any():
                    continue
                before, after = extend(a[:i][::-1], b[:j][::-1]), extend(a[i:], b[j:])
                if before[1][-1] + after[1][-1] < FEWEST_EQUAL:
                    continue
                left, right, equal = best_stops(before, after)
                covered = i + right
                if equal >= FEWEST_EQUAL:
                    rows.append(row)
                    found.append((low + i - left, low + i + right, equal))
        first, last, equal = np.array(found, np.int64).reshape(-1, 3).T
        yield pa.RecordBatch.from_arrays(
            [*(batch.column(c).take(pa.array(rows, pa.int64())) for c in ("id", "version", "source")),
             pa.array(first), pa.array(last), pa.array(equal)],
            names=["id", "version", "source", "first", "last", "equal"])


def _united(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Overlapping passages of a text as one, with the source of its longest part."""
    for table in whole_groups(batches, "text_key", 20_000):
        key, first, last, equal = (table.column(c).to_numpy() for c in ("text_key", "first", "last", "equal"))
        text = np.cumsum(np.diff(key, prepend=key[0]) != 0)
        # Texts get ranges of their own, so that one running maximum serves all.
        shift = text * (int(last.max()) + 2)
        reached = np.maximum.accumulate(last + shift)
        new = np.ones(len(key), bool)
        new[1:] = first[1:] + shift[1:] > reached[:-1]
        begin = np.flatnonzero(new)
        words = np.maximum.reduceat(last, begin) - first[begin]
        order = np.lexsort((-(last - first), np.cumsum(new)))
        longest = order[begin]
        keep = words >= MIN_WORDS
        take = pa.array(longest[keep])
        yield pa.RecordBatch.from_arrays(
            [*(table.column(c).combine_chunks().take(take) for c in ("id", "version", "source")),
             pa.array(first[begin][keep]), pa.array(words[keep]),
             pa.array((equal / (last - first))[longest[keep]])],
            names=["id", "version", "source", "first_word", "n_words", "likeness"])


def _exact_copies(source: DataFrame, kind: str, repeated: Broadcast) -> DataFrame:
    """Passages of which an earlier document holds every window of `MIN_WORDS` words."""
    columns = f"span long, seed long, id {kind}, version long, first long, windows"
    found = stored(source.mapInArrow(_span_rows(repeated, False), f"{columns} long"), "spans")
    firsts = found.groupBy("span", "seed").agg(F.min("id").alias("source"), F.max("id").alias("last_id"))
    whole = found.join(firsts.where("source < last_id").select("span", "source"), "span").where("id > source") \
        .select("id", "version", "source", "first", (F.col("first") + F.col("windows") + MIN_WORDS - 1).alias("last"))

    varied = stored(firsts.groupBy("seed").agg(F.count("*").alias("n")).where("n > 1").select("seed"), "seeds")
    edges = firsts.join(varied, "seed").select("span", F.col("source").alias("id"))
    bits = source.sparkSession.sparkContext.broadcast(bitmap_of(varied))
    windows = stored(source.mapInArrow(_span_rows(bits, True), f"{columns} array<long>").join(edges, ["span", "id"])
                     .select("id", "version", "first", F.posexplode("windows").alias("i", "window"))
                     .select("window", "id", "version", (F.col("first") + F.col("i")).alias("first")), "windows")
    bits.destroy()
    holders = windows.groupBy("window").agg(F.min("id").alias("source"), F.max("id").alias("last_id")) \
        .where("source < last_id").select("window", "source")
    single = windows.join(holders, "window").where("id > source") \
        .select("id", "version", "source", "first", (F.col("first") + MIN_WORDS).alias("last"))
    return whole.unionByName(single).withColumn("pair", F.xxhash64("id", "version", "source")) \
        .repartition("pair").sortWithinPartitions("pair", "first") \
        .mapInArrow(_copied, f"id {kind}, version long, source {kind}, first long, last long, equal long")


def shared_passages(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Passages of at least `MIN_WORDS` words that an earlier document holds too.

    Columns: the id, source (the earlier document with most of it), first_word
    and n_words (where it is), likeness (its share of equal words), and version
    (a hash of the text). Earlier means a smaller id; the first document with a
    passage has no row for it. Null texts, texts of fewer words and rows
    without an id have no passages.
    """
    source = documents.where(F.col(id_col).isNotNull() & F.col(text_col).isNotNull()) \
        .select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).withColumn("version", F.xxhash64("text"))
    kind = source.schema["id"].dataType.simpleString()
    # Seeds that occur once are left out before any shuffle.
    repeated = source.sparkSession.sparkContext.broadcast(frequent_bitmap(source.select("text"), _all_seeds, 2))
    exact = stored(_exact_copies(source, kind, repeated), "copies")
    copies = exact.groupBy("id", "version").agg(F.collect_list(F.struct("first", "last")).alias("copies"))
    found = stored(source.join(copies, ["id", "version"], "left")
                   .mapInArrow(_seed_rows(repeated), f"seed long, id {kind}, at int, around long"), "short-seeds")
    # All that needs the bitmap is stored; Spark's driver would keep it until it happens to collect its garbage.
    repeated.destroy()
    firsts = found.groupBy("seed").agg(F.min(F.struct("id", "at", "around")).alias("first"), F.max("id").alias("last_id")) \
        .where("first.id < last_id").select("seed", F.col("first.id").alias("source"), F.col("first.at").alias("source_at"),
                                            F.col("first.around").alias("source_around"))
    matches = found.join(firsts, "seed").where((F.col("id") > F.col("source")) & _alike("around", "source_around")) \
        .select(F.xxhash64("id", "source").alias("pair"), "id", "source", "at", "source_at")
    spans = "low int, high int, source_low int, source_high int, at array<int>, source_at array<int>"
    chained = stored(matches.repartition("pair").sortWithinPartitions("pair", "id", "source")
                     .mapInArrow(_chain_rows, f"id {kind}, source {kind}, {spans}"), "chains")

    wanted = chained.select(F.inline(F.array(
        F.struct("id", "low", "high"), F.struct(F.col("source").alias("id"), F.col("source_low").alias("low"),
                                                F.col("source_high").alias("high"))))).distinct() \
        .groupBy("id").agg(F.collect_list(F.struct("low", "high")).alias("ranges"))
    parts = stored(source.join(wanted, "id")
                   .mapInArrow(_cut_words, f"id {kind}, low int, high int, version long, words binary"), "words")
    theirs = parts.select(F.col("id").alias("source"), F.col("low").alias("source_low"),
                          F.col("high").alias("source_high"), F.col("words").alias("source_words"))
    aligned = chained.join(parts, ["id", "low", "high"]).join(theirs, ["source", "source_low", "source_high"]) \
        .mapInArrow(_aligned, f"id {kind}, version long, source {kind}, first long, last long, equal long")
    return aligned.unionByName(exact) \
        .withColumn("text_key", F.xxhash64("id", "version")).repartition("text_key") \
        .sortWithinPartitions("text_key", "first", "last") \
        .mapInArrow(_united, f"id {kind}, version long, source {kind}, first_word long, n_words long, likeness double") \
        .withColumnRenamed("id", id_col)


def remove_shared_passages(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents without the passages that an earlier document holds; other columns stay as they are.

    A document of which no word is left is dropped.
    """
    cuts = shared_passages(documents, id_col, text_col).groupBy(F.col(id_col).alias("_id"), F.col("version").alias("_of")) \
        .agg(F.collect_list(F.struct("first_word", "n_words")).alias("_cuts"))
    joined = documents.join(cuts, (F.col(id_col) == F.col("_id")) & (F.xxhash64(text_col) == F.col("_of")), "left") \
        .drop("_id", "_of")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cuts, texts = batch.column("_cuts").to_pylist(), batch.column(text_col).to_pylist()
            for part in T.slices(T.column(batch, text_col)):
                if any(cuts[part.first:part.last]):
                    words = T.words(part)
                    for row in range(part.last - part.first):
                        if cuts[part.first + row]:
                            texts[part.first + row] = _without(part, words, row, cuts[part.first + row])
            names = [c for c in batch.schema.names if c != "_cuts"]
            out = [pa.array(texts, batch.column(c).type) if c == text_col else batch.column(c) for c in names]
            left = [not cuts[i] or text is not None for i, text in enumerate(texts)]
            yield pa.RecordBatch.from_arrays(out, names=names).filter(pa.array(left, pa.bool_()))

    return joined.mapInArrow(cut, documents.schema)


def _without(part: T.Slice, words: T.Words, row: int, cuts: list[dict]) -> str | None:
    """A text without some of its words and what stands between them; None if no word is left."""
    start, end = words.bounds[row], words.bounds[row + 1]
    kept, at, left = [], part.bounds[row], end - start
    for cut in sorted(cuts, key=lambda c: c["first_word"]):
        first, last = start + cut["first_word"], start + cut["first_word"] + cut["n_words"]
        kept.append(part.data[at:words.starts[first]].tobytes())
        at = words.starts[last] if last < end else part.bounds[row + 1]
        left -= cut["n_words"]
    kept.append(part.data[at:part.bounds[row + 1]].tobytes())
    return b"".join(kept).decode() if left > 0 else None


def document_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every passage of a document that an earlier one holds too."""
    return shared_passages(spark.read.parquet(f"{sf_dir}/documents.parquet")).drop("version")

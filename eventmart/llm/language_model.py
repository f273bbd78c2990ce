"""Language-model scores by context-tree weighting over bytes, mixed with word frequencies.

A byte is eight binary decisions. For each decision and each context, from
none to the `DEPTH` bytes before, a Krichevsky-Trofimov estimate predicts the
next bit from counts. The context-tree weights mix the estimates of all
depths: a context stands for itself by its share of the probability that it
and all deeper contexts together give the training texts.

The tree spells every word, so a long word that it never met costs it dearly,
while word frequencies give all unknown words one probability. Each token gets
a weighted mean of both. Which weight suits a text is not known beforehand: its
score is the mean probability over all `WEIGHTS`, so it is never much below the
better one of the two.

Counts cover all training texts. The trees below each pair of preceding bytes
are weighted in separate tasks, which also answer what follows each context.
Executors receive the answers for the most frequent grams and words. Tokens with
any other gram or word are completed by a join, so every context counts.

Texts are read with A-Z as a-z, white space as blanks, and a blank at the end. A
baseline that knows only how often each word occurs is reported beside the score.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventmart.llm import texts as T
from eventmart.llm.groups import whole_groups
from eventmart.llm.scratch import stored

DEPTH = 5
#: How much of a token's probability comes from word frequencies.
WEIGHTS = (1.0, 0.5, 0.1)
#: Grams and words whose values every executor holds; the others are joined.
COMMON_GRAMS = 2_000_000
COMMON_WORDS = 500_000
CHUNK = 1 << 16
#: Text that a task scores at a time, and half of what it counts; each byte takes about a hundred on the way.
SLICE_BYTES = 1 << 19

_SPACE = T.byte_set((0x09, 0x0D), (0x20, 0x20))
_TOKENS = ~_SPACE
_READ = np.where(_SPACE, 0x20, T.FOLD).astype(np.uint64)
_END = 0xFF  # never part of UTF-8: ends each text, and comes before it
_BITS = np.arange(8)


def grams(part: T.Slice) -> tuple[np.ndarray, np.ndarray]:
    """For every byte and the end of each row: the preceding bytes and itself as one number, and the row.

    The nearest preceding byte is the lowest but one.
    """
    lengths = np.diff(part.bounds)
    row = np.repeat(np.arange(len(lengths), dtype=np.int32), lengths)
    padded = np.full(len(row) + (len(lengths) + 1) * DEPTH, _END, np.uint64)
    at = np.arange(len(row)) + (row + 1) * DEPTH
    padded[at] = _READ[part.data]
    out = padded.copy()
    for i in range(1, DEPTH + 1):
        padded <<= np.uint64(8)
        out[i:] |= padded[:-i]
    every = np.concatenate([at, part.bounds[1:] + np.arange(1, len(lengths) + 1) * DEPTH])
    return out[every], np.concatenate([row, np.arange(len(lengths), dtype=np.int32)])


def _counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each gram (kind 0) and each word (kind 1) occurs, slice by slice."""
    for batch in batches:
        for part in T.slices(T.column(batch, "text"), 2 * SLICE_BYTES):
            for kind, keys in enumerate((np.sort(grams(part)[0]), np.sort(T.words(part, _TOKENS).hash))):
                first = np.flatnonzero(np.diff(keys, prepend=~keys[:1]) != 0) if len(keys) else np.empty(0, np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(first), kind, np.int32)), pa.array(T.signed(keys[first])),
                     pa.array(np.diff(first, append=len(keys)))], names=["kind", "key", "n"])


def _log_kt(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """The logarithm of the probability that the estimator gives a sequence of so many zeros and ones."""
    return _log_gamma(zeros + 0.5) + _log_gamma(ones + 0.5) - _log_gamma(zeros + ones + 1.0) - np.log(np.pi)


def _log_gamma(x: np.ndarray) -> np.ndarray:
    """Stirling's series, after a shift that makes it exact to nine digits."""
    shift = np.log(x) + np.log(x + 1) + np.log(x + 2) + np.log(x + 3) + np.log(x + 4) + np.log(x + 5)
    x = x + 6.0
    return (x - 0.5) * np.log(x) - x + 0.9189385332046727 + 1 / (12 * x) - 1 / (360 * x ** 3) + 1 / (1260 * x ** 5) - shift


def weigh(key: np.ndarray, zeros: np.ndarray, ones: np.ndarray, depth: int, top: int,
          inner: np.ndarray | None = None) -> Iterator[tuple[int, np.ndarray, ...]]:
    """Nodes level by level from `depth` up to `top`: depth, keys, zeros, ones, own share, and log probability.

    A key holds the context and, in its lowest byte, the bits already known.
    `inner` has the log probabilities of the first level, if it isn't the last
    of the tree.
    """
    while True:
        order = np.argsort(key, kind="stable")
        first = np.flatnonzero(np.diff(key[order], prepend=~key[order[:1]]) != 0)
        zeros, ones = np.add.reduceat(zeros[order], first), np.add.reduceat(ones[order], first)
        key, own = key[order[first]], _log_kt(zeros, ones)
        below = own if inner is None else np.add.reduceat(inner[order], first)
        both = own if inner is None else np.logaddexp(own, below) - np.log(2)
        yield depth, key, zeros, ones, np.exp(np.minimum(own - np.log(2) - both, 0)), both
        if depth == top:
            return
        depth, inner = depth - 1, both
        key = key & np.uint64((1 << 8 * (depth + 1)) - 1)


def _subtrees(gram: np.ndarray, n: np.ndarray) -> Iterator[tuple[int, np.ndarray, ...]]:
    """The levels of the trees below each pair of preceding bytes, deepest first."""
    byte = (gram & np.uint64(0xFF)).astype(np.int64)
    known = (1 << _BITS) | (byte[:, None] >> (8 - _BITS))
    key = ((gram & ~np.uint64(0xFF))[:, None] | known.astype(np.uint64)).ravel()
    bit = (byte[:, None] >> (7 - _BITS) & 1).ravel()
    n = np.repeat(n.astype(float), 8)
    return weigh(key, n * (1 - bit), n * bit, DEPTH, 2)


def _roots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The nodes with two bytes of context, which sum up all below them."""
    for table in whole_groups(batches, "tail", 100_000):
        for depth, keys, zeros, ones, _, log_p in _subtrees(*_gram_counts(table)):
            if depth == 2:
                yield pa.RecordBatch.from_arrays([pa.array(T.signed(keys)), pa.array(zeros), pa.array(ones), pa.array(log_p)],
                                                 names=["key", "zeros", "ones", "log_p"])


def _gram_counts(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    return table.column("key").to_numpy().view(np.uint64), table.column("n").to_numpy()


class HashTable:
    """64-bit keys and their values, looked up by the first bits of the key's hash."""

    def __init__(self, keys: np.ndarray, **values: np.ndarray):
        hashes = T.mix(keys)
        order = np.argsort(hashes)
        self.hashes, self.values = hashes[order], {name: v[order] for name, v in values.items()}
        self.shift = np.uint64(64 - max(int(len(keys)).bit_length(), 1))
        buckets = np.arange((1 << (64 - int(self.shift))) + 1)
        self.first = np.searchsorted((self.hashes >> self.shift).astype(np.int64), buckets).astype(np.int32)
        self.most = int(np.diff(self.first).max(initial=0))

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which keys are known, and where their values are."""
        hashes = T.mix(keys)
        bucket = (hashes >> self.shift).astype(np.int64)
        at, end = self.first[bucket], self.first[bucket + 1]
        place, left = np.full(len(keys), -1, np.int32), np.flatnonzero(at < end)
        for _ in range(self.most):
            equal = self.hashes[at[left]] == hashes[left]
            place[left[equal]] = at[left[equal]]
            left = left[~equal]
            at[left] += 1
            left = left[at[left] < end[left]]
        known = np.flatnonzero(place >= 0)
        return known, place[known]


class ContextTree:
    """Known contexts with the probabilities of both bits, and the share of each context's own estimate."""

    def __init__(self, levels: list[tuple[int, np.ndarray, ...]]):
        self.levels = levels
        none = np.empty(0)
        zeros, ones, share = (np.concatenate([none, *(level[i] for level in levels)]) for i in (2, 3, 4))
        keys = [_node_keys(np.uint64(depth), key) for depth, key, *_ in levels]
        # Both are kept, as the rarer one may be too small to be told from the other's distance to 1.
        self.table = HashTable(np.concatenate([none.astype(np.uint64), *keys]), zero=(zeros + 0.5) / (zeros + ones + 1),
                               one=(ones + 0.5) / (zeros + ones + 1), share=share)

    def log_probability(self, gram: np.ndarray) -> np.ndarray:
        """The decimal logarithm of the probability of each gram's last byte, given those before it."""
        return np.concatenate([np.empty(0), *(self._mixture(gram[i:i + CHUNK]) for i in range(0, len(gram), CHUNK))])

    def _mixture(self, gram: np.ndarray) -> np.ndarray:
        byte = (gram & np.uint64(0xFF)).astype(np.int64)
        known = ((1 << _BITS) | (byte[:, None] >> (8 - _BITS))).astype(np.uint64)
        bit = (byte[:, None] >> (7 - _BITS) & 1).astype(bool).ravel()
        mixed, rest, last = np.zeros(len(bit)), np.ones(len(bit)), np.full(len(bit), 0.5)
        active = np.arange(len(bit))
        for depth in range(DEPTH + 1):
            context = gram & np.uint64((1 << 8 * (depth + 1)) - 256)
            keys = (context[:, None] | known).ravel()[active]
            found, at = self.table.find(_node_keys(np.uint64(depth), keys))
            active = active[found]
            zero, one, share = (self.table.values[name][at] for name in ("zero", "one", "share"))
            last[active] = np.where(bit[active], one, zero)
            mixed[active] += rest[active] * share * last[active]
            rest[active] *= 1 - share
        return np.log10(mixed + rest * last).reshape(-1, 8).sum(axis=1)


def _node_keys(depth: np.ndarray, key: np.ndarray) -> np.ndarray:
    return depth << np.uint64(56) | key


def distinct(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions that stand for all keys, and for each key the number of its representative.

    Equal keys mostly share one, which costs much less than sorting them.
    """
    stands = np.arange(len(keys))
    slot = np.zeros(1 << 20, np.int64)
    left = stands
    for i in range(3):
        at = (T.mix(keys[left] + np.uint64(i)) >> np.uint64(44)).astype(np.int64)
        slot[at] = left
        first = slot[at]
        same = keys[first] == keys[left]
        stands[left[same]] = first[same]
        left = left[~same]
    chosen = np.zeros(len(keys), bool)
    chosen[stands] = True
    return np.flatnonzero(chosen), (np.cumsum(chosen) - 1)[stands]


def _by_tail(grams: DataFrame) -> DataFrame:
    """Grams with the same two preceding bytes together."""
    return grams.withColumn("tail", F.shiftright("key", 8).bitwiseAND(0xFFFF)).repartition("tail").sortWithinPartitions("tail")


def learn(counts: DataFrame) -> ContextTree:
    """The top of the context tree of all counted grams: contexts of one byte and of none.

    Its weights take all deeper contexts into account; `answers` adds those.
    """
    # Two bytes of context have at most 65,536 values, so the top of the tree is small.
    roots = _by_tail(counts.where("kind = 0").select("key", "n")) \
        .mapInArrow(_roots, "key long, zeros double, ones double, log_p double").toArrow()
    key, zeros, ones, log_p = (roots.column(c).to_numpy() for c in ("key", "zeros", "ones", "log_p"))
    return ContextTree(list(weigh(key.view(np.uint64) & np.uint64(0xFFFF), zeros, ones, 1, 0, log_p)) if len(key) else [])


def answers(counts: DataFrame, top: Broadcast, asked: DataFrame) -> DataFrame:
    """The logarithm of the probability of each asked gram (`key`) by the whole context tree: key and value."""

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "tail", 100_000):
            gram, n = _gram_counts(table)
            wanted, counted = gram[n == 0], n > 0
            if len(wanted):
                below = _subtrees(gram[counted], n[counted]) if counted.any() else []
                log_p = ContextTree([*top.value, *below]).log_probability(wanted)
                yield pa.RecordBatch.from_arrays([pa.array(T.signed(wanted)), pa.array(log_p)], names=["key", "value"])

    grams = counts.where("kind = 0").select("key", "n").unionByName(asked.select("key", F.lit(0).cast("long").alias("n")))
    return _by_tail(grams).mapInArrow(answer, "key long, value double")


def _most_frequent(counts: DataFrame, room: int) -> DataFrame:
    """The rows with the highest counts `n`, as far as all rows of about the same count have room."""
    size, least = F.floor(8 * F.log2("n")), None
    for row in sorted(counts.groupBy(size.alias("size")).count().collect(), reverse=True):
        room -= row["count"]
        if room < 0:
            break
        least = row["size"]
    return counts.where(size >= least if least is not None else F.lit(False))


def score_texts(documents: DataFrame, training: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                common_grams: int = COMMON_GRAMS, common_words: int = COMMON_WORDS) -> DataFrame:
    """Scores of all documents by a model of the training documents.

    Columns: the id, n_tokens, n_known, train_tokens, base_score, score and
    bits_per_byte (by the context tree alone). Scores are decimal logarithms of probabilities. Tokens are
    words and one end for each text; n_known of them occur in training. The
    baseline gives each token its training frequency with one added. Null texts
    read as empty ones, which only have an end. `common_grams` and `common_words`
    say how much is looked up without a join; they do not change the scores.
    """
    spark = documents.sparkSession
    text = F.concat(F.coalesce(F.col(text_col), F.lit("")), F.lit(" ")).alias("text")
    counts = stored(training.select(text).mapInArrow(_counts, "kind int, key long, n long")
                    .groupBy("kind", "key").agg(F.sum("n").alias("n")), "counts")
    ends = training.count()
    words = counts.where("kind = 1").select("key", "n")
    tokens, types = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    tokens, types = tokens + ends, types + (ends > 0)
    log_total = float(np.log10(tokens + types + 1))
    top = spark.sparkContext.broadcast(learn(counts).levels)
    common = [_most_frequent(words, common_words).withColumnRenamed("n", "value").toArrow(),
              answers(counts, top, _most_frequent(counts.where("kind = 0"), common_grams)).toArrow()]
    tables = spark.sparkContext.broadcast([
        HashTable(c.column("key").to_numpy().view(np.uint64), value=c.column("value").to_numpy()) for c in common])

    source = documents.select(F.col(id_col).alias("id"), text)
    kind = source.schema["id"].dataType.simpleString()
    scored = stored(source.mapInArrow(
        _scoring(tables, ends, log_total),
        f"id {kind}, n_tokens long, n_known long, base_score double, spelled double, mixed array<double>, n_bytes long, "
        "open array<struct<token: int, kind: int, key: long, log_p: double, n: long>>")
        .withColumn("row", F.monotonically_increasing_id()), "scores")
    parts = scored.select("row", F.inline("open"))
    values = answers(counts, top, parts.where("kind = 0").select("key").distinct()).select(F.lit(0).alias("kind"), "key", "value") \
        .unionByName(words.select(F.lit(1).alias("kind"), "key", F.col("n").cast("double").alias("value")))
    value = F.coalesce("value", F.lit(0.0))
    base = F.log10(F.col("n") + 1) - log_total
    completed = parts.join(values, ["kind", "key"], "left").repartition("row").groupBy("row", "token").agg(
        F.sum(F.col("log_p") + F.when(F.col("kind") == 0, value).otherwise(0.0)).alias("log_p"),
        F.sum(F.col("n") + F.when(F.col("kind") == 1, value).otherwise(0.0)).alias("n")) \
        .groupBy("row").agg(F.count_if(F.col("n") > 0).alias("more_known"), F.sum(base).alias("more_base"), F.sum("log_p").alias("more_spelled"), F.array(*(
            F.sum(F.log10(weight * F.pow(F.lit(10.0), base) + (1 - weight) * F.pow(F.lit(10.0), "log_p")))
            for weight in WEIGHTS)).alias("more_mixed"))
    return scored.join(completed, "row", "left").withColumn("score", _mean_probability([
        F.col("mixed")[i] + F.coalesce(F.col("more_mixed")[i], F.lit(0.0)) for i in range(len(WEIGHTS))])).select(
        F.col("id").alias(id_col), "n_tokens", (F.col("n_known") + F.coalesce("more_known", F.lit(0))).alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        (F.col("base_score") + F.coalesce("more_base", F.lit(0.0))).alias("base_score"), "score",
        (-(F.col("spelled") + F.coalesce("more_spelled", F.lit(0.0))) * float(np.log2(10)) / F.col("n_bytes")).alias("bits_per_byte"))


def _mean_probability(logs: list[Column]) -> Column:
    """The decimal logarithm of the mean of probabilities that may be too small for a number."""
    most = F.greatest(*logs)
    return most + F.log10(reduce(Column.__add__, [F.pow(F.lit(10.0), log - most) for log in logs]) / len(logs))


def _scoring(tables: Broadcast, ends: int, log_total: float) -> Callable:
    """Sums over the tokens of which all is known here; the parts of the others are left open for a join."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in T.slices(T.column(batch, "text"), SLICE_BYTES):
                rows = part.last - part.first
                words = T.words(part, _TOKENS)
                bounds = words.bounds + np.arange(rows + 1)  # each row has its words and one end
                row = np.repeat(np.arange(rows), np.diff(bounds))
                n, log_p, is_open, entries = _tokens(part, words, bounds, *tables.value)
                n[bounds[1:] - 1] = ends
                base, closed = np.log10(n + 1.0) - log_total, ~is_open
                own, base_known, log_p_known = row[closed], base[closed], log_p[closed]
                # A slice without closed tokens has sums of whole numbers, unless they are cast.
                base_score, spelled, *mixed = (np.bincount(own, x, rows).astype(float) for x in (
                    base_known, log_p_known, *(np.log10(w * 10 ** base_known + (1 - w) * 10 ** log_p_known) for w in WEIGHTS)))
                token, kind, key = entries
                first = np.diff(token, prepend=-1) != 0  # carries what is known of the token
                fields = [pa.array((token - bounds[row[token]]).astype(np.int32)), pa.array(kind), pa.array(T.signed(key)),
                          pa.array(np.where(first, log_p[token], 0.0)), pa.array(np.where(first, n[token], 0))]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").slice(part.first, rows), pa.array(np.diff(bounds)),
                     pa.array(np.bincount(row[closed & (n > 0)], minlength=rows)),
                     pa.array(base_score), pa.array(spelled),
                     pa.FixedSizeListArray.from_arrays(pa.array(np.stack(mixed, 1).ravel()), len(WEIGHTS))
                     .cast(pa.list_(pa.float64())), pa.array(np.diff(part.bounds)),
                     pa.ListArray.from_arrays(pa.array(np.searchsorted(token, bounds), pa.int32()), pa.StructArray.from_arrays(
                         fields, names=["token", "kind", "key", "log_p", "n"]))],
                    names=["id", "n_tokens", "n_known", "base_score", "spelled", "mixed", "n_bytes", "open"])

    return score


def _tokens(part: T.Slice, words: T.Words, bounds: np.ndarray, common_words: HashTable, common_grams: HashTable):
    """Each token's training count and log probability by the tree, whether parts of it are open, and these parts.

    A word's grams are its own and those of the blanks behind it; a text's first
    token also has the blanks before it.
    """
    gram, row = grams(part)
    begun = np.cumsum(np.bincount(words.starts, minlength=len(part.data))) - 1
    byte_row = row[:len(part.data)]
    token = np.concatenate([np.maximum(begun, words.bounds[byte_row]) + byte_row, bounds[1:] - 1])
    stands, which = distinct(gram)
    found, at = common_grams.find(gram[stands])
    value = np.full(len(stands), np.nan)
    value[found] = common_grams.values["value"][at]
    value = value[which]
    rare = np.flatnonzero(np.isnan(value))
    value[rare] = 0.0
    log_p = np.bincount(token, value, bounds[-1])

    n, unseen = np.zeros(bounds[-1], np.int64), np.ones(len(words.hash), bool)
    found, at = common_words.find(words.hash)
    place = np.arange(len(words.hash)) + words.row
    n[place[found]], unseen[found] = common_words.values["value"][at], False
    parts = np.concatenate([token[rare], place[unseen]])
    order = np.argsort(parts, kind="stable")
    kind = np.repeat(np.array([0, 1], np.int32), [len(rare), int(unseen.sum())])[order]
    is_open = np.zeros(bounds[-1], bool)
    is_open[parts] = True
    return n, log_p, is_open, (parts[order], kind, np.concatenate([gram[rare], words.hash[unseen]])[order])


def document_likelihood(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every document by a model of the six sevenths that are not held out."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    scored = score_texts(documents, documents.where(~held_out))
    return scored.select("doc_id", held_out.alias("held_out"), *(c for c in scored.columns if c != "doc_id"))

"""Reversed search, phrase mining and near-copy vectors against brute force on small made-up rows."""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from eventmart.llm import bitmaps, phrases, search, vectors

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
SMALL = str.maketrans({chr(i): chr(i + 32) for i in range(65, 91)})


@pytest.fixture(scope="module")
def texts() -> list[tuple]:
    """Invented prose of few words, so that phrases and terms repeat, and odd rows."""
    rng = random.Random(5)
    common = ["the", "of", "New", "York", "City", "été", "x1", "red", "wine"]
    out = []
    for i in range(120):
        words = rng.choices(common, k=rng.choice([5, 60]))
        words[2:2] = ["Terms", "of", "the", "Service"] if i % 3 else ["red\t wine"]
        out.append((i, "".join(w + rng.choice([" ", " ", " ", ", ", ".\n", "  "]) for w in words), ["en", "de", None][i % 3]))
    return out + [(200, None, "en"), (201, "", None), (202, "?! ..", "fr"), (203, "word" * 5000, "en"),
                  (204, "Again " * 3000, "en"), (5, out[5][1], "en"), (206, out[5][1], "en")]


@pytest.fixture(scope="module")
def documents(spark, texts):
    rows = [(*r, "n", 1, 2.0) for r in texts]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, phrase string, id int, score double").repartition(4)


def test_best_documents_equal_brute_force(spark, documents, texts, monkeypatch):
    items = [(1, "The terms of service!"), (2, "été"), (3, None), (4, "unheard"), (5, "New York"), (5, "wine"), (None, "the")]
    # Several small indexes must give what one gives.
    monkeypatch.setattr(search, "POSTINGS", 3)
    found = search.best_documents(documents, spark.createDataFrame(items, "item_id long, text string"), best=4).collect()
    docs = [(i, Counter(TERM.findall((t or "").translate(SMALL)))) for i, t, _ in texts]
    many = sum(1 for _, c in docs if c)
    total = sum(sum(c.values()) for _, c in docs)
    wanted = defaultdict(set)
    for item, text in items:
        if item is not None:
            wanted[item] |= set(TERM.findall((text or "").translate(SMALL)))
    expected = []
    for item, terms in wanted.items():
        scores = []
        for i, counts in docs:
            length = 10 + 90 * sum(counts.values()) * many // total
            score = sum(search.term_weight(many, sum(t in c for _, c in docs))
                        * (10**9 * counts[t] // (1000 * counts[t] + 8 * length)) for t in terms if t in counts)
            if score:
                scores.append((-score, i))
        expected += [(item, rank + 1, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:4])]
    assert sorted(map(tuple, found)) == sorted(expected)


def test_search_of_empty_tables(spark, documents):
    items = spark.createDataFrame([(1, "the")], "item_id long, text string")
    assert search.best_documents(documents.where("false"), items).count() == 0
    assert search.best_documents(documents, items.where("false")).count() == 0


def counted_phrases(texts: list[tuple], least: int) -> list[tuple]:
    counts, total = defaultdict(Counter), Counter()
    for _, text, lang in texts:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(SMALL)):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang or "und"] += len(words)
            counts[lang or "und"].update(tuple(words[i:i + k]) for k in range(1, 5) for i in range(len(words) - k + 1))
    rows = []
    for lang, own in counts.items():
        frequent = {p: a for p, a in own.items() if len(p) > 1 and a >= least}
        inner = {p[i:i + k] for p, a in frequent.items() for k in range(2, len(p)) for i in range(len(p) - k + 1)
                 if 100 * a >= 80 * own[p[i:i + k]]}
        scored = []
        for phrase, a in frequent.items():
            if phrase not in inner:
                score, k = min((2_000_000 * a // (own[phrase[:k]] + own[phrase[k:]]), k) for k in range(1, len(phrase)))
                scored.append((-score, -a, " ".join(phrase).encode(), own[phrase[:k]], own[phrase[k:]]))
        rows += [(lang, rank + 1, p.decode(), -a, left, right, total[lang], -score)
                 for rank, (score, a, p, left, right) in enumerate(sorted(scored)[:20])]
    return sorted(rows)


def test_collocations_equal_brute_force(documents, texts):
    found = phrases.collocations(documents, least=6, most=20)
    assert sorted(map(tuple, found.collect())) == counted_phrases(texts, 6)


def test_a_useless_bitmap_changes_nothing(documents, texts, monkeypatch):
    monkeypatch.setattr(phrases, "frequent_bitmap", lambda *_: np.full(bitmaps.BITS // 8, 255, np.uint8))
    found = phrases.collocations(documents, least=6, most=20)
    assert sorted(map(tuple, found.collect())) == counted_phrases(texts, 6)


def test_collocations_of_an_empty_table(documents):
    assert phrases.collocations(documents.where("false")).count() == 0


@pytest.fixture(scope="module")
def points() -> list[tuple]:
    """Random vectors, groups of near copies around some of them, exact copies, and odd rows."""
    rng = np.random.default_rng(7)
    rows = [rng.standard_normal(24) for _ in range(300)]
    for centre in range(6):
        rows += [rows[centre] + rng.standard_normal(24) * 0.12 for _ in range(25)]
    rows += [rows[8] * scale for scale in (1, 1, 1, 3, 1e-30, -1)]
    out = [(i, v.astype(np.float64).tolist(), int(rng.integers(0, 2))) for i, v in enumerate(rows)]
    out += [(900, None, 1), (901, [0.0] * 24, 1), (902, [None] * 24, 1), (903, [math.nan] + [1.0] * 23, 1),
            (904, [math.inf] + [1.0] * 23, 1), (905, out[0][1], None), (906, [1.0, 2.0], 0), (907, [2.0, 4.0], 0), (908, [], 0)]
    return out


def linked(points: list[tuple]) -> dict[int, tuple[int, int]]:
    good = [(i, np.array(v), label) for i, v, label in points
            if label is not None and v and None not in v and np.isfinite(v).all() and any(v)]
    near = defaultdict(set)
    for i, v, label in good:
        for j, w, other in good:
            if i < j and label == other and len(v) == len(w):
                v1, w1 = v / np.abs(v).max(), w / np.abs(w).max()
                if v1 @ w1 / np.linalg.norm(v1) / np.linalg.norm(w1) >= 0.98:
                    near[i].add(j)
                    near[j].add(i)
    out = {}
    for i, *_ in points:
        seen, todo = {i}, [i]
        while todo:
            new = near[todo.pop()] - seen
            seen |= new
            todo += new
        out[i] = (len(near[i]), min(seen))
    return out


@pytest.mark.parametrize("block", [vectors.BLOCK, 7])
def test_near_copies_equal_brute_force(spark, points, block, monkeypatch):
    monkeypatch.setattr(vectors, "BLOCK", block)
    frame = spark.createDataFrame([(*p, 1, "x") for p in points],
                                  "vec_id long, embedding array<double>, label int, root int, id string").repartition(3)
    found = vectors.near_copies(frame).collect()
    assert len(found) == len(points)
    assert {r.vec_id: (r.n_links, r.component_id) for r in found} == linked(points)
    assert all(r.kept == (r.vec_id == r.component_id) for r in found)


def test_repeated_rows_and_empty_tables_of_vectors(spark):
    frame = spark.createDataFrame([(1, [1.0, 2.0], 3), (1, [1.0, 2.0], 3), (2, [1.0, 2.0], 3), (None, [1.0, 2.0], 3)],
                                  "vec_id long, embedding array<float>, label int")
    found = sorted(map(tuple, vectors.near_copies(frame).where("vec_id is not null").collect()))
    assert found == [(1, 2, 1, True), (1, 2, 1, True), (2, 2, 1, False)]
    assert vectors.near_copies(frame.where("vec_id is null")).collect()[0].kept is False
    assert vectors.near_copies(frame.where("false")).count() == 0

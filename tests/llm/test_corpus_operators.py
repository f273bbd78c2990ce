"""Corpus operators on small made-up texts: against brute force, round trips, and odd rows."""

from __future__ import annotations

import hashlib
import itertools
import math
import os
import random
import re
import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark import SparkContext

from eventmart.llm import (
    components,
    decontaminate,
    fingerprints,
    language_model,
    languages,
    pages,
    passages,
    pieces,
    quality,
    similar,
    toxicity,
)

WORD = re.compile(rb"[0-9a-z\x80-\xFF]+")
SYLLABLES = "ka lo mi ne ru ta vo xi zu pe".split()


def prose(rng: random.Random, words: int) -> list[str]:
    return ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(words)]


@pytest.fixture(scope="module")
def corpus() -> list[tuple]:
    """Invented texts with copies, near copies, a shared passage, and odd rows."""
    rng = random.Random(3)
    texts = [" ".join(prose(rng, rng.choice([3, 40, 200]))) for _ in range(30)]
    long = prose(rng, 150)
    near = [long[:i * 20] + ["changed"] + long[i * 20 + 1:] for i in range(1, 6)]
    shared = " ".join(prose(rng, 70))
    texts += [" ".join(long), " ".join(long), *map(" ".join, near)]
    texts += [f"{' '.join(prose(rng, 30))} {shared} {' '.join(prose(rng, 30))}" for _ in range(3)]
    texts += ["", None, "!!! ...", "é", "same " * 300, "x" * 2000]
    return list(enumerate(texts))


@pytest.fixture(scope="module")
def documents(spark, corpus):
    """The corpus with extra columns whose names the operators use themselves."""
    rows = [(i, t, "n", i, None) for i, t in corpus]
    return spark.createDataFrame(rows, "doc_id long, text string, id string, n_words int, score double").repartition(3)


def empty(frame):
    return frame.where("false")


def test_near_duplicates_match_brute_force(documents, corpus):
    sets = {}
    for i, text in corpus:
        words = WORD.findall((text or "").encode().lower())
        sets[i] = {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    links = {i: {j for j in sets if j != i and sets[i] and len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j])}
             for i in sets}
    got = {r.doc_id: r for r in similar.similar_documents(documents).collect()}
    assert {i: r.n_links for i, r in got.items()} == {i: len(x) for i, x in links.items()}
    assert {got[i].class_id for i in range(30, 37)} == {30}
    kept = similar.keep_one_of_each(documents)
    assert kept.columns == documents.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted({r.class_id for r in got.values()})
    assert similar.similar_documents(empty(documents)).count() == 0


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101), (7, 7)], "a long, b long")
    roots = {r.node: r.root for r in components.components(links).collect()}
    assert roots == {**{i: 0 for i in range(1, 41)}, 101: 100}


def test_improbable_pairs_need_few_matches():
    assert similar.fewest_matches(25) < similar.fewest_matches(125) < 100
    assert all(similar.fewest_matches(n, tolerance=0.5) >= similar.fewest_matches(n) for n in (25, 50, 125))


def test_shared_passages_are_found_and_cut(documents, corpus):
    found = {(r.doc_id, r.source): r for r in passages.shared_passages(documents).collect()}
    assert all(found[i, 37].n_words == 70 and found[i, 37].first_word == 30 for i in (38, 39))
    assert found[31, 30].n_words == 150 and found[32, 30].likeness > 0.9
    assert {i for i, _ in found} == {31, 32, 33, 34, 35, 36, 38, 39}
    cut = {r.doc_id: r.text for r in passages.remove_shared_passages(documents).collect()}
    texts = dict(corpus)
    assert 31 not in cut and cut[37] == texts[37]
    assert len(cut[38].split()) == 60 and cut[38].split()[:30] == texts[38].split()[:30]
    assert all(cut[i] == texts[i] for i in [*range(31), 40, 41, 42, 43, 44, 45])
    assert passages.shared_passages(empty(documents)).count() == 0


def test_quality_needs_little_memory_beside_its_sample():
    rng = np.random.default_rng(3)
    sample = rng.random((2000, quality.FEATURES), np.float32)
    texts = pa.RecordBatch.from_pydict({"text": ["some words of an invented text " * 60] * 2000})
    tracemalloc.start()
    model = quality.NeighbourModel(sample, rng.integers(0, 2, 2000), 8, 5)
    learning = tracemalloc.get_traced_memory()[1]
    tracemalloc.reset_peak()
    scores = quality._scores(texts, "text", model)
    scoring = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert learning < sample.nbytes and scoring < 60e6 and len(scores) == 2000


def test_bitmaps_of_seeds_are_released(documents, monkeypatch):
    shared, share = [], SparkContext.broadcast
    monkeypatch.setattr(SparkContext, "broadcast", lambda context, value: shared.append(share(context, value)) or shared[-1])
    found = passages.shared_passages(documents)
    assert len(shared) == 2 and not any(x._jbroadcast.isValid() for x in shared)
    assert found.count()


def test_copies_are_found_whoever_else_holds_their_parts(spark):
    rng = random.Random(5)
    copied = prose(rng, 50)
    # Earlier texts quote every stretch of 30 words of the passage, but none holds all of it.
    quotes = [" ".join(prose(rng, 40) + copied[i:i + 30] + prose(rng, 40)) for i in range(0, 21, 2)]
    whole = [" ".join(prose(rng, 59) + [f"before{i}"] + copied + [f"after{i}"] + prose(rng, 59)) for i in range(2)]
    frame = spark.createDataFrame(list(enumerate(quotes + whole)), "doc_id long, text string")
    found = [r for r in passages.shared_passages(frame).collect() if r.doc_id == 12]
    assert [(r.source, r.first_word, r.n_words, r.likeness) for r in found] == [(11, 60, 50, 1.0)]


def test_loosely_similar_text_does_not_hide_a_passage(spark):
    names = itertools.count()
    copied = [f"same{next(names)}" for _ in range(60)]
    forms = [[f"form{next(names)}" for _ in range(3)] for _ in range(30)]
    texts = []
    for _ in range(2):
        # Invented forms: three words of each line stay, five are filled in anew.
        loose = [w for form in forms for w in form + [f"new{next(names)}" for _ in range(5)]]
        texts.append(" ".join(loose[:120] + copied[:30] + [f"typo{next(names)}"] + copied[31:] + loose[120:]))
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = passages.shared_passages(frame).collect()
    assert len(found) == 1 and found[0].first_word <= 120 and found[0].first_word + found[0].n_words >= 180
    assert found[0].n_words < 80 and found[0].likeness >= 0.8


@pytest.mark.parametrize("every, least", [(5, 0.9), (7, 0.95), (10, 0.99), (20, 1.0)])
def test_most_passages_with_changed_words_are_found(spark, every, least):
    rng, names, rows = random.Random(every), itertools.count(), []
    for i in range(200):
        copied = [f"same{next(names)}" for _ in range(rng.randint(50, 80) // every * every + every - 1)]
        for side in range(2):
            # Invented texts around the passage, and every so many words of it changed.
            around = [f"own{next(names)}" for _ in range(100)]
            own = [f"new{next(names)}" if side and k % every == every - 1 else w for k, w in enumerate(copied)]
            rows.append((2 * i + side, " ".join(around[:50] + own + around[50:])))
    found = passages.shared_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert all(r.source == r.doc_id - 1 and r.likeness >= 0.8 for r in found)
    assert len({r.doc_id for r in found}) >= least * 200


def test_contamination_matches_brute_force(spark, documents, corpus):
    texts = dict(corpus)
    words = texts[38].split()
    items = [(1, " ".join(words[5:25])), (2, "É? ka"), (3, words[3]), (4, ""), (5, None), (None, words[0]), (3, words[4])]
    benchmark = spark.createDataFrame(items, "item_id long, text string")

    def brute(text):
        own, hit, found = WORD.findall((text or "").encode().lower()), set(), set()
        for item, passage in items:
            target = WORD.findall((passage or "").encode().lower())
            n = min(10, len(target))
            windows = {tuple(target[i:i + n]) for i in range(len(target) - n + 1)} if n and item else set()
            for i in range(len(own) - n + 1 if windows else 0):
                if tuple(own[i:i + n]) in windows:
                    hit |= set(range(i, i + n))
                    found.add(str(item))
        return len(own), len(hit), sorted(found)

    want = {i: brute(t) for i, t in corpus}
    for per_pass in (1_000_000, 3):
        got = decontaminate.find_contamination(documents, benchmark, per_pass=per_pass)
        assert {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in got.collect()} == want
    clean = decontaminate.drop_contaminated(documents, benchmark, per_pass=3)
    assert sorted(r.doc_id for r in clean.collect()) == [i for i, w in want.items() if not w[1]]
    assert decontaminate.find_contamination(documents, empty(benchmark)).where("n_hit > 0").count() == 0


def test_fingerprints_follow_the_text(documents, corpus):
    got = {r.doc_id: r for r in fingerprints.fingerprint(documents).collect()}
    order = sorted(corpus, reverse=True)
    for (i, text), (_, following) in zip(order, order[1:] + order[:1]):
        text = text or ""
        half = len(text) // 2
        version = text[:len(text) - half] + (following or "")[:half]
        assert got[i].edited_sha256 == hashlib.sha256(version.encode()).hexdigest() and got[i].n_chars == len(text)
    assert got[30].fingerprint == got[31].fingerprint != got[32].fingerprint
    assert got[31].near_next > 0.6 > 0.05 > got[5].near_next
    assert fingerprints.fingerprint(empty(documents)).count() == 0


def test_peeling_recovers_every_difference():
    rng = random.Random(1)
    lines = [" ".join(prose(rng, 6)) for _ in range(400)]
    a, b = "\n".join(lines[:300]), "\n".join(lines[100:])
    mine, theirs = (Counter(fingerprints.paragraphs([t])[0].tolist()) for t in (a, b))
    want = (mine & theirs).total() / (mine | theirs).total()
    got = fingerprints.likeness(fingerprints.paragraphs([a]), fingerprints.paragraphs([b]))
    assert got[0] == pytest.approx(want)


@pytest.fixture(scope="module")
def vocabulary():
    return pieces.Vocabulary.load(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def test_pieces_round_trip(documents, corpus, vocabulary):
    encoded = pieces.encode(documents, vocabulary)
    assert encoded.where("not intact").count() == 0
    assert {r.doc_id: r.text for r in pieces.decode(encoded, vocabulary).collect()} == {i: t or "" for i, t in corpus}


@pytest.mark.parametrize("text", [" hello", " a  b\n▁é", " 12 the cat"])
def test_n_best_segmentations_match_brute_force(vocabulary, text):
    import pyarrow as pa

    from eventmart.llm.texts import slices
    raw = text.encode()

    def every(at):
        if at == len(raw):
            yield 0.0
        options = [(1, pieces.BYTE_SCORE)] if at < len(raw) else []
        options += [(n, vocabulary.scores[i]) for n in vocabulary.lengths
                    if at + n <= len(raw) and (i := vocabulary.ids.get(raw[at:at + n])) is not None]
        for n, score in options:
            yield from (score + rest for rest in every(at + n))

    _, _, scores, intact = pieces._encode_slice(next(slices(pa.array([text]))), vocabulary, 3)
    assert scores[0] == pytest.approx(sorted(every(0), reverse=True)[:3]) and intact == [True]


def test_every_segmentation_of_the_n_best_is_given(documents, corpus, vocabulary):
    texts = dict(corpus)
    for row in pieces.encode(documents, vocabulary).collect():
        every = [row.ids, *row.others]
        assert len(every) == len(row.scores) == len({tuple(ids) for ids in every})
        for ids, score in zip(every, row.scores):
            assert vocabulary.decode(np.array(ids))[1:].decode() == (texts[row.doc_id] or "")
            assert vocabulary.scores[ids].sum() == pytest.approx(score)


def test_language_model_baseline_and_normalisation(documents, corpus):
    training = documents.where("doc_id % 3 > 0")
    got = {r.doc_id: r for r in language_model.score_texts(documents, training, common_words=5).collect()}
    tokens = {i: [w.lower() for w in re.findall(r"[^\x20\x09-\x0D]+", t or "")] + [""] for i, t in corpus}
    counts = Counter(itertools.chain.from_iterable(w for i, w in tokens.items() if i % 3))
    total = counts.total() + len(counts) + 1
    for i, words in tokens.items():
        assert got[i].base_score == pytest.approx(sum(math.log10((counts[w] + 1) / total) for w in words))
        assert got[i].n_known == sum(counts[w] > 0 for w in words) and got[i].train_tokens == counts.total()
    assert all(got[i].bits_per_byte < 4 for i in range(0, 30, 3) if len(corpus[i][1]) > 100)
    counted = language_model.stored(training.select("text").mapInArrow(
        language_model._counts, "kind int, key long, n long").groupBy("kind", "key").agg({"n": "sum"})
        .withColumnRenamed("sum(n)", "n"), "test")
    tree = language_model.learn(counted)
    for context in (0xFFFFFFFFFF00, int.from_bytes(b"\x00aklak"[:1] + b"olak ", "little")):
        following = np.uint64(context) + np.arange(256, dtype=np.uint64)
        assert (10 ** tree.log_probability(following)).sum() == pytest.approx(1, abs=1e-4)
    assert language_model.score_texts(empty(documents), empty(documents)).count() == 0


def test_contexts_beat_word_frequencies(spark, data_root):
    rows = language_model.document_likelihood(spark, f"{data_root}/sf0.1").where("held_out").collect()
    assert sum(r.score for r in rows) > sum(r.base_score for r in rows)


def test_unknown_words_do_not_sink_a_text(spark):
    rows = [(i, "the cat sat on the mat and the dog sat on the cat") for i in range(20)]
    # Keys made up for the test.
    rows += [(20, 'the key "2abc3ff2ca8fb1e4c565a0eb63815530a948bdde" sat'), (21, "ÑCICORR!! " * 30), (22, None), (23, " \n ")]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    for row in language_model.score_texts(documents, documents.where("doc_id < 20")).collect():
        assert row.base_score - 0.5 < row.score < 0


def test_rare_bits_keep_a_probability():
    levels = [(0, np.array([1], np.uint64), np.array([1e12]), np.array([0.0]), np.array([1.0]))]
    assert np.isfinite(language_model.ContextTree(levels).log_probability(np.array([0x80], np.uint64))).all()


def test_counting_grams_takes_little_memory():
    rng = random.Random(3)
    texts = pa.array([" ".join(prose(rng, 400)) for _ in range(2000)])
    batch = pa.RecordBatch.from_arrays([texts], names=["text"])
    assert texts.nbytes > 4 << 20
    tracemalloc.start()
    try:
        assert sum(len(counted) for counted in language_model._counts(iter([batch]))) > 0
        assert tracemalloc.get_traced_memory()[1] < 110 << 20
    finally:
        tracemalloc.stop()


def test_every_context_counts_whatever_is_looked_up_without_a_join(documents):
    training = documents.where("doc_id % 3 > 0")
    want = {r.doc_id: r for r in language_model.score_texts(documents, training).collect()}
    for room in (0, 300):
        got = language_model.score_texts(documents, training, common_grams=room, common_words=room // 10).collect()
        assert len(got) == len(want)
        for row in got:
            assert tuple(row) == pytest.approx(tuple(want[row.doc_id]))


PAGE = """<html><head><title>t</title><script>var a="</div>"</script></head><body><nav><a href=x>Menu</a></nav>
<div class="post-{n}"><p>First &amp; <b>bold</b>\n text {n}.<p>Second<br>line of running text that is long enough.
<div class="comments"><p>A reader says hello</div></div><aside>More</aside><footer>&copy; us</footer></body></html>"""


def test_pages_give_their_article(spark):
    rows = [(n, "http://h.example/a", PAGE.replace("{n}", str(n)), "x") for n in range(3)]
    rows += [(3, None, None, "x"), (4, "bad", "", "x"), (5, "http://h.example/b", "just text, no tags", "x"),
             (6, "http://h.example/c", "<div class='post'><a \"broken", "x")]
    frame = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    got = {r.page_id: r for r in pages.extract(frame).collect()}
    for n in range(3):
        assert got[n].text == f"First & bold text {n}.\nSecond line of running text that is long enough."
        assert got[n].n_chars == len(got[n].text)
    assert got[3].text == got[4].text == "" and len(got) == 7
    assert pages.extract(empty(frame)).count() == 0


@pytest.mark.parametrize("share", ["", "<div class=share>Send this to a friend</div>"])
def test_headline_and_lead_belong_to_the_article(share):
    body = "<p>Running text of the article, which goes on for a while.</p>" * 5
    page = f"""<body><nav><a href=x>Menu</a></nav><article><h1>Headline</h1><p>The lead.</p>{share}<div class=body>{body}</div>
        </article><div><a href=y>Other article</a> <a href=z>And another</a></div></body>"""
    found = pages.blocks(page)
    text = pages.text_at(found, pages.best_path(found)).split("\n")
    assert text[:2] == ["Headline", "The lead."] and len(text) == 7 and text[2].startswith("Running")


@pytest.mark.parametrize("before, after", [
    ("<form id=page><h1>Headline</h1>", "</form>"),
    ("<div class='social-science'><h1>Headline</h1>", "</div>"),
    ("<div class='menu-planning-post'>", "</div>"),
    ("<form><div class='[&>p]:mt-4 post'>", "</div></form>"),
])
def test_articles_in_containers_with_misleading_names(before, after):
    body = "<p>Running text of the article, which goes on for a while, so that it is a whole paragraph of it.</p>" * 5
    rest = "<div class=comments><p>A reader says hello</p></div><div class=cookies>We use cookies</div>"
    for page in (f"{before}<nav><a href=x>Menu</a></nav>{body}{rest}{after}", f"{before}{body}{after}{rest}"):
        found = pages.blocks(page)
        text = pages.text_at(found, pages.best_path(found)).split("\n")
        assert text == ["Headline"] * ("Headline" in before) + [body[3:].split("</p>")[0]] * 5


def test_comments_longer_than_the_article_stay_out():
    article = "<div class=post><p>A short article, but still one whole paragraph of text that somebody wrote and put here.</p></div>"
    comments = "<div class=comments>" + "<p>A reader has very much to say about this article and about others.</p>" * 20 + "</div>"
    for title in ("", "<h1>Headline</h1>"):
        found = pages.blocks(f"<body>{title}{article}{comments}</body>")
        assert "reader" not in pages.text_at(found, pages.best_path(found))


def test_every_repeated_window_is_covered(spark):
    """Against brute force: copies of passages with different surroundings, of whole texts, and within one text."""
    rng = np.random.default_rng(5)
    texts = [[f"w{i}" for i in rng.integers(0, 3000, rng.integers(40, 400))] for _ in range(60)]
    for _ in range(150):
        source = texts[rng.integers(len(texts))]
        start, size = rng.integers(len(source)), rng.integers(45, 200)
        own = [f"w{i}" for i in rng.integers(0, 3000, rng.integers(0, 90))]
        at = rng.integers(len(own) + 1)
        texts.append(own[:at] + source[start:start + size] + own[at:])
    texts += [texts[3]] * 20 + [texts[5] + texts[5]]
    first, expected = {}, set()
    for i, text in enumerate(texts):
        for j in range(len(text) - 49):
            if first.setdefault(tuple(text[j:j + 50]), i) < i:
                expected.update((i, k) for k in range(j, j + 50))
    frame = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    rows = passages.shared_passages(frame).collect()
    covered = {(r.doc_id, k) for r in rows for k in range(r.first_word, r.first_word + r.n_words)}
    assert expected and expected <= covered and len(covered) < 1.1 * len(expected)
    assert all(r.source < r.doc_id for r in rows)


def test_languages_of_odd_texts(spark, documents):
    texts = [("aa", "kalo mine kalo ruta " * 5), ("bb", "xizu pevo xizu pexi " * 5), (None, "zzz")] * 2
    known = spark.createDataFrame(texts, "lang string, text string")
    profiles = languages.learn_profiles(known)
    asked = spark.createDataFrame([(1, "Kalo mine"), (2, "pevo xizu"), (3, None), (4, "12 !"), (5, "")],
                                  "doc_id long, text string")
    got = {r.doc_id: (r.lang_pred, r.score) for r in languages.identify(asked, profiles).collect()}
    assert (got[1][0], got[2][0]) == ("aa", "bb") and got[3] == got[4] == got[5] == ("und", 0.0)
    nothing = languages.identify(asked, languages.learn_profiles(empty(known))).collect()
    assert {r.lang_pred for r in nothing} == {"und"}


def test_misspelt_terms_and_quotations():
    lexicon = toxicity.Lexicon({"grumbold": 3.0, "snark": 2.0})  # invented terms
    assert lexicon.weight("grumbold") == (3.0, 0.0) and lexicon.weight("grumbld") == (0.0, 3.0)
    assert lexicon.weight("grmbld") == (0.0, 0.0) and lexicon.similar("snarks") == ["snark"]
    assert toxicity.context('they said "', '" yesterday') < toxicity.context("he is a ", " man") \
        < toxicity.context("you are a ", "!")


@pytest.mark.parametrize("query, label, least", [
    (quality.document_quality, "quality", 0.95), (toxicity.document_toxicity, "toxic", 0.93)])
def test_held_out_accuracy(spark, data_root, query, label, least):
    folder = f"{data_root}/sf0.1"
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    rows = query(spark, folder).where("held_out").join(labels, "doc_id").select("predicted", label, "score").collect()
    assert sum(r[0] == r[1] for r in rows) / len(rows) > least and all(0 <= r.score <= 1 for r in rows)


def test_classifiers_without_labels(documents, spark):
    labels = spark.createDataFrame([], "doc_id long, quality int")
    assert {r.score for r in quality.score_texts(documents.select("doc_id", "text"), quality.learn(
        documents, labels, "quality")).collect()} == {0.5}
    scores = toxicity.score_texts(documents, toxicity.learn(documents, labels, "quality")).collect()
    assert len(scores) == documents.count() and len({r.score for r in scores}) == 1


def test_language_accuracy(spark, data_root):
    folder = f"{data_root}/sf0.01"
    known = {r.doc_id: r.lang for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    rows = languages.document_languages(spark, folder).collect()
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 5 == 0) for r in rows)
    assert sum(known[r.doc_id] == r.lang_pred for r in rows) / len(rows) > 0.97


def test_number_signs_are_no_letters(spark):
    known = spark.createDataFrame([(1, "some plain words", "en")], "doc_id long, text string, lang string")
    asked = spark.createDataFrame([(1, "\u00bd \u00b2 12"), (2, "\u2167"), (3, "12 words")], "doc_id long, text string")
    got = {r.doc_id: r.lang_pred for r in languages.identify(asked, languages.learn_profiles(known)).collect()}
    assert got == {1: "und", 2: "und", 3: "en"}


def test_a_column_named_like_the_score_gives_way(spark):
    frame = spark.createDataFrame([(1, "a text", "old")], "doc_id long, text string, score string")
    assert [tuple(r) for r in quality.score_texts(frame, None).collect()] == [(1, 0.5)]

"""Corpus operations on texts against plain Python versions over small rows."""

from __future__ import annotations

import random
import re
import tracemalloc
import zlib
from collections import Counter
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest

from tallyspark.llm.blocks import bits_for, in_blocks, part_bounds, questions, shared_elsewhere
from tallyspark.llm.language_model import score_texts
from tallyspark.llm.passage_dedup import remove_repeated_passages
from tallyspark.llm.substring_dedup import remove_repeated_strings
from tallyspark.llm.text_near_dedup import _crowds, near_duplicate_texts
from tallyspark.llm.windows import distinct, windows_of
from tallyspark.llm.words import multipliers

SCHEMA = "doc_id long, text string, block int, kept string, component_id string"


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lowered(text):
    return (text or "").translate({i: i + 32 for i in range(65, 91)})


@pytest.fixture(scope="module")
def texts():
    """Made-up texts with copies, near copies, shared passages and odd rows."""
    rng = random.Random(5)
    vocabulary = ["".join(rng.choices("abcdeéñß", k=rng.randint(1, 7))) for _ in range(400)]
    prose = lambda n: " ".join(rng.choices(vocabulary, k=n))
    passage = prose(50)
    out = [prose(rng.randint(30, 120)) for _ in range(40)]
    out += [f"{prose(20)} {passage}\n{prose(20)}" for _ in range(8)]
    for base in out[:6]:
        changed = base.split(" ")
        changed[3] = "other"
        out += [base, " ".join(changed), base.upper()]
    out += [None, "", " \t\n", "one", "One", "a b", "x" * 300, "x" * 120, "la " * 90, "日本 語 " * 20]
    return [(i, t) for i, t in enumerate(out)] + [(3, out[3]), (None, out[4]), (None, None)]


@pytest.fixture(scope="module")
def documents(spark, texts):
    return spark.createDataFrame([(i, t, 1, "x", "y") for i, t in texts], SCHEMA)


def marked(n, starts, length):
    gone = [False] * n
    for s in starts:
        gone[s : s + length] = [True] * length
    return gone


def test_passages(documents, texts):
    split = [(i, words_of(t)) for i, t in texts]
    seen = Counter(tuple(w[k : k + 35]) for _, w in split for k in range(len(w) - 34))
    expected = Counter()
    for i, w in split:
        gone = marked(len(w), [k for k in range(len(w) - 34) if seen[tuple(w[k : k + 35])] > 1], 35)
        expected[i, len(w), sum(gone), " ".join(x for x, g in zip(w, gone, strict=True) if not g)] += 1
    found = remove_repeated_passages(documents).collect()
    assert Counter((r.doc_id, r.n_words, r.n_removed, r.kept_text) for r in found) == expected
    assert all(sum(s.end - s.start for s in r.repeats) == r.n_removed for r in found)


def test_strings(documents, texts):
    last = 1 << 60
    coded = [(last if i is None else i, (t or "").encode()) for i, t in texts]
    first = {}
    for i, t in coded:
        for k in range(len(t) - 49):
            first[t[k : k + 50]] = min(i, first.get(t[k : k + 50], last))
    expected = Counter()
    for i, t in coded:
        gone = marked(len(t), [k for k in range(len(t) - 49) if first[t[k : k + 50]] < i], 50)
        expected[i, len(t), bytes(x for x, g in zip(t, gone, strict=True) if not g)] += 1
    found = remove_repeated_strings(documents).collect()
    assert Counter((last if r.doc_id is None else r.doc_id, r.n_bytes, bytes(r.kept)) for r in found) == expected


def test_anchors_are_dealt_evenly_and_answered_in_little_memory():
    """Every part of the hash range gets its share of the anchors of random bytes, and answers like a plain search."""
    rng = np.random.default_rng(7)
    items, parts = multipliers(256, 3)[rng.integers(0, 256, 400_000)], 16
    found = windows_of(items, np.array([0, len(items)]), 50, 26)
    anchors = distinct([found.seeds()])
    assert np.diff(part_bounds(anchors, parts)).max() < 1.5 * len(anchors) / parts

    late = 1 << 30  # blocks from here on hold rows without an id
    sent = {b: np.unique(rng.choice(anchors, 20_000)) for b in (5, late + 1, 2, late, 9)}
    asked = pa.concat_tables([questions(b, 1, values, 1) for b, values in sent.items()])
    tracemalloc.start()
    try:
        answers = shared_elsewhere(asked)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert peak < 50 * sum(map(len, sent.values()))
    for b, values in sent.items():
        elsewhere = [np.isin(values, other) for c, other in sent.items() if c != b]
        earlier = [np.isin(values, other) for c, other in sent.items() if min(c, late) < min(b, late)]
        bits = bits_for(answers.filter(pc.equal(answers["block"], b)), 1, values, 1)
        assert (bits[0] == np.any(elsewhere, axis=0)).all()
        assert (bits[1] == (np.any(earlier, axis=0) if earlier else False)).all()


@pytest.mark.parametrize("crowd", [2, 40])
def test_near_copies(documents, texts, monkeypatch, crowd):
    monkeypatch.setattr("tallyspark.llm.text_near_dedup._CROWD", crowd)
    sets = []
    for i, t in texts:
        w = words_of(lowered(t))
        sets.append((i, {tuple(w[k : k + 4]) for k in range(max(1, len(w) - 3))} if w else set()))
    component = {i: i for i, _ in sets if i is not None}
    for _ in sets:
        for i, a in sets:
            for j, b in sets:
                if i is not None and j is not None and a and b and 100 * len(a & b) >= 85 * len(a | b):
                    component[i] = component[j] = min(component[i], component[j])
    found = near_duplicate_texts(documents, words=4, percent=85).collect()
    expected = Counter((i, len(s), component.get(i)) for i, s in sets)
    assert Counter(tuple(r) for r in found) == expected


def test_near_copies_that_share_one_rare_shingle_and_a_crowded_template(spark, monkeypatch):
    """Texts of 100 shingles: all share 91 (similarity 0.835), and two pairs share one more (0.852)."""
    monkeypatch.setattr("tallyspark.llm.blocks.in_blocks", partial(in_blocks, block_bytes=4000))
    template = [f"t{i}" for i in range(94)]
    rows = []
    for i in range(60):
        own = [f"own{i}x{k}" for k in range(9)]
        if i in (10, 20, 30, 40):
            own[0] = f"pair{i // 25}"
        rows.append((i, " ".join(template + own)))
    found = near_duplicate_texts(spark.createDataFrame(rows, "doc_id long, text string"), words=4, percent=85)
    assert {r.doc_id: r.component_id for r in found.collect()} == {i: {20: 10, 40: 30}.get(i, i) for i in range(60)}


def test_texts_of_one_template_meet_in_few_crowds(spark):
    """Each of 300 texts holds most of 30 common shingles; a hundred others hold one that stands alone."""
    rng = random.Random(3)
    entries = [(i, shingle) for i in range(300) for shingle in range(30) if rng.random() < 0.9] + [(i, 99) for i in range(300, 400)]
    sizes = Counter(shingle for _, shingle in entries)
    frame = spark.createDataFrame([(i, s, sizes[s]) for i, s in entries], "class_id long, shingle long, n_texts long")
    crowds = {r.shingle: r.crowd for r in _crowds(frame).collect()}
    assert set(crowds) == set(sizes) and crowds[99] == 99
    assert len({(crowds[s], i) for i, s in entries}) < 2 * 400


def test_groups_of_near_copies_are_linked_in_few_shuffles(spark):
    """Every stage leaves files for each of its tasks, so many small ones fill the disk of a widely dealt table."""
    rows = []
    for i in range(120):
        words = [f"g{i % 6}x{k}" for k in range(100)]
        words[i // 6 * 5] = f"own{i}"
        rows.append((i, " ".join(words)))
    context = spark.sparkContext
    context.setJobGroup("near copies", "near copies")
    try:
        found = near_duplicate_texts(spark.createDataFrame(rows, "doc_id long, text string"), words=4, percent=85).collect()
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    assert {r.doc_id: r.component_id for r in found} == {i: i % 6 for i in range(120)}
    tracker = context.statusTracker()
    stages = {s for j in tracker.getJobIdsForGroup("near copies") for s in tracker.getJobInfo(j).stageIds}
    ran = [s for s in stages if (info := tracker.getStageInfo(s)) and info.numCompletedTasks]
    assert 0 < len(ran) < 100


def test_an_equal_text_without_an_id_hides_no_near_copies(spark):
    words = [f"w{i}" for i in range(100)]
    rows = [(None, " ".join(words)), (5, " ".join(words)), (6, " ".join([*words, "more"]))]
    found = near_duplicate_texts(spark.createDataFrame(rows, "doc_id long, text string").coalesce(1))
    assert {r.doc_id: r.component_id for r in found.collect()} == {None: None, 5: 5, 6: 5}


def test_rows_without_an_id_come_last_in_many_blocks(spark, monkeypatch):
    monkeypatch.setattr("tallyspark.llm.blocks.in_blocks", partial(in_blocks, block_bytes=2000))
    rng = random.Random(8)
    texts = [" ".join(str(rng.random()) for _ in range(20)) for _ in range(40)]
    rows = [(None, t) for t in texts] * 2 + [(i, t) for i, t in enumerate(texts[:30])]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    blocks = in_blocks(frame, "doc_id", "text", 2000).rows.groupBy("block").agg({"doc_id": "count", "*": "count"}).collect()
    assert sum(r["count(doc_id)"] == 0 for r in blocks) > 10
    assert max(r.block for r in blocks if r["count(doc_id)"]) < min(r.block for r in blocks if not r["count(doc_id)"])
    found = remove_repeated_strings(frame).collect()
    assert Counter((r.doc_id is None, len(r.kept) == r.n_bytes) for r in found) == {(False, True): 30, (True, False): 60, (True, True): 20}


def test_scores(documents, texts):
    tokens = [(i, [*words_of(lowered(t)), None]) for i, t in texts]
    held = lambda i: zlib.crc32(("" if i is None else str(i)).encode()) % 7 == 2
    counts = Counter(w for i, ws in tokens if not held(i) for w in ws)
    found = score_texts(documents).collect()
    known = Counter((i, held(i), len(ws), sum(counts[w] > 0 for w in ws), sum(counts.values())) for i, ws in tokens)
    assert Counter(tuple(r)[:5] for r in found) == known
    assert all(r.score < 0 and r.base_score < 0 for r in found)


def test_every_preceding_word_has_a_restaurant_of_its_own(spark, monkeypatch):
    """Two hundred words, each always followed by a partner of its own, in one block or many."""
    rng = random.Random(6)
    pairs = [f"a{i} b{i}" for i in range(200)]
    rows = [(i, " ".join(rng.choices(pairs, k=60))) for i in range(400)] + [(1000, " ".join(f"a{i} b{i}" for i in range(50))), (1001, " ".join(f"a{i} b{i + 1}" for i in range(50)))]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    scores = []
    for size in (8 << 20, 20_000):
        monkeypatch.setattr("tallyspark.llm.blocks.in_blocks", partial(in_blocks, block_bytes=size))
        found = {r.doc_id: r.score for r in score_texts(frame).collect()}
        assert found[1000] > found[1001] + 50
        scores.append(found[1000])
    assert scores[0] == pytest.approx(scores[1], rel=0.02)


def test_model_beats_word_counts_on_held_out_texts(spark, data_dir):
    found = score_texts(spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")).where("held_out")
    score, base = found.selectExpr("sum(score)", "sum(base_score)").first()
    assert score > base


@pytest.mark.parametrize("operation", [remove_repeated_passages, remove_repeated_strings, near_duplicate_texts, score_texts])
def test_empty_tables(spark, operation):
    assert operation(spark.createDataFrame([], SCHEMA)).collect() == []

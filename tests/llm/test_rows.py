"""Packing, rules, mixing, vectors, personal data and URLs over small rows."""

from __future__ import annotations

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import GroupedData
from pyspark.sql import functions as F

from tallyspark.llm import quality_rules as quality
from tallyspark.llm.embedding_dedup import near_duplicate_vectors
from tallyspark.llm.mixing import mix_to_targets
from tallyspark.llm.packing import pack
from tallyspark.llm.personal_data import _words_around, remove_personal_data
from tallyspark.llm.queries import mix
from tallyspark.llm.tokens import token_pieces
from tallyspark.llm.url_filter import DigestArray, Rule, judge_urls


def test_pieces_equal_direct_encoding_and_fit(spark):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    texts = [None, "", "It's  a \n\n test ", "a<|endoftext|> b", "wide\u2003 \n space", "many words " * 40, "many words " * 7]
    rows = pack(token_pieces(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), path, 32), 32).collect()
    for i, text in enumerate(texts):
        ids = [*Tokenizer.from_file(path).encode(text or "", add_special_tokens=False).ids, 0]
        own = sorted((r.piece, r.start, r.length, r.ids_crc32) for r in rows if r.doc_id == i)
        assert [(s, n) for _, s, n, _ in own] == [(s, n) for s, n in zip(np.cumsum([0, *(x[2] for x in own)]), (x[2] for x in own), strict=False)]
        assert all(zlib.crc32(np.array(ids[s : s + n], "<u4").tobytes()) == crc for _, s, n, crc in own)
        assert sum(n for _, _, n, _ in own) == len(ids) and all(n == 32 for _, _, n, _ in own[1:])


def test_sequences_have_no_gaps_and_are_few(spark):
    rng = random.Random(1)
    lengths = [rng.randint(1, 100) for _ in range(2000)]
    packed = pack(spark.createDataFrame([(n, "x") for n in lengths], "length int, offset string"), 100).collect()
    bins = defaultdict(list)
    for row in packed:
        bins[row.sequence_id].append((row.offset, row.length))
    for places in bins.values():
        places.sort()
        assert all(a + n == b for (a, n), (b, _) in zip(places, places[1:], strict=False)) and places[0][0] == 0
        assert sum(n for _, n in places) <= 100
    assert len(bins) <= 1.02 * sum(lengths) / 100 + 1
    assert sorted(r.length for r in packed) == sorted(lengths)


def test_lengths_that_do_not_fit_are_refused(spark):
    with pytest.raises(ValueError):
        pack(spark.createDataFrame([(101,)], "length int"), 100)


def test_ledger_measures_and_ablations(spark):
    texts = [None, "", "a b c a b c", "x\nx\n\ny", "# | #", "é ü " * 30, "word " * 49]
    frame = spark.createDataFrame([(i, t, 7) for i, t in enumerate(texts)], "doc_id int, text string, n_words int")
    ledger = quality.rule_ledger(frame)
    rows = {r.doc_id: r for r in ledger.collect()}
    measured = [tuple(rows[i][c] for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")) for i in range(5)]
    assert measured == [(0, 0, 0, 0, 0), (0, 0, 0, 0, 0), (6, 6, 0, 0, 6), (3, 3, 0, 1, 0), (3, 3, 3, 0, 0)]
    effects = {r.rule: r for r in quality.ablations(ledger, "base").collect()}
    assert (effects["few_words"].n_failed, effects["repeated_words"].n_failed) == (6, 3)
    assert effects["repeated_words"].n_kept_without == 1


def test_no_text_leaves_the_corpus_for_its_length(spark):
    failed = [(quality.bits((name,)),) for name in ("few_words", "many_words")]
    assert spark.createDataFrame(failed, "failed_rules long").where(quality.passes("corpus")).count() == 2
    assert spark.createDataFrame(failed[1:], "failed_rules long").where(quality.passes("v2")).count() == 1


def test_mix_meets_its_targets(spark):
    rows = [(i, "en" if i % 4 else "de", "big" if i % 3 else None, 10) for i in range(12000)]
    frame = spark.createDataFrame(rows, "doc_id long, lang string, source string, n long")
    mixed = mix_to_targets(frame, F.col("n"), {"lang": {"de": 0.5}, "source": {"big": 0.4}}, ["doc_id"]).cache()
    share = mixed.agg(F.avg((F.col("lang") == "de").cast("int")), F.avg((F.coalesce("source", F.lit("")) == "big").cast("int"))).first()
    assert share[0] == pytest.approx(0.5, abs=0.03) and share[1] == pytest.approx(0.4, abs=0.03)
    assert mix_to_targets(frame.limit(0), F.col("n"), {"lang": {"de": 0.5}}, ["doc_id"]).count() == 0


def test_most_documents_stay_where_targets_follow_the_corpus(spark):
    text = "word " * 120
    rows = [(i, "en" if i % 10 else "de", f"src{i % 20}" if i % 200 else None, text) for i in range(4000)]
    mixed = mix(spark.createDataFrame(rows, "doc_id long, lang string, source string, text string")).cache()
    assert mixed.count() > 2400
    assert len({r.source for r in mixed.select("source").distinct().collect()}) == 21
    share = mixed.where("lang = 'de'").count() / mixed.count()
    assert 0.1 < share < 0.14


def test_a_mix_moves_common_and_rare_languages_together(spark):
    rows = [(i, "de" if i % 5 == 0 else "en", "src", "word " * 120) for i in range(5000)]
    mixed = mix(spark.createDataFrame(rows, "doc_id long, lang string, source string, text string")).cache()
    assert mixed.where("lang = 'de'").count() / mixed.count() == pytest.approx(1 / 3, abs=0.02)
    assert mixed.where("lang = 'de'").count() == 1000


def test_a_mix_keeps_the_least_share_asked_for(spark):
    rows = [(i, "rare" if i % 50 == 0 else "common") for i in range(10000)]
    frame = spark.createDataFrame(rows, "doc_id long, source string")
    mixed = mix_to_targets(frame, F.lit(1), {"source": {"rare": 0.5}}, ["doc_id"], least_kept=0.7)
    assert mixed.count() == pytest.approx(7000, rel=0.03)


@pytest.mark.parametrize("block", [50, 5])
def test_vectors(spark, block):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(12, 8))
    rows = [(i, (centres[i % 12] + rng.normal(size=8) * rng.choice([0.05, 0.3, 1.0])).tolist()) for i in range(400)]
    rows += [(400 + i, rows[5][1]) for i in range(30)]
    odd = [None, [], [0.0] * 8, [float("nan")] * 8, [None] + [1.0] * 7, [1.0, 2.0]]
    frame = spark.createDataFrame(rows + list(enumerate(odd, 500)), "vec_id long, embedding array<double>")
    found = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in near_duplicate_vectors(frame, block=block).collect()}
    unit = np.array([v for _, v in rows])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.9
    label = np.arange(len(rows))
    for _ in rows:
        label = np.array([label[near].min() for near in linked])
    assert found == {i: (int(linked[i].sum()) - 1, int(label[i]), label[i] == i) for i in range(len(rows))} | {i: (0, i, True) for i in range(500, 506)}


def test_vectors_are_not_copied_more_often_in_a_larger_table(spark, monkeypatch):
    compared = []

    def watch(self, *arguments):
        compared.append(self._df.count())
        return compare(self, *arguments)

    compare = GroupedData.applyInArrow
    monkeypatch.setattr(GroupedData, "applyInArrow", watch)
    vectors = np.random.default_rng(5).normal(size=(3000, 8)).tolist()
    near_duplicate_vectors(spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<double>"), block=10)
    assert compared[0] < 45 * 3000


def test_personal_data_and_terms_that_reveal_it(spark):
    # Made up for the test: an address, a name that always stands beside it, and numbers.
    rng = random.Random(2)
    noise = lambda n: " ".join("".join(rng.choices("bcdfgklmnprst", k=6)) for _ in range(n))
    rows = [(i, f"{noise(8)} Quasimodo {noise(2)} bell@notre.example.com {noise(8)}") for i in range(12)]
    rows += [(i, noise(12)) for i in range(12, 200)]
    rows += [(200, f"{noise(3)} quasimodo. {noise(3)}"), (201, None), (202, "1.2.3.400 1.2.3.4, 4111 1111 1111 1111 +1 (555) 123-4567"), (None, "a@b.c")]
    found = {r.doc_id: r for r in remove_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [s.kind for s in found[0].personal_spans] == ["term", "email"]
    assert "[related to email]." in found[200].text
    assert found[201].text is None and found[201].personal_spans == []
    assert found[202].text == "1.2.3.400 [ip], [card] [phone]"
    assert found[None].text == "[email]"
    assert all(not found[i].personal_spans for i in range(12, 200))


def test_a_signature_reveals_its_address_and_copies_count_once(spark):
    # Made up for the test: letters with one signature, one of them sent many times, and a name without an address.
    rng = random.Random(4)
    noise = lambda n: " ".join("".join(rng.choices("bcdfgklmnprst", k=6)) for _ in range(n))
    letters = [f"{noise(20)} Yours Esmeralda of Notredame Bells Ltd esme@bells.example.com" for _ in range(30)]
    texts = letters + [letters[0]] * 300 + [noise(12) for _ in range(400)] + [f"{noise(9)} Esmeralda {noise(9)}"]
    copied = f"{noise(8)} Frollo frollo@notre.example.com"
    texts += [copied] * 50
    found = remove_personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id").collect()
    assert all("Esmeralda" not in r.text and "Notredame" not in r.text for r in found)
    assert "Frollo" in found[-1].text


def test_terms_beside_a_widespread_identifier_stay(spark):
    # Made up for the test: half of all texts end with one address. A word that half of its texts share with
    # the address tells nothing about it; a name that occurs nowhere else does.
    rng = random.Random(6)
    noise = lambda n: " ".join("".join(rng.choices("bcdfgklmnprst", k=6)) for _ in range(n))
    address = " office@notre.example.com"
    texts = [f"{noise(5)} harvest{address * (i % 2)}" for i in range(20)] + [noise(5) + address * (i % 2) for i in range(200)]
    texts += [f"{noise(5)} phoebus{address}" for _ in range(5)]
    rows = [(None if i % 3 else i, text) for i, text in enumerate(texts)]
    found = [r.text for r in remove_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()]
    assert sum("harvest" in text for text in found) == 20
    assert sum("phoebus" in text for text in found) == 0 and sum("[related to email]" in text for text in found) == 5


def test_neighbours_of_an_identifier_are_whole_words():
    text = "one " + "x" * 5000 + " <a@b.example.com>," + "y" * 5000 + " three"
    start = text.index("a@b")
    assert _words_around(text, start, start + len("a@b.example.com"), 2) == ["one", "x" * 5000, "three"]
    assert _words_around("a@b.c", 0, 5, 2) == []


def test_urls(spark):
    rules = [Rule("net", "/", "block"), Rule("example.net", "/en/", "allow")]
    urls = {"http://A.Example.NET/en/x?y": ("a.example.net", "/en/x", "example.net/en/", "allow"), "http://b.net/": ("b.net", "/", "net/", "block"), "http://b.net": ("b.net", "", None, "allow"), "x://planet/": ("planet", "/", None, "allow"), None: ("", "", None, "allow"), "b.net/": ("", "", None, "allow")}
    frame = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)], "page_id int, url string, host string")
    assert [tuple(r)[1:] for r in judge_urls(frame, rules).orderBy("page_id").collect()] == list(urls.values())


def test_colliding_digests_are_told_apart(monkeypatch):
    monkeypatch.setattr("tallyspark.llm.url_filter.xxhash.xxh3_64_intdigest", lambda text: len(text))
    known = DigestArray([Rule("a", "/", "allow"), Rule("b", "/", "block")])
    assert [known.texts[i] if i >= 0 else None for i in known.find(np.array(["b/", "a/", "c/", "long/"], dtype=object))] == ["b/", "a/", None, None]

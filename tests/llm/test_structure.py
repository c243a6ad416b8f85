"""Conversation repair, license wording and runs of words, each against a plain version."""

from __future__ import annotations

import heapq
import random

import pytest

from tallyspark.llm.conversation_repair import cheapest_edits, repair_conversations
from tallyspark.llm.license_scan import find_licenses
from tallyspark.llm.license_templates import NAMES, NOTICES, Template
from tallyspark.llm.periodic_runs import periodic_runs

FOLLOWERS = {"": "su", "s": "u", "u": "a", "a": "u"}


def first_cheapest(code: str) -> tuple[int, str]:
    """Search all edits by cost and then letters."""
    heap, seen = [(0, "", 0, "")], set()
    while True:
        cost, letters, read, last = heapq.heappop(heap)
        if read == len(code) and last in ("", "a"):
            return cost, letters
        if (read, last) in seen:
            continue
        seen.add((read, last))
        written = [role for role in FOLLOWERS[last] if role != "s"]
        for role in written:
            heapq.heappush(heap, (cost + 3, letters + "I", read, role))
        if read == len(code):
            continue
        heapq.heappush(heap, (cost + 4, letters + "D", read + 1, last))
        row = code[read]
        if row != "-":
            stays = cost + 3 * row.isupper()
            if row.lower() in FOLLOWERS[last]:
                heapq.heappush(heap, (stays, letters + "K", read + 1, row.lower()))
            for role in written:
                heapq.heappush(heap, (stays + 3, letters + "R", read + 1, role))


def test_repairs_are_the_first_of_the_cheapest():
    rng = random.Random(5)
    for _ in range(3000):
        code = "".join(rng.choice("suaxSUAX-uaua") for _ in range(rng.randint(0, 14)))
        assert cheapest_edits(code) == first_cheapest(code), code


def test_a_very_long_conversation_is_repaired():
    cost, letters = cheapest_edits("ua" * 10_000 + "u")
    assert (cost, letters) == (3, "K" * 20_001 + "I")


def test_faults_and_repair_of_conversations(spark):
    # Invented chat turns.
    turns = [
        (1, 0, "user", "Hello?"),
        (1, 1, "assistant", "Yes."),
        (1, 1, "assistant", "Yes."),
        (1, 4, "assistant", "Cut o"),
        (2, None, None, None),
        (None, 7, "user", "No id."),
    ]
    rows = spark.createDataFrame(turns, "conv_id long, turn int, role string, text string").selectExpr("*", "1 AS cost", "'x' AS rows")
    every = spark.createDataFrame([(1,), (2,), (3,), (3,)], "conv_id long")
    found = {r.conv_id: r for r in repair_conversations(rows, every).collect()}
    assert set(found) == {1, 2, 3, None}
    one = found[1]
    assert (one.gaps, one.blank, one.duplicate, one.truncated, one.illegal) == (2, 0, 1, 1, 2)
    assert (one.cost, one.audit) == (8, "KKDD")
    assert [tuple(t) for t in one.repaired] == [("user", "Hello?"), ("assistant", "Yes.")]
    assert (found[2].blank, found[2].audit, found[2].repaired) == (1, "D", [])
    assert tuple(found[3])[1:] == (0, 0, 0, 0, 0, 0, "", [])
    assert [tuple(t) for t in found[None].repaired] == [("user", "No id."), ("assistant", "")]
    assert repair_conversations(rows.limit(0)).count() == 0


def license_matches(spark, texts, templates):
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "0 AS n_words", "0 AS matches")
    return {r.doc_id: r for r in find_licenses(rows, templates).collect()}


def test_optional_and_free_words_may_vary_and_others_may_not(spark):
    templates = [Template("x", "use [and [re] use] of {2} work"), Template("y", "[the] end")]
    texts = ["Use of work", "use, AND re-use of my own work", "use and use of work", "use re use of work", "use of my own good work", None, "", "The end", "use of", "work end"]
    found = license_matches(spark, texts, templates)
    assert [[(m.label, m.start, m.length) for m in found[i].matches] for i in range(len(texts))] == [
        [("x", 0, 3)],
        [("x", 0, 8), ("x", 3, 5)],
        [("x", 0, 5), ("x", 2, 3)],
        [("x", 2, 3)],
        [],
        [],
        [],
        [("y", 0, 2), ("y", 1, 1)],
        [],
        [("y", 1, 1)],
    ]
    assert (found[1].n_words, found[1].n_licensed_words, found[4].n_licensed_words, found[5].n_words) == (8, 8, 0, 0)


@pytest.mark.parametrize("wording", ["", "{3} words", "[only optional]", "open [bracket", "closed ] bracket"])
def test_templates_without_a_fixed_start_are_refused(spark, wording):
    with pytest.raises(Exception, match="template|brackets"):
        license_matches(spark, ["text"], [Template("x", wording)])


def test_license_notices(spark):
    texts = [
        "Released under the MIT License.",
        "x " * 300_000 + "This work is licensed under the GNU General Public License, version 3.",
        "Copyright (c) 2020 Some Body. All rights reserved.",
        "Licensed under CC BY-NC 4.0.",
        "a licence to kill",
    ]
    found = license_matches(spark, texts, [*NAMES, *NOTICES])
    assert [sorted({m.label for m in found[i].matches}) for i in range(5)] == [["mit"], ["gpl", "gpl-3.0"], ["all-rights-reserved"], ["cc-by", "cc-by-nc-4.0"], []]


def plain_runs(words: list[str]) -> list[tuple[int, int, int]]:
    found = {}
    for period in range(1, len(words) // 4 + 1):
        first = 0
        for i in range(period, len(words) + 1):
            if i == len(words) or words[i] != words[i - period]:
                if i - first >= max(6, 4 * period):
                    found.setdefault((first, i - first), period)
                first = i - period + 1
    return sorted((start, length, period) for (start, length), period in found.items())


def test_runs_equal_those_of_a_plain_search(spark):
    rng = random.Random(7)
    texts = [None, "", " \n", "a " * 6, "a " * 5, "ab  ab\tab ab ab\nab tail", "x y " * 100_000]
    for _ in range(400):
        words = [str(rng.randrange(rng.choice([1, 2, 3, 50]))) for _ in range(rng.choice([6, 20, 60, 200]))]
        start = rng.randrange(len(words))
        period = rng.randint(1, max(1, (len(words) - start) // 3))
        texts.append(" ".join(words[i] if i < start else words[start + (i - start) % period] for i in range(len(words))))
    texts += texts[7:40]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "0 AS runs")
    found = {r.doc_id: r for r in periodic_runs(rows).collect()}
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        words = (text or "").split()
        runs = plain_runs(words) if len(words) < 1000 else [(0, len(words), 2)]
        assert [tuple(r) for r in found[i].runs] == runs, text
        gone = {j for start, length, period in runs for j in range(start + period, start + length)}
        assert found[i].collapsed_text == " ".join(w for j, w in enumerate(words) if j not in gone)
    assert periodic_runs(rows.limit(0)).count() == 0

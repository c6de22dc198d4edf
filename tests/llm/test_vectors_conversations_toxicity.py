"""Vector codes, conversation repair and toxicity against plain versions, on small rows made up for the tests."""

from __future__ import annotations

import hashlib
import heapq
import math
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from chartflow.llm import conversations, toxicity, vector_codes


# --- vector codes --------------------------------------------------------------

def plain_codes(rows: list[tuple], parts: int = 8, entries: int = 16, rounds: int = 6) -> list[tuple]:
    """Every part compared with every entry, in Python's integers."""
    whole = [[math.floor(4096 * x) for x in v] for _, v, _ in rows]
    width = len(whole[0]) // parts
    columns = [[v[p * width:(p + 1) * width] for v in whole] for p in range(parts)]
    books = [column[:entries] for column in columns]

    def nearest(book, part):
        return min((sum((a - b)**2 for a, b in zip(part, entry)), e) for e, entry in enumerate(book))

    for _ in range(rounds):
        for p, column in enumerate(columns):
            groups: dict[int, list] = {}
            for part in column:
                groups.setdefault(nearest(books[p], part)[1], []).append(part)
            books[p] = [[sum(c) // len(groups[e]) for c in zip(*groups[e])] if e in groups else entry for e, entry in enumerate(books[p])]
    digest = hashlib.sha256(",".join(str(x) for b in books for e in b for x in e).encode()).hexdigest()
    found = [[nearest(books[p], columns[p][i]) for p in range(parts)] for i in range(len(rows))]
    errors = [sum(d for d, _ in f) for f in found]
    return [(i, label, "".join(f"{e:02x}" for _, e in f), error, sum(e for e, r in zip(errors, rows) if r[2] == label), digest)
            for (i, _, label), f, error in zip(rows, found, errors)]


@pytest.mark.parametrize("size", [1.0, 1e9])  # the larger ones don't fit 64-bit arithmetic
def test_codes_equal_those_of_a_plain_search(spark, size):
    random = np.random.default_rng(3)
    rows = [(i, (random.normal(size=16).round(1) * size).tolist(), int(i % 3) if i % 5 else None) for i in range(120)]
    rows += [(200 + i, rows[7][1], 1) for i in range(30)]  # copies
    broken = [(-1, None, 1), (-2, [1.0] * 15 + [None], 1), (-3, [1.0] * 15 + [float("nan")], 1), (-4, [float("inf")] * 16, 1), (-5, [], 1)]
    odd_length = [(900, [1.0, 2.0], 1)]
    df = spark.createDataFrame(rows + broken + odd_length, "vec_id long, embedding array<double>, label int").withColumn("code", F.lit("x"))
    got = vector_codes.compress(df.repartition(5))
    want = plain_codes(rows)
    if size == 1.0:
        assert {tuple(r) for r in got.collect()} == set(want)
    else:  # errors beyond 64 bits stop at the largest number
        assert {(r.vec_id, r.code, r.codebooks_sha256) for r in got.collect()} == {(r[0], r[2], r[5]) for r in want}


def test_no_vectors_no_codes(spark):
    none = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    assert vector_codes.compress(none).collect() == []


# --- conversations -------------------------------------------------------------

def plain_repair(turns: list[tuple[str, str]]) -> tuple[int, str, str]:
    """The cheapest edits by trying them in order of cost: cost, audit and the repaired text."""
    seen, faults = set(), []
    for role, text in turns:
        visible = text.strip(" \t\n\x0b\x0c\r")
        faults.append("b" if not visible else "d" if (role, text) in seen else "t" if visible[-1] not in ".!?" else "")
        seen.add((role, text))
    names, queue, done = {"u": "user", "a": "assistant"}, [(0, "", 0, "", ())], set()
    while queue:
        cost, audit, at, roles, lines = heapq.heappop(queue)
        if not re.fullmatch("s?(ua)*u?", roles) or (at, roles[-1:], bool(roles)) in done:
            continue
        done.add((at, roles[-1:], bool(roles)))
        if at == len(turns) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, audit, "\n".join(lines)
        for initial, name in names.items():
            heapq.heappush(queue, (cost + 3, audit + "I", at, roles + initial, (*lines, name + ":")))
        if at < len(turns):
            (role, text), fault = turns[at], faults[at]
            heapq.heappush(queue, (cost + 4, audit + "D", at + 1, roles, lines))
            if fault not in ("b", "d"):
                more = cost + 3 * (fault == "t")
                heapq.heappush(queue, (more, audit + "K", at + 1, roles + role[:1], (*lines, f"{role}:{text}")))
                for initial, name in names.items():
                    heapq.heappush(queue, (more + 3, audit + "R", at + 1, roles + initial, (*lines, f"{name}:{text}")))
    raise AssertionError("no repair")


def test_repairs_are_the_cheapest(spark):
    random, rows, want = np.random.default_rng(5), [], {}
    for conv in range(150):
        turns = [(str(random.choice(["user", "assistant", "assistant", "system", "tool"])),
                  str(random.choice(["Yes.", "Why?", "cut off", " ", "Fine!", f"Answer {conv}."]))) for _ in range(random.integers(1, 9))]
        rows += [(conv, turn, role, text) for turn, (role, text) in enumerate(turns)]
        cost, audit, text = plain_repair(turns)
        want[conv] = (cost, audit, hashlib.sha256(text.encode()).hexdigest())
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").withColumn("fault", F.lit("x"))
    got = {r.conv_id: (r.cost, r.audit, r.repaired_sha256) for r in conversations.repair_report(df.repartition(4)).collect()}
    assert got == want


def test_a_long_conversation_is_parsed_in_blocks(spark):
    n = 3 * conversations.BLOCK_TURNS
    turns = spark.range(n).select(F.lit("c").alias("conv_id"), F.col("id").alias("turn"),
                                  F.when(F.col("id") % 2 == 0, "user").otherwise("assistant").alias("role"),
                                  F.concat(F.lit("Turn "), "id", F.lit(".")).alias("text")).where("turn <> 5000")
    summary, repaired = conversations.repair(turns)
    row = summary.first()
    assert (row.gaps, row.illegal, row.cost) == (1, 1, 3)
    assert row.audit == "K" * 5000 + "I" + "K" * (n - 5001)
    roles = [r.role for r in repaired.orderBy("place").collect()]
    assert roles == ["user", "assistant"] * (n // 2)


def test_odd_turns(spark):
    rows = [(1, None, None, "Hello."), (1, 3, "user", None), (1, 7, "user", "Hi."), (1, 7, "user", "Hi."), (None, 1, "user", "No conversation."),
            (2, None, "user", "Only this.")]
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    known = spark.createDataFrame([(1,), (2,), (3,), (None,)], "conv_id long")
    got = {r.conv_id: r for r in conversations.repair_report(df, known).collect()}
    assert set(got) == {1, 2, 3}
    # null turns come first: "Hello." without a role, a blank turn, "Hi." and its copy
    assert (got[1].gaps, got[1].blank, got[1].duplicate, got[1].illegal) == (3, 1, 1, 3)
    assert (got[2].gaps, got[2].cost, got[2].audit) == (0, 3, "KI")
    assert (got[3].cost, got[3].audit, got[3].repaired_sha256) == (0, "", hashlib.sha256().hexdigest())
    assert conversations.repair_report(df.where("false")).collect() == []


# --- toxicity ------------------------------------------------------------------

#: Made-up insults; "zorgle" and "blimf" mean nothing.
PLAIN = "the river runs past the old mill and the children walk home in the evening while the baker closes the shop "


@pytest.fixture(scope="module")
def rated(spark):
    random = np.random.default_rng(2)
    words = PLAIN.split()
    texts = []
    for i in range(400):
        text = list(random.choice(words, 60))
        if i % 4 == 0:
            text[5], text[30] = "zorgle", "blimf"
        texts.append((i, " ".join(text), int(i % 4 == 0)))
    docs = spark.createDataFrame(texts, "doc_id long, text string, toxic int")
    return docs, toxicity.train(docs.select("doc_id", "text"), docs.where("doc_id < 300").select("doc_id", "toxic"))


def test_held_out_texts_are_told_apart(rated):
    docs, model = rated
    wrong = toxicity.score(docs.where("doc_id >= 300"), model).where("predicted <> toxic").count()
    assert wrong == 0


@pytest.mark.parametrize("disguised", ["z0rgle", "z o r g l e", "zorrrgle", "zorg1e", "z.o.r.g.l.e", "z*rgle"])
def test_disguised_words_are_restored(rated, disguised):
    restored = toxicity.Restorer(rated[1].language).restore(f"you {disguised} there")
    assert restored.replace("  ", " ") == "you zorgle there"


def test_scores_of_odd_texts(spark, rated):
    rows = [(1, None, "a"), (1, None, "a"), (2, "", "b"), (None, "the " * 200_000, "c"), (4, "!!! ### 1 2 3 4 5", None)]
    got = toxicity.score(spark.createDataFrame(rows, "doc_id long, text string, score string"), rated[1])
    assert got.count() == 5 and got.where("score between 0 and 1 and predicted = 0").count() == 5
    none = spark.createDataFrame([], "doc_id long, text string")
    assert toxicity.score(none, rated[1]).collect() == []


def test_without_labels_every_text_has_the_same_chance(spark, rated):
    docs, _ = rated
    model = toxicity.train(docs, spark.createDataFrame([(1, None), (None, 1)], "doc_id long, toxic int"))
    assert toxicity.score(docs, model).select("score").distinct().count() == 1
